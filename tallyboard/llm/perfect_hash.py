"""A minimal perfect hash: numbers every key of a fixed set from 0 without gaps.

Keys go to buckets, and each bucket is numbered by itself in levels: a key that
hashes to a place of its own sets a bit there, the others try the next level. A
key's number is the count of bits before its own.
"""

from __future__ import annotations

import numpy as np

# A prime: keys that share a factor still spread over all buckets.
SPREAD = 1_000_003
_ODD = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """64 well-spread bits for every key."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _ODD[0]
    x = (x ^ (x >> np.uint64(27))) * _ODD[1]
    return x ^ (x >> np.uint64(31))


def bucket_of(keys, buckets: int):
    """The bucket of every key, for arrays and columns alike."""
    return keys % SPREAD % buckets


def bucket_levels(keys: np.ndarray) -> list[np.ndarray]:
    """The bits of each level for the distinct keys of one bucket."""
    levels = []
    while len(keys):
        places = 2 * len(keys)
        place = (mixed(keys, len(levels)) % np.uint64(places)).astype(np.int64)
        alone = np.bincount(place, minlength=places) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


class PerfectHash:
    """The numbering of all keys, put together from the levels of each bucket."""

    def __init__(self, buckets: list[list[np.ndarray]]):
        self.buckets = len(buckets)
        self.levels = []
        before = 0
        for level in range(max(map(len, buckets), default=0)):
            parts = [b[level] if level < len(b) else np.zeros(0, bool) for b in buckets]
            starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            bits = np.concatenate(parts)
            numbers = np.cumsum(bits, dtype=np.int64) - 1 + before
            before += int(bits.sum())
            self.levels.append((starts, np.where(bits, numbers, -1).astype(np.int32)))
        self.size = before

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or any number for keys outside the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        bucket = bucket_of(keys, self.buckets)
        for salt, (starts, numbers) in enumerate(self.levels):
            room = starts[bucket + 1] - starts[bucket]
            there = room > 0
            left, bucket, room = left[there], bucket[there], room[there]
            place = starts[bucket] + (mixed(keys[left], salt) % room.astype(np.uint64)).astype(np.int64)
            number = numbers[place]
            found[left] = number
            more = number < 0
            left, bucket = left[more], bucket[more]
            if not len(left):
                break
        return found
