"""Deep-shallow sorting of different byte strings that may share long prefixes."""

from __future__ import annotations

STEP = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def _byte(text: bytes, depth: int) -> int:
    """The byte that a trie node at ``depth`` branches on; -1 is the end of the string."""
    return text[depth] if depth < len(text) else -1


def _through_trie(strings: list[bytes]) -> list[bytes]:
    """Order strings with a blind trie.

    Inner nodes hold a depth and a child for each next byte, leaves the strings.
    A new string follows the branching bytes alone, without comparing what lies
    between, to some leaf. One comparison with that leaf tells at which depth
    they part, and so where on the way the new branch belongs.
    """
    root: tuple[int, dict] | bytes = strings[0]
    for text in strings[1:]:
        way, node = [], root
        while isinstance(node, tuple):
            way.append(node)
            node = node[1].get(_byte(text, node[0])) or next(iter(node[1].values()))
        depth = common_prefix(text, node)
        above = [step for step in way if step[0] < depth]
        below = way[len(above)] if len(above) < len(way) else node
        if isinstance(below, tuple) and below[0] == depth:
            below[1][_byte(text, depth)] = text
            continue
        fork = (depth, {_byte(node, depth): below, _byte(text, depth): text})
        if above:
            above[-1][1][_byte(text, above[-1][0])] = fork
        else:
            root = fork
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][k] for k in sorted(node[1], reverse=True)]
        else:
            out.append(node)
    return out


def deep_shallow_sorted(strings: list[bytes], shallow: int = 24) -> list[bytes]:
    """The different, non-empty or single strings in byte order.

    A multikey quicksort splits them by eight bytes at a time. What still agrees
    after ``shallow`` bytes is likely to agree for long, and goes through a trie
    that compares each string once.
    """
    out: list[bytes] = []
    stack = [(strings, 0)]
    while stack:
        part, depth = stack.pop()
        if len(part) < 2:
            out += part
        elif depth >= shallow:
            out += _through_trie(part)
        else:
            pivot = part[len(part) // 2][depth : depth + STEP]
            less, same, more = [], [], []
            for text in part:
                key = text[depth : depth + STEP]
                (same if key == pivot else less if key < pivot else more).append(text)
            stack += [(more, depth), (same, depth + STEP), (less, depth)]
    return out
