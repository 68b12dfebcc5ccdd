"""Repair the turn structure of conversations by the cheapest edits.

A well-formed conversation has an optional system turn, then user and assistant
turns in pairs. Turns can be kept, given the other role, deleted, or inserted.
Every turn and grammar state is a node of a lattice whose arcs are edits, and a
bidirectional Dijkstra search finds the cheapest way through it.

Conversations of any length are cut into pieces of bounded size. Each piece is
searched by itself for every state it may start and end in; a light second step
picks one way through each piece so that the whole is cheapest.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.ordering import same_key, stored

# Grammar states: nothing yet, after system, after user, after assistant.
STATES = range(4)
START, SYSTEM, USER, ASSISTANT = STATES
KEPT = {(START, "s"): SYSTEM} | {(q, "u"): USER for q in (START, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
# The state after the next user or assistant turn, and what a conversation that ends in a state still lacks.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLE = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

SPACES = " \t\n\x0b\f\r"
MUST_GO = "-"

_PIECE = pa.schema(
    [
        ("block", pa.int64()),
        ("part", pa.int64()),
        ("blank", pa.int64()),
        ("duplicate", pa.int64()),
        ("truncated", pa.int64()),
        ("illegal", pa.int64()),
        ("turns", pa.list_(pa.int64())),
        ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())),
        ("costs", pa.list_(pa.int64())),
        ("ranks", pa.list_(pa.int64())),
        ("audits", pa.list_(pa.string())),
    ]
)


def _arcs(mark: str) -> list[tuple[int, int, str, int]]:
    """Edits of one turn as (state before, state after, initial, cost)."""
    arcs = [(q, q, "D", DELETE) for q in STATES]
    if mark != MUST_GO:
        extra = TRUNCATED if mark.isupper() else 0
        arcs += [(q, NEXT[q], "R", REROLE + extra) for q in STATES]
        arcs += [(q, after, "K", extra) for (q, role), after in KEPT.items() if role == mark.lower()]
    return arcs


def cheapest(marks: str, first: int, last: int) -> tuple[int, str] | None:
    """Least cost and, of all edits that cost it, the least audit from state ``first`` to ``last``.

    ``marks`` holds one letter a turn: the initial of its role, in upper case
    if the text is truncated, x for an unknown role, - if it has to go. Turns are
    inserted only in front of a turn, so that audits of equal cost never begin one another.
    """
    n = len(marks)
    arcs = {m: _arcs(m) for m in set(marks)}
    inserts = [(q, NEXT[q], "I", INSERT) for q in STATES]

    def onward(i: int, q: int):
        if i < n:
            yield from ((i, b, letter, cost) for a, b, letter, cost in inserts if a == q)
            yield from ((i + 1, b, letter, cost) for a, b, letter, cost in arcs[marks[i]] if a == q)

    def back(i: int, q: int):
        if i < n:
            yield from ((i, a, letter, cost) for a, b, letter, cost in inserts if b == q)
        if i > 0:
            yield from ((i - 1, a, letter, cost) for a, b, letter, cost in arcs[marks[i - 1]] if b == q)

    # Of nodes at equal cost, the one further along its direction comes last: free edits only lead there.
    ways = ({(0, first): (0, "")}, {(n, last): (0, "")})
    heaps = ([(0, 0, first)], [(0, -n, last)])
    settled: tuple[set, set] = (set(), set())
    best = 0 if (0, first) == (n, last) else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, i, q = heapq.heappop(heaps[side])
        node = (abs(i), q)
        if node in settled[side]:
            continue
        settled[side].add(node)
        audit = ways[side][node][1]
        for j, r, letter, more in (back if side else onward)(*node):
            found = (cost + more, letter + audit if side else audit + letter)
            if (j, r) not in ways[side] or found < ways[side][j, r]:
                ways[side][j, r] = found
                heapq.heappush(heaps[side], (found[0], -j if side else j, r))
                if (j, r) in ways[1 - side]:
                    total = found[0] + ways[1 - side][j, r][0]
                    best = total if best is None else min(best, total)
    if best is None:
        return None
    met = ways[0].keys() & ways[1].keys()
    return best, min(ways[0][v][1] + ways[1][v][1] for v in met if ways[0][v][0] + ways[1][v][0] == best)


@lru_cache(50_000)
def _crossings(marks: str) -> tuple[list, list, list]:
    """For every pair of first and last state: the cost, the audit's rank among those of the first state, the audit."""
    found = [cheapest(marks, a, b) for a in STATES for b in STATES]
    costs = [f and f[0] for f in found]
    audits = [f and f[1] for f in found]
    order = sorted({a for a in audits if a is not None})
    return costs, [a if a is None else order.index(a) for a in audits], audits


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _pieces(most: int, key: pa.Field):
    schema = pa.schema([key, *_PIECE])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece: dict | None = None
        marks: list[str] = []
        done: list[dict] = []
        before = None

        def close() -> None:
            costs, ranks, audits = _crossings("".join(marks))
            done.append(piece | {"costs": costs, "ranks": ranks, "audits": audits})

        for row in _by_conversation(batches):
            place = (row["conv_id"], row["block"])
            fresh = piece is None or (piece["conv_id"], piece["block"]) != place
            if fresh or len(marks) == most:
                part = 0 if fresh else piece["part"] + 1
                if piece is not None:
                    close()
                counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                piece = {"conv_id": row["conv_id"], "block": row["block"], "part": part}
                piece |= counts | {"turns": [], "roles": [], "texts": []}
                marks = []
            if len(done) == 100:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
            this = (*place, row["turn"], row["role"], row["text"])
            again = row["again"] or this == before
            before = this
            seen = row["text"].rstrip(SPACES)
            fault = "blank" if not seen else "duplicate" if again else "truncated" if seen[-1] not in ".!?" else None
            initial = row["role"][:1]
            if fault:
                piece[fault] += 1
            if piece["roles"] and piece["roles"][-1][:1] + initial not in ("su", "ua", "au"):
                piece["illegal"] += 1
            if row["turn"] is not None and row["turn"] not in piece["turns"][-1:]:
                piece["turns"].append(row["turn"])
            gone = fault in ("blank", "duplicate")
            mark = initial if initial in ("s", "u", "a") else "x"
            marks.append(MUST_GO if gone else mark.upper() if fault else mark)
            piece["roles"].append(row["role"])
            piece["texts"].append("" if gone else row["text"])
        if piece is not None:
            close()
            yield pa.RecordBatch.from_pylist(done, schema)

    return search


def _choices(key: pa.Field):
    """Pick the states in which each piece begins and ends; costs and ranks decide, the texts are not needed."""
    schema = pa.schema([key, ("block", pa.int64()), ("part", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])

    def through(pieces: list[dict]) -> list[dict]:
        onward = [INSERT * len(ENDING[q]) for q in STATES]
        steps = []
        for p in reversed(pieces):
            ways = []
            for a in STATES:
                open_ends = [b for b in STATES if p["costs"][4 * a + b] is not None]
                ways.append(min((p["costs"][4 * a + b] + onward[b], p["ranks"][4 * a + b], b) for b in open_ends))
            onward = [w[0] for w in ways]
            steps.append([w[2] for w in ways])
        state, chosen = START, []
        for p, step in zip(pieces, reversed(steps)):
            chosen.append({k: p[k] for k in ("conv_id", "block", "part")} | {"first": state, "last": step[state]})
            state = step[state]
        return chosen

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[dict] = []
        done: list[dict] = []
        for row in _by_conversation(batches):
            if pieces and pieces[0]["conv_id"] != row["conv_id"]:
                done += through(pieces)
                pieces = []
                if len(done) > 10_000:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
            pieces.append(row)
        yield pa.RecordBatch.from_pylist(done + (through(pieces) if pieces else []), schema)

    return choose


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _apply(key: pa.Field):
    """Carry out the chosen edits piece by piece, adding the repaired turns to a running digest."""
    schema = pa.schema([key, *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    class Conversation:
        def __init__(self, conv_id):
            self.total = {"conv_id": conv_id} | dict.fromkeys(_COUNTS, 0)
            self.digest, self.audits, self.lines = hashlib.sha256(), [], 0
            self.state, self.role, self.lowest, self.turn, self.distinct = START, None, None, None, 0

        def say(self, role: str, text: str) -> None:
            self.digest.update(f"{chr(10) * (self.lines > 0)}{role}:{text}".encode())
            self.lines += 1

        def edit(self, audit: str, turns: Iterator[tuple[str, str]]) -> None:
            for letter in audit:
                role, text = next(turns) if letter != "I" else ("", "")
                if letter == "K":
                    self.state = KEPT[self.state, role[0]]
                elif letter in "IR":
                    self.state = NEXT[self.state]
                    role = ROLE[self.state]
                if letter != "D":
                    self.say(role, text)
            self.audits.append(audit)

        def add(self, p: dict) -> None:
            for name in ("blank", "duplicate", "truncated", "illegal"):
                self.total[name] += p[name]
            if self.role is not None and self.role + p["roles"][0][:1] not in ("su", "ua", "au"):
                self.total["illegal"] += 1
            self.role = p["roles"][-1][:1]
            if p["turns"]:
                self.lowest = p["turns"][0] if self.lowest is None else self.lowest
                self.distinct += len(p["turns"]) - (p["turns"][0] == self.turn)
                self.turn = p["turns"][-1]
            way = 4 * p["first"] + p["last"]
            self.total["cost"] += p["costs"][way]
            self.edit(p["audits"][way], zip(p["roles"], p["texts"]))

        def row(self) -> dict:
            ending = ENDING[self.state]
            self.total["cost"] += INSERT * len(ending)
            self.edit(ending, iter(()))
            if self.turn is not None:
                self.total["gaps"] = self.turn - self.lowest + 1 - self.distinct
            return self.total | {"audit": "".join(self.audits), "repaired_sha256": self.digest.hexdigest()}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Conversation | None = None
        done: list[dict] = []
        for row in _by_conversation(batches):
            if current is None or current.total["conv_id"] != row["conv_id"]:
                if current is not None:
                    done.append(current.row())
                current = Conversation(row["conv_id"])
                if len(done) == 1000:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
            current.add(row)
        if current is not None:
            done.append(current.row())
        yield pa.RecordBatch.from_pylist(done, schema)

    return apply


def repair(turns: DataFrame, conversations: DataFrame | None = None, most: int = 256) -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and a digest of the result.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are taken
    by turn (NULL first), then role and text. ``blank``, ``duplicate`` (role and
    text occurred before) and ``truncated`` (no closing ``.``, ``!`` or ``?``)
    count the first fault of each turn; ``gaps`` the missing turn numbers;
    ``illegal`` neighbouring roles out of order. ``audit`` lists the edits by
    initial (Keep, Rerole, Delete, Insert); of equally cheap ones, the least.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    A NULL role or text counts as one space, a NULL conv_id as one conversation;
    other columns are ignored. ``conversations`` may list more conv_ids: those
    without turns get zeros and an empty audit. No task holds more than ``most``
    turns with their texts, but the turns of one conversation and turn number go
    to one task, and a digest has to read its conversation in order.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
    ).withColumn("_said", F.sha2(F.concat_ws("\n", "role", "text"), 256))
    # NULL is the lowest turn: a struct compares it first.
    place = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn"))
    earliest = stored(rows.groupBy("conv_id", "_said").agg(F.min(place).alias("_earliest")), "first-said")
    marked = rows.join(earliest, same_key(rows, earliest, ["conv_id", "_said"]), "left").select(
        rows["conv_id"],
        F.coalesce(F.floor(F.col("turn") / most), F.lit(-(2**62))).alias("block"),
        "turn",
        "role",
        "text",
        (place != F.col("_earliest")).alias("again"),
    )

    kind = turns.schema["conv_id"].dataType.simpleString()
    key = pa.field("conv_id", pa.string() if kind == "string" else pa.int64())
    piece = (
        f"conv_id {kind}, block long, part long, blank long, duplicate long, truncated long, illegal long,"
        " turns array<long>, roles array<string>, texts array<string>, costs array<long>, ranks array<long>, audits array<string>"
    )
    dealt = marked.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    pieces = stored(dealt.mapInArrow(_pieces(most, key), piece), "pieces")

    order = ["conv_id", "block", "part"]
    narrow = pieces.select(*order, "costs", "ranks").repartition("conv_id").sortWithinPartitions(*order)
    chosen = narrow.mapInArrow(_choices(key), f"conv_id {kind}, block long, part long, first long, last long")
    whole = pieces.join(chosen, same_key(pieces, chosen, order)).select(*[pieces[c] for c in pieces.columns], "first", "last")
    result = whole.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        _apply(key), f"conv_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string"
    )
    if conversations is None:
        return result
    listed = conversations.select("conv_id").distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return listed.join(result, same_key(listed, result, ["conv_id"]), "left").select(
        listed["conv_id"], *[F.coalesce(result[c], empty.get(c, F.lit(0))).alias(c) for c in result.columns[1:]]
    )
