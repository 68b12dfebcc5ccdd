"""Conversation repair against a plain search through all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyboard.llm.conversations import ENDING, cheapest, repair

SCHEMA = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\x0b\f\r"


def plain_repair(marks: str) -> tuple[int, str]:
    """Least (cost, audit), extending every partial audit turn by turn."""
    keeps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    after = {0: 2, 1: 2, 2: 3, 3: 2}
    best = {0: (0, "")}

    def put(into, state, way):
        into[state] = min(into.get(state, way), way)

    for mark in [*marks, None]:
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                put(best, after[state], (cost + 2, audit + "I"))
        if mark is None:
            return min(way for state, way in best.items() if state in (0, 3))
        found: dict = {}
        for state, (cost, audit) in best.items():
            put(found, state, (cost + 3, audit + "D"))
            if mark != "-":
                put(found, after[state], (cost + 2 + mark.isupper(), audit + "R"))
                if (state, mark.lower()) in keeps:
                    put(found, keeps[state, mark.lower()], (cost + mark.isupper(), audit + "K"))
        best = found


def expected(rows) -> dict:
    """The whole result per conversation, worked out in memory."""
    groups: dict = {}
    for conv, turn, role, text in rows:
        groups.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in groups.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, faults, marks = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, ""
        for _, role, text in turns:
            end = text.rstrip(SPACES)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            mark = role[:1] if role[:1] in ("s", "u", "a") else "x"
            marks += "-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t[0] for t in turns if t[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, audit = plain_repair(marks)
        left, lines, last = iter(turns), [], ""
        for letter in audit:
            _, role, text = next(left) if letter != "I" else (None, "", "")
            if letter in "IR":
                role = "assistant" if last == "u" else "user"
            if letter != "D":
                lines.append(f"{role}:{text}")
                last = role[0]
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv] = (gaps, *faults.values(), illegal, cost, audit, digest)
    return out


def results(df) -> dict:
    return {r.conv_id: tuple(r)[1:] for r in df.collect()}


def test_search_finds_the_least_audit():
    rng = random.Random(5)
    for _ in range(2000):
        marks = "".join(rng.choice("suaxSUAX-uaua") for _ in range(rng.randint(0, 12)))
        ways = [(found[0] + 2 * len(ENDING[q]), found[1] + ENDING[q]) for q in range(4) if (found := cheapest(marks, 0, q))]
        assert min(ways) == plain_repair(marks), marks


@pytest.mark.parametrize("most", [3, 256])
def test_repair_matches_plain_version(spark, most):
    rng = random.Random(most)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 30)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No", " \n", None, f"Line {rng.randint(0, 9)}!", "x" * 5000 + "?", "Größe? \t"])
            rows += [(conv, rng.choice([turn, turn, None, turn + 1]), role, text)] * rng.choice([1, 1, 1, 2])
    rows.append((99, None, None, None))
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' as block", "1 as part", "2 as again")
    assert results(repair(df, most=most)) == expected(rows)


def test_one_long_conversation_goes_through_in_pieces(spark):
    rng = random.Random(2)
    rows = [(1, t, rng.choice(["user", "assistant"]), f"Turn {t}{rng.choice('.. ')}") for t in range(3000)]
    assert results(repair(spark.createDataFrame(rows, SCHEMA), most=100)) == expected(rows)


def test_listed_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    listed = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair(none).count() == 0
    assert results(repair(none, listed)) == {1: empty, None: empty}
