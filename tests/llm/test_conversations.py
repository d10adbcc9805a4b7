"""Repairs compared with a search of all edits, on chat turns made up for these tests."""

import hashlib
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from typelens.llm import conversations
from typelens.llm.conversations import conversation_report, repair_conversations

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def brute_force(turns):
    """The report on one conversation, by trying every edit of every turn."""
    rows = sorted((t is not None, t or 0, r or "", x or "") for t, r, x in turns)
    seen, faults = set(), []
    for _, _, role, text in rows:
        content = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not content else "duplicate" if (role, text) in seen
                      else "truncated" if content[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, state, inserts=0):
        found = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        if inserts < 3:
            cost, audit, left = best(i, DUE[state], inserts + 1)
            found.append((cost + 2, "I" + audit, (NAMES[DUE[state]] + ":",) + left))
        if i < len(rows):
            role, text = rows[i][2:]
            cost, audit, left = best(i + 1, state)
            found.append((cost + 3, "D" + audit, left))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                if role[:1] == DUE[state] or (role[:1], state) == ("s", ""):
                    cost, audit, left = best(i + 1, role[0])
                    found.append((cost + cut, "K" + audit, (f"{role}:{text}",) + left))
                cost, audit, left = best(i + 1, DUE[state])
                found.append((cost + cut + 2, "R" + audit, (f"{NAMES[DUE[state]]}:{text}",) + left))
        return min(found) if found else (10**9, "", ())

    cost, audit, left = best(0, "")
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[2][:1] for r in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


def _conversations(n, seed, longest=9):
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "agent"]
    texts = ["Yes.", "No!", "Why?", "well", " ", "", None, "é.\n", "cut off\t", "Stop. Now"] + [f"Text {k}." for k in range(9)]
    return {c: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, longest))]
            for c in range(n)}


def _check(spark, given, **options):
    rows = [(c, *turn, "x") for c, turns in given.items() for turn in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    got = conversation_report(repair_conversations(frame, **options), frame)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {c: brute_force(turns) for c, turns in given.items()}


def test_cheapest_repairs(spark):
    _check(spark, _conversations(400, 1) | {None: [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hi!")]})


def test_long_conversations_in_pieces(spark):
    _check(spark, _conversations(6, 2, longest=120) | {50: [(k, "user", f"Again {k // 3}.") for k in range(90)]}, piece_turns=7)


def test_no_turns_left(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(turns).count() == 0
    ids = spark.createDataFrame([(3,), (3,), (None,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, conversation_report(repair_conversations(turns), ids).collect()), key=str) == [
        (3, *[0] * 6, "", empty), (None, *[0] * 6, "", empty)]


@pytest.mark.parametrize("n", [1, 5, 64, 1000])
def test_a_run_at_once_costs_what_its_turns_cost(n):
    for turn in range(9):
        one_by_one = conversations.END
        for _ in range(n):
            one_by_one = conversations.before_run(turn, 1, one_by_one)
        assert (conversations.before_run(turn, n, conversations.END) == one_by_one).all()


def test_repaired_turns_are_returned(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 2, "user", "Hello"),
                                   (1, 3, "user", "Anyone there?")], "conv_id long, turn long, role string, text string")
    row = repair_conversations(turns).select("audit", "cost", F.arrays_zip("roles", "texts").alias("turns")).first()
    assert (row.audit, row.cost) == ("KKDR", 6)
    assert [tuple(t) for t in row.turns] == [("system", "Be kind."), ("user", "Hello"), ("assistant", "Anyone there?")]
