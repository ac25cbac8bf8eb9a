"""Conversation repair against brute force. All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from carestat.llm import conversation_repair as module
from carestat.llm.conversation_repair import Repair, cheapest, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost int, audit string"
SPACE = " \t\n\x0b\x0c\r"


def faults(rows: list[tuple]) -> list[str]:
    """The first fault of each turn of role and text."""
    found = []
    for i, row in enumerate(rows):
        text = row[1].strip(SPACE)
        found.append("blank" if not text else "duplicate" if row in rows[:i] else "" if text[-1] in ".!?" else "truncated")
    return found


def every_repair(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and text of the best of all edits, with at most two insertions in a place."""
    inserted = [[("I", 2, role, "") for role in roles] for n in range(3) for roles in product(["user", "assistant"], repeat=n)]
    choices = [inserted]
    for row, fault in zip(rows, faults(rows), strict=True):
        options = [[("D", 3, None, None)]]
        if fault in ("", "truncated"):
            more = fault == "truncated"
            options += [[("K", more, *row)], [("R", 2 + more, "user", row[1])], [("R", 2 + more, "assistant", row[1])]]
        choices += [options, inserted]
    best = None
    for parts in product(*choices):
        edits = [edit for part in parts for edit in part]
        if re.fullmatch("(s?(ua)+)?", "".join(edit[2][:1] for edit in edits if edit[2] is not None)):
            text = "\n".join(f"{edit[2]}:{edit[3]}" for edit in edits if edit[2] is not None)
            option = (sum(edit[1] for edit in edits), "".join(edit[0] for edit in edits), text)
            best = option if best is None else min(best, option)
    return best


def made_up(seed: int, count: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(draw.choice(["user", "assistant", "system", "tool", " "]), draw.choice(["One.", "Two?", "cut", " ", "é! "])) for _ in range(count)]


def test_small_conversations_equal_brute_force(spark):
    conversations = {seed: made_up(seed, seed % 3 + 1) for seed in range(24)}
    rows = [(i, turn, *row, 1, "x") for i, conv in conversations.items() for turn, row in enumerate(conv)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {row.conv_id: row for row in repair_conversations(frame).collect()}
    texts = {i: "" for i in conversations}
    lines = repaired_turns(frame).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    for row in lines.collect():
        assert [turn.turn for turn in row.turns] == list(range(len(row.turns)))
        texts[row.conv_id] = "\n".join(f"{turn.role}:{turn.text}" for turn in row.turns)
    for i, conv in conversations.items():
        cost, audit, text = every_repair(conv)
        assert (found[i].cost, found[i].audit, texts[i]) == (cost, audit, text)
        assert found[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        known = faults(conv)
        assert [found[i][name] for name in ("blank", "duplicate", "truncated")] == [known.count(name) for name in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(conv, conv[1:], strict=False)]
        assert found[i].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def forward_only(turns: list[tuple], start: int, ends) -> tuple | None:
    """The same cheapest edits, by plain relaxation of all points."""
    best, changed = {(0, start): (0, "")}, True
    while changed:
        changed = False
        for (place, role), (cost, audit) in list(best.items()):
            for at, reached, more, initial in module.onward(turns, place, role):
                option = (cost + more, audit + initial)
                if (at, reached) not in best or option < best[at, reached]:
                    best[at, reached], changed = option, True
    found = [best[len(turns), end] for end in ends if (len(turns), end) in best]
    return min(found) if found else None


def test_search_from_both_ends_finds_the_least_audit():
    draw = random.Random(5)
    for _ in range(300):
        turns = [(draw.choice("suat"), draw.randrange(4)) for _ in range(draw.randrange(9))]
        start, ends = draw.randrange(4), draw.sample(range(4), draw.randint(1, 2))
        if turns:
            assert cheapest(turns, start, ends) == forward_only(turns, start, ends)


@pytest.mark.parametrize("together", [1, 2, 7])
def test_long_conversations_are_joined_from_blocks(monkeypatch, together):
    rows = [(turn, role, text, False) for turn, (role, text) in enumerate(made_up(1, 60))]
    whole = Repair()
    whole.add(rows, True)
    parts = Repair()
    for start in range(0, 60, together):
        parts.add(rows[start : start + together], start + together >= 60)
    assert parts.result() == whole.result()


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "No number.", 1, "x"),
        (1, 3, "user", "Hello.", 1, "x"),
        (1, 3, "user", "Hello.", 1, "x"),
        (1, 7, "assistant", None, 1, "x"),
        (2, None, None, None, 1, "x"),
        (None, 1, "user", "Who am I?", 1, "x"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    found = {row.conv_id: row[1:] for row in repair_conversations(frame, known).collect()}
    empty = hashlib.sha256().hexdigest()
    assert found[3] == (0, 0, 0, 0, 0, 0, "", empty)
    assert found[2] == (0, 1, 0, 0, 0, 3, "D", empty)
    assert found[1][:5] == (3, 1, 1, 0, 2)
    assert found[None][5:7] == (2, "KI")
    assert repair_conversations(frame.limit(0)).count() == 0
    assert repaired_turns(frame.limit(0)).count() == 0
