"""Repaired conversations against trying all edits of short, made-up ones."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from caseflow.llm import turn_repair
from caseflow.llm.turn_repair import find_repairs, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\x0b\f\r"


def faults_of(rows):
    """The first fault of each (turn, role, text)."""
    faults, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(SPACE)
        if not stripped:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """(cost, audit, repaired turns) by trying everything with one insertion at most per gap."""
    inserted = [(3, "I", "user", ""), (3, "I", "assistant", "")]
    options = [[None, *inserted]]
    for (_, role, text), fault in zip(rows, faults):
        late = 3 if fault == "truncated" else 0
        edits = [(4, "D", None, None)]
        if fault not in ("blank", "duplicate"):
            edits += [(late, "K", role, text)]
            edits += [(3 + late, "R", new, text) for new in ("user", "assistant")]
        options += [edits, [None, *inserted]]
    best = None
    for choice in product(*options):
        edits = [edit for edit in choice if edit]
        turns = [f"{role}:{text}" for _, letter, role, text in edits if letter != "D"]
        if re.fullmatch("(s?(ua)+)?", "".join(turn[0] for turn in turns)):
            found = (sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(turns))
            best = found if best is None else min(best, found)
    return best


def plain_repair(rows):
    """The expected row for one conversation's (turn, role, text) in order."""
    faults = faults_of(rows)
    cost, audit, repaired = cheapest(rows, faults)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256(repaired.encode()).hexdigest(),
    )


def test_all_edits_of_short_conversations(spark):
    draw = random.Random(11)
    texts = ["Hi.", "Well?", "no end", "cut off \n", "", " \t", "Yes! "]
    roles = ["user", "assistant", "system", "tool", " "]
    rows, expected = [], {}
    for conversation in range(80):
        turns, n = [], draw.randrange(1, 5)
        for turn in sorted(draw.sample(range(7), n)):
            turns.append((turn, draw.choices(roles, [5, 5, 2, 1, 1])[0], draw.choice(texts)))
        if turns[0][1] == "tool":
            turns[0] = (None, *turns[0][1:])
        if draw.random() < 0.3 and n < 4:
            turns.insert(1, turns[0])
        expected[conversation] = plain_repair(turns)
        rows += [(conversation, *turn, "x") for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = repair_digests(turns, turns.select("conv_id"))
    assert {row.conv_id: tuple(row)[1:] for row in found.collect()} == expected


def test_pieces_join_to_the_same_edits():
    draw = random.Random(5)
    for _ in range(200):
        turns = "".join(draw.choices("suaoSUAOx", [1, 4, 4, 1, 1, 1, 1, 1, 2], k=12))
        for cut in (0, 5, 12):
            parts = turn_repair._lightest(turns[:cut]), turn_repair._lightest(turns[cut:])
            assert turn_repair._joined(*parts) == turn_repair._lightest(turns)


def test_long_and_odd_conversations(spark):
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(3_000)]
    copies = [(2, 0, "user", "Same.", "x")] * 1_000 + [(2, 1, "assistant", "Answer.", "x")]
    odd = [(None, None, None, None, None), (None, 3, "user", "Whose?", None), (3, 1, "user", None, "x")]
    turns = spark.createDataFrame([*long, *copies, *odd], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (4,)], "conv_id long")
    found = {row.conv_id: row for row in repair_digests(turns, ids).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1].cost, found[1].audit) == (0, "K" * 3_000)
    text = "\n".join(f"{role}:{text}" for _, _, role, text, _ in long)
    assert found[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (found[2].duplicate, found[2].cost, found[2].audit) == (999, 3_996, "K" + "D" * 999 + "K")
    assert (found[3].blank, found[3].audit) == (1, "D")
    assert (found[4].cost, found[4].audit) == (0, "")
    assert found[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (found[None].blank, found[None].audit) == (1, "DKI")


def test_repaired_turns(spark):
    rows = [(7, 0, "user", "Hi."), (7, 1, "user", "Cut"), (7, 1, "user", "Cut"), (8, 1, "user", "")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    repaired = repaired_turns(turns, find_repairs(turns)).orderBy("turn").collect()
    assert [tuple(row) for row in repaired] == [(7, 0, "user", "Hi."), (7, 1, "assistant", "Cut")]
    empty = turns.limit(0)
    assert repair_digests(empty, empty).count() == 0
