"""Mending the turns of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's question and an assistant's answer.  Turns may be kept, given another
role, deleted, or inserted.  The cheapest edits are the lightest derivation of a
goal from weighted deductions: an item says what the edits of the last turns
cost if the turns before them end in some state.  An agenda takes out the
lightest item first, so every item is final once taken.

Long conversations are split into pieces, each solved by itself for every state
before and after it; joining neighbours is a deduction from two items.  The
decisions need only hashes of the texts, so whole texts are shuffled once, to
write out the repaired turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import written

RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_SPACE = " \t\n\x0b\f\r"
_PIECE = 256
_ALTERNATIONS = {"su", "ua", "au"}

# What the turns so far end with.
_START, _SYSTEM, _ASKED, _ANSWERED = range(4)
# For the initial of a role: the state before such a turn, and the state after it.
_MOVES = {
    "s": [(_START, _SYSTEM)],
    "u": [(_START, _ASKED), (_SYSTEM, _ASKED), (_ANSWERED, _ASKED)],
    "a": [(_ASKED, _ANSWERED)],
}

_PIECES = (
    "conversation long, place long, blank long, duplicate long, truncated long, illegal long, "
    "first_role string, last_role string, first_turn long, last_turn long, turns long, "
    "items array<struct<before:int, after:int, cost:long, edits:string>>"
)
_REPAIRS = (
    "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string"
)


@lru_cache(1 << 16)
def _lightest(turns: str) -> dict[tuple[int, int], tuple[int, str]]:
    """For each state before and after the turns, the cost and initials of the best edits.

    A turn is the initial of its role, upper-case if its text is truncated, or
    ``x`` if it must go.
    """
    found = {}
    for end in range(4):
        agenda = [(0, 0, "", end)]
        final = set()
        while agenda:
            cost, covered, edits, after = heappop(agenda)
            if (covered, after) in final:
                continue
            final.add((covered, after))
            for role in "ua":
                for before, reached in _MOVES[role]:
                    if reached == after:
                        heappush(agenda, (cost + INSERT_COST, covered, "I" + edits, before))
            if covered == len(turns):
                found[after, end] = (cost, edits)
                continue
            turn = turns[-1 - covered]
            heappush(agenda, (cost + DELETE_COST, covered + 1, "D" + edits, after))
            if turn == "x":
                continue
            undeleted = cost + (TRUNCATED_COST if turn.isupper() else 0)
            choices = [("R", RENAME_COST, "u"), ("R", RENAME_COST, "a"), ("K", 0, turn.lower())]
            for edit, price, role in choices:
                for before, reached in _MOVES.get(role, ()):
                    if reached == after:
                        heappush(agenda, (undeleted + price, covered + 1, edit + edits, before))
    return found


def _joined(first: dict, second: dict) -> dict:
    """The best edits of two neighbouring pieces together."""
    found = {}
    for (before, middle), (cost, edits) in first.items():
        for after in range(4):
            if (middle, after) in second:
                more, rest = second[middle, after]
                best = found.get((before, after))
                if best is None or cost + more <= best[0]:
                    option = (cost + more, edits + rest)
                    found[before, after] = min(best, option) if best else option
    return found


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tables(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*held), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    """The Arrow schema of ``name type`` pairs whose types are long or string."""
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _illegal(before: str, after: str) -> int:
    return int(before + after not in _ALTERNATIONS)


def _copies(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each turn by itself: its number, its role's initial, its fault, and its letter."""
    for _, turn, initial, blank, truncated, first, copies in rows:
        for copy in range(copies):
            if blank:
                yield turn, initial, "blank", "x"
            elif copy or not first:
                yield turn, initial, "duplicate", "x"
            elif truncated:
                yield turn, initial, "truncated", initial.upper()
            else:
                yield turn, initial, "", initial


def _solve_pieces(batches) -> Iterator[pa.RecordBatch]:
    """Sorted turns as pieces of conversations, each with its best edits."""
    step = pa.struct(
        [("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]
    )
    schema = _arrow(_PIECES.split(", items")[0]).append(pa.field("items", pa.list_(step)))
    start = TaskContext.get().partitionId() << 40

    def pieces() -> Iterator[tuple]:
        place = start
        for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
            copies = _copies(rows)
            while piece := list(islice(copies, _PIECE)):
                place += 1
                numbers, initials, faults, letters = zip(*piece)
                known = [n for n in numbers if n is not None]
                yield (
                    conversation,
                    place,
                    *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
                    sum(map(_illegal, initials, initials[1:])),
                    initials[0],
                    initials[-1],
                    *((known[0], known[-1]) if known else (None, None)),
                    len(set(known)),
                    [
                        {"before": before, "after": after, "cost": cost, "edits": edits}
                        for (before, after), (cost, edits) in _lightest("".join(letters)).items()
                    ],
                )

    yield from _tables(pieces(), schema, 500)


def _join_pieces(batches) -> Iterator[pa.RecordBatch]:
    """The pieces of each conversation, in order, joined to its repair."""

    def repairs() -> Iterator[tuple]:
        for conversation, pieces in groupby(_rows(batches), key=lambda row: row[0]):
            sums, turns, low, high, role = [0, 0, 0, 0], 0, None, None, None
            parts: list[tuple[int, dict]] = []  # ever smaller, so edits are copied few times
            for _, _, *counts, first_role, last_role, first_turn, last_turn, n_turns, items in pieces:
                sums = [total + count for total, count in zip(sums, counts)]
                sums[3] += _illegal(role, first_role) if role is not None else 0
                role = last_role
                if first_turn is not None:
                    turns += n_turns - (first_turn == high)
                    low, high = first_turn if low is None else low, last_turn
                part = {(i["before"], i["after"]): (i["cost"], i["edits"]) for i in items}
                parts.append((1, part))
                while len(parts) > 1 and parts[-2][0] <= parts[-1][0]:
                    (m, a), (n, b) = parts[-2:]
                    parts[-2:] = [(m + n, _joined(a, b))]
            whole = parts.pop()[1]
            while parts:
                whole = _joined(parts.pop()[1], whole)
            cost, audit = min(whole[_START, end] for end in (_START, _ANSWERED) if (_START, end) in whole)
            gaps = high - low + 1 - turns if turns else 0
            yield conversation, gaps, *sums, cost, audit

    yield from _tables(repairs(), _arrow(_REPAIRS), 500)


def _prepared(turns: DataFrame) -> DataFrame:
    blank_if_null = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("long").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        blank_if_null("role").alias("role"),
        blank_if_null("text").alias("text"),
    ).withColumn("hash", F.md5(F.col("text").cast("binary")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out.  A conversation's turns are taken by ``turn``, those without
    a number first, ties by role and then by a hash of the text.  A null role
    or text counts as one space, and all turns with a null ``conv_id`` as one
    conversation.  Returns one row per conversation:

    - ``gaps``: numbers missing between its smallest and its largest turn;
    - ``blank``, ``duplicate``, ``truncated``: turns whose text has no
      characters, whose role and text came before, or whose text does not end
      with a full stop, an exclamation or a question mark; the first fault counts;
    - ``illegal``: neighbours other than system-user, user-assistant and
      assistant-user;
    - ``cost`` and ``audit``: the price and the initials of the edits in order
      (Keep, Rename to user or assistant, Delete, Insert), of equally cheap
      ones the first in alphabetical order.  Blank and duplicate turns must go.

    An empty table gives an empty one.
    """
    trimmed = F.rtrim(F.col("text"), F.lit(_SPACE))
    initial = F.substring("role", 1, 1)
    distinct = (
        _prepared(turns)
        .withColumns(
            {
                "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                "blank": trimmed == "",
                "truncated": ~F.right(trimmed, F.lit(1)).isin(".", "!", "?"),
            }
        )
        .groupBy("conversation", "turn", "role", "hash", "initial", "blank", "truncated")
        .agg(F.count("*").alias("copies"))
    )
    earliest = distinct.groupBy(
        F.col("conversation").alias("_c"), F.col("role").alias("_r"), F.col("hash").alias("_h")
    ).agg(F.min(F.struct("turn")).alias("_t"))
    comes_first = (
        F.col("conversation").eqNullSafe(F.col("_c"))
        & (F.col("role") == F.col("_r"))
        & (F.col("hash") == F.col("_h"))
        & F.col("turn").eqNullSafe(F.col("_t.turn"))
    )
    order = ["conversation", "turn", "role", "hash"]
    pieces = (
        distinct.join(earliest, comes_first, "left")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            *["conversation", "turn", "initial", "blank", "truncated"],
            F.col("_h").isNotNull().alias("first"),
            "copies",
        )
        .mapInArrow(_solve_pieces, _PIECES)
    )
    return (
        pieces.repartition("conversation")
        .sortWithinPartitions("conversation", "place")
        .mapInArrow(_join_pieces, _REPAIRS)
        .withColumnRenamed("conversation", "conv_id")
    )


def _mended(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """The repaired turns of one conversation: its edits come first, then its turns in order."""
    state = _START
    audit = next(rows)[2]
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)[1:3]
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == _ASKED else "user"
        state = next(after for before, after in _MOVES[role[0]] if before == state)
        yield role, text


def _with_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation in one task, streamed in order behind a row with its edits."""
    edits = repairs.select(
        F.col("conv_id").alias("conversation"),
        F.lit("").alias("role"),
        F.col("audit").alias("text"),
        F.lit(False).alias("is_turn"),
        F.lit(None).cast("long").alias("turn"),
        F.lit("").alias("hash"),
    )
    rows = _prepared(turns).withColumn("is_turn", F.lit(True))
    return (
        edits.unionByName(rows)
        .repartition("conversation")
        .sortWithinPartitions("conversation", "is_turn", "turn", "role", "hash")
        .select("conversation", "role", "text")
    )


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The mended conversations as (conv_id, turn, role, text), turns numbered from 0.

    ``repairs`` comes from ``find_repairs`` over the same turns.  Inserted turns
    have an empty text.  Conversations whose turns were all deleted have no rows.
    """
    ddl = "conv_id long, turn long, role string, text string"

    def mend(batches) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda row: row[0])
        rows = ((c, i, *turn) for c, group in groups for i, turn in enumerate(_mended(group)))
        yield from _tables(rows, _arrow(ddl), 256)

    return _with_edits(turns, repairs).mapInArrow(mend, ddl)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``find_repairs`` for every ``conv_id`` of ``conversations``, with digests of the results.

    ``repaired_sha256`` is the digest of the repaired turns as lines
    ``role:text``.  Conversations without turns have counts of 0, no edits and
    the digest of an empty text.
    """
    ddl = "conversation long, repaired_sha256 string"

    def digest(batches) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(batches), key=lambda row: row[0]):
                total, between = hashlib.sha256(), ""
                for role, text in _mended(group):
                    total.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conversation, total.hexdigest()

        yield from _tables(digests(), _arrow(ddl), 500)

    repairs = written(find_repairs(turns), "conversation-repairs")
    digests = _with_edits(turns, repairs).mapInArrow(digest, ddl)
    same = F.col("conv_id").eqNullSafe(F.col("conversation"))
    found = repairs.join(digests, same).drop("conversation").withColumnRenamed("conv_id", "_id")
    ids = conversations.select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
