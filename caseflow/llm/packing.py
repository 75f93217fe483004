"""Packing documents into training sequences of a fixed number of tokens.

What matters for packing is how many pieces there are of each length, a table
no longer than a sequence.  From it a plan is made that first fills sequences
exactly with two, three or four pieces and then places the rest by best fit.
Spark numbers the pieces of each length and looks up their places in the plan,
so neither the texts nor the pieces pass through the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.batches import small_batches, texts_of
from caseflow.llm.byte_bpe import byte_bpe

# Pieces of one length are numbered in groups of about this many.
_GROUP_ROWS = 500


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The token ids of every whole text and ``end_id``, cut where they exceed ``capacity``.

    Returns a row per piece: the document's id, ``piece`` (from 0), ``start``
    (tokens before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers).  All pieces but a document's first are full.  An empty or null
    text is a piece that holds ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        for batch in small_batches(batches):
            rows = []
            for doc, text in enumerate(texts_of(batch)):
                ids = bpe.encode(text) + end
                size = len(ids) // 4
                edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc, piece, a, b - a, ids[4 * a : 4 * b]))
            docs_of, *values = map(list, zip(*rows)) if rows else ([], [], [], [], [])
            types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(docs_of, pa.int32())),
                    *(pa.array(x, kind) for x, kind in zip(values, types)),
                ],
                names=[id_column, "piece", "start", "length", "ids"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        cut, f"`{id_column}` {id_type}, piece int, start long, length long, ids binary"
    )


class PackingPlan:
    """Places for pieces, given how many there are of each length.

    ``places`` has rows (length, rank, sequence, offset): from that rank on,
    pieces of that length go to that sequence and those after it, one each, at
    that offset, up to the length's next row.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self._capacity = capacity
        self._left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self._left[length] = count
        self._placed = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int]] = []
        for length in range(capacity, 0, -1):
            while self._left[length] and (fill := self._exact_fill(length)) is not None:
                self._open((length, *fill))
        self._best_fit()
        self.places.sort()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places.append((length, int(self._placed[length]), sequence, offset))
        self._placed[length] += count
        self._left[length] -= count

    def _open(self, lengths: tuple[int, ...], count: int | None = None) -> None:
        """Sequences that start with these lengths, as many as there are pieces for by default."""
        if count is None:
            count = int(min(self._left[x] // n for x, n in Counter(lengths).items()))
        offset = 0
        for length in lengths:
            self._place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def _pair(self, total: int) -> tuple[int, int] | None:
        """Two lengths left with this sum, as equal as can be, so short pieces stay for later."""
        small = np.arange(1, total // 2 + 1)
        found = np.flatnonzero((self._left[small] > 0) & (self._left[total - small] > 0))
        for i in found[::-1][:2].tolist():
            if 2 * (i + 1) < total or self._left[i + 1] > 1:
                return total - i - 1, i + 1
        return None

    def _exact_fill(self, length: int) -> tuple[int, ...] | None:
        """One, two or three lengths left that fill a sequence opened with ``length``."""
        gap = self._capacity - length
        if not gap:
            return ()
        self._left[length] -= 1
        try:
            if self._left[gap]:
                return (gap,)
            if pair := self._pair(gap):
                return pair
            for third in range(gap // 3, 0, -1):
                if self._left[third]:
                    self._left[third] -= 1
                    pair = self._pair(gap - third)
                    self._left[third] += 1
                    if pair:
                        return (*pair, third)
            return None
        finally:
            self._left[length] += 1

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that it fits."""
        capacity = self._capacity
        room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # runs of sequences
        for length in range(capacity, 0, -1):
            space = length
            while self._left[length]:
                while space <= capacity and not room[space]:
                    space += 1
                if space <= capacity:
                    first, count = room[space].pop()
                    used = min(count, int(self._left[length]))
                    self._place(length, used, first, capacity - space)
                    if used < count:
                        room[space].append((first + used, count - used))
                    room[space - length].append((first, used))
                    space = length
                else:
                    times = min(capacity // length, int(self._left[length]))
                    first, count = self.sequences, int(self._left[length]) // times
                    self._open((length,) * times, count)
                    room[capacity - times * length].append((first, count))
                    space = length


def pack(pieces: DataFrame, keys: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, packing them into few sequences.

    ``pieces`` has a ``length`` from 1 to ``capacity`` on each row; it is read
    several times, so it should be a written table.  ``keys`` are columns that
    tell pieces apart (rows equal in all of them may swap places).  Pieces in a
    sequence follow each other without gaps from offset 0.  Nothing in, nothing
    out; a column named like a result is replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    plan = PackingPlan(counts, capacity)
    places = np.array(plan.places, np.int64).reshape(-1, 4)

    groups = F.array(*[F.lit(1 + counts.get(n, 0) // _GROUP_ROWS) for n in range(capacity + 1)])
    grouped = pieces.withColumn(
        "_group", F.pmod(F.xxhash64(*keys), F.get(groups, F.col("length").cast("int")))
    )
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    firsts = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")
    )
    within = Window.partitionBy("length", "_group").orderBy(*keys)
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(within))
        .join(firsts, ["length", "_group"])
        .withColumn("_rank", F.col("_first") + F.col("_rank") - 1)
        .select(*pieces.columns, "_rank")
    )
    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    length_at = pieces.columns.index("length")

    def look_up(batches) -> Iterator[pa.RecordBatch]:
        order = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            lengths = batch.column(length_at).to_numpy(zero_copy_only=False).astype(np.int64)
            ranks = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            row = np.searchsorted(order, lengths << 48 | ranks, "right") - 1
            sequence = places[row, 2] + ranks - places[row, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(places[row, 3])],
                names=schema.names,
            )

    return ranked.mapInArrow(look_up, schema)
