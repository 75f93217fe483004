"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so Python holds few whole texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """The texts of a column, null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def runs(batches: Iterable[pa.RecordBatch], keys: int = 1) -> Iterator[pa.Table]:
    """Sorted rows as one table per run that agrees in the first ``keys`` columns, all of them longs."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], 1)
        starts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if held and tuple(key[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(key[start])
    if held:
        yield pa.Table.from_batches(held)
