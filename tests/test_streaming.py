"""Streaming jobs: several micro-batches, restarts from the checkpoint, late and repeated rows.

The source tables are cut into files that arrive one per micro-batch.  A
first run reads half of them and stops; a second run with the same
checkpoint reads the rest.  The final result must equal the batch answer
over the whole table, with nothing lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseflow import jobs
from caseflow.schema import RAW_CASE_SCHEMA
from caseflow.streaming import (
    latest_status_updates,
    status_change_counts,
)


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Cut a Parquet file into ``parts`` files in row order (not yet visible to a stream)."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    staged = []
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        path = os.path.join(folder, f".part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    return staged


def _publish(staged: list[str]) -> None:
    for path in staged:
        os.rename(path, os.path.join(os.path.dirname(path), os.path.basename(path)[1:]))


def _write_lines(folder, name, days, first_id=0):
    """Publish a file of made-up lines notified on some days, with case ids from ``first_id`` on."""
    rows = {c: [None] * len(days) for c in RAW_CASE_SCHEMA.fieldNames()}
    rows["case_id"] = list(range(first_id, first_id + len(days)))
    rows["city_code"] = [1] * len(days)
    rows["notified_at"] = [f"{d.isoformat()}T00:00:00.000" for d in days]
    kind = lambda c: pa.int64() if c in ("case_id", "city_code") else pa.string()
    pq.write_table(pa.table(rows, schema=pa.schema([(c, kind(c)) for c in rows])), folder / f".{name}")
    _publish([str(folder / f".{name}")])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.mark.parametrize("order", ["cba", "abc"])
def test_watermark_job_drops_late_lines(spark, tmp_path, order):
    """Lateness follows the case ids, whichever file is the oldest."""
    src = tmp_path / "case_reports.parquet"
    src.mkdir()
    start = dt.date(2020, 3, 2)  # a Monday
    _write_lines(src, "a.parquet", [start + dt.timedelta(days=i) for i in range(0, 70)])
    _write_lines(src, "b.parquet", [start + dt.timedelta(days=69)], 70)
    _write_lines(src, "c.parquet", [start + dt.timedelta(days=i) for i in (3, 60, 150)], 71)
    for age, name in enumerate(order):  # the stream takes older files first
        os.utime(src / f"{name}.parquet", (1_600_000_000 - 60 * age,) * 2)
    found = jobs.windowed_notifications_watermark(spark, str(tmp_path), str(tmp_path / "work"))
    weeks = {r.week_start: r.n_cases for r in found.collect()}
    assert weeks[start] == 7
    assert weeks[start + dt.timedelta(days=56)] == 8
