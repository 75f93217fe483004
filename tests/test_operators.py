"""Operators checked against brute-force answers on small tables built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from caseflow.operators import (
    conflicting_case_ids,
    current_state,
    deal_by_case,
    distinct_lines,
    duplicate_groups,
    exclusive_prefix_max,
    last_line_per_case,
    top_k,
    count_by,
)
from caseflow.sources.tables import LINE_ORDER


def brute_prefix(rows):
    out = {}
    for key in {k for k, _ in rows}:
        values = [v for k, v in rows if k < key and v is not None]
        out[key] = max(values) if values else None
    return out


def test_prefix_max_matches_brute_force(spark):
    rng = random.Random(11)
    keys = [rng.choice([rng.randint(-5000, 5000), rng.randint(-(2**62), 2**62)]) for _ in range(400)]
    keys += [0, -1, 2**63 - 1, -(2**63)]
    rows = [(k, rng.choice([None, rng.randint(0, 1000)])) for k in keys for _ in range(rng.randint(1, 3))]
    df = spark.createDataFrame(rows, "k long, v int")
    for bits in (4, 16):
        got = {r.k: r.prior_max for r in exclusive_prefix_max(df, "k", "v", bits=bits).collect()}
        assert got == brute_prefix(rows), bits


def test_prefix_max_on_hot_key(spark):
    rows = [(5, 10)] * 3000 + [(1, 3), (9, None), (12, 1)]
    got = {r.k: r.prior_max for r in exclusive_prefix_max(spark.createDataFrame(rows, "k long, v int"), "k", "v").collect()}
    assert got == {1: None, 5: 3, 9: 10, 12: 10}


def _lines(spark):
    # Made-up lines: case 1 repeated, case 2 corrected, case 3 once.
    rows = [
        (1, "Casa", "Leve", 0),
        (1, "Casa", "Leve", 1),
        (2, "Casa", None, 2),
        (3, None, "Leve", 3),
        (2, "Recuperado", None, 4),
        (1, "Casa", "Leve", 5),
    ]
    df = spark.createDataFrame(rows, "case_id long, care_status string, health_status string, pos long")
    return df.withColumn(LINE_ORDER, F.struct(F.lit("f").alias("file"), F.col("pos").alias("row"))).drop("pos")


def test_duplicates_and_conflicts(spark):
    lines = _lines(spark)
    assert sorted(tuple(r) for r in duplicate_groups(lines).collect()) == [(1, 3)]
    assert distinct_lines(lines).count() == 4
    conflicts = [tuple(r) for r in conflicting_case_ids(lines).collect()]
    assert conflicts == [(2, 2, 2, 2)]


def test_last_line_and_current_state(spark):
    lines = _lines(spark)
    last = {r.case_id: r.care_status for r in last_line_per_case(lines, ["care_status"]).collect()}
    assert last == {1: "Casa", 2: "Recuperado", 3: None}
    # Made-up changes: two for case 3 with equal times (greater id wins), one copy delivered twice,
    # one for an unknown case.
    changes = spark.createDataFrame(
        [
            (10, 3, "2020-05-01 00:00:00", "Hospital", None, None, None),
            (11, 3, "2020-05-01 00:00:00", None, "Grave", None, None),
            (12, 1, "2020-04-01 00:00:00", "Fallecido", "Fallecido", None, "2020-03-30"),
            (12, 1, "2020-04-01 00:00:00", "Fallecido", "Fallecido", None, "2020-03-30"),
            (13, 99, "2020-04-01 00:00:00", "Casa", None, None, None),
        ],
        "update_id long, case_id long, published_at string, care_status string, health_status string, "
        "recovered_at string, died_at string",
    ).withColumn("published_at", F.col("published_at").cast("timestamp_ntz"))
    lines = lines.withColumn("recovered_at", F.lit(None).cast("string")).withColumn("died_at", F.lit(None).cast("string"))
    state = {r.case_id: r for r in current_state(lines, changes).collect()}
    assert set(state) == {1, 2, 3}
    assert (state[3].care_status, state[3].health_status, state[3].update_id) == (None, "Grave", 11)
    assert (state[1].care_status, state[1].died_at, state[1].update_id) == ("Fallecido", "2020-03-30", 12)
    assert (state[2].care_status, state[2].update_id, state[2].updated_at) == ("Recuperado", None, None)


def test_dealing_keeps_rare_cases_whole_and_frequent_ones_last(spark):
    # Made-up rows: case 7 has half of them, others come once or twice, one id is missing.
    ids = [7] * 200 + [*range(1000, 1195), 1000, 1001, None, None]
    rows = [(case_id, f"text {i}" if i % 3 else None, i) for i, case_id in enumerate(ids)]
    table = spark.createDataFrame(rows, "case_id long, care_status string, pos long")
    lines = table.withColumnRenamed("pos", LINE_ORDER)
    changes = table.withColumnRenamed("pos", "update_id").withColumn("published_at", F.col("update_id") % 2)
    dealt, dealt_changes = deal_by_case(lines, changes, F.col("update_id") < 100)
    assert sorted((tuple(r) for r in dealt.collect()), key=lambda r: r[2]) == [
        r for r in rows if r[0] != 7 or r[2] == 199
    ]
    assert sorted(r.update_id for r in dealt_changes.collect()) == [99, *range(199, len(rows))]


def test_top_k_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "d string")
    assert [tuple(r) for r in top_k(count_by(df, "d"), "d", 3).collect()] == [("c", 2), ("a", 1), ("b", 1)]
    assert [tuple(r) for r in top_k(count_by(df, "d"), "d", 10).collect()][-1] == (None, 1)
