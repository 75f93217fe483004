"""Mined triplets against scoring all pairs in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from caseflow.llm import hard_negatives
from caseflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def plain_triplets(rows, positives=5, negatives=10):
    """The expected rows, for anchors with an id divisible by 4."""
    usable = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, label, vector, _ in rows
        if i is not None and label is not None and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = []
    for anchor, label, vector in usable:
        if anchor % 4:
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, other)), i, of)
            for i, of, other in usable
            if i != anchor and len(other) == len(vector)
        )
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [
                (i, -score) for score, i, of in scored
                if of != label and 30 * -best <= 100 * -score <= 90 * -best
            ][:negatives]
            expected += [(anchor, positive, rank, i, -best, score) for rank, (i, score) in enumerate(fits, 1)]
    return sorted(expected)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(hard_negatives, "_BLOCK_ANCHORS", 10)
        monkeypatch.setattr(hard_negatives, "_BLOCK_VECTORS", 60)
    draw = random.Random(3)
    rows = []
    for i in range(300):
        vector = [round(draw.gauss(0.1, 0.3), 1) for _ in range(3)]
        rows.append((i, draw.randrange(3), vector, "x"))
    rows[8] = (8, rows[8][1], [0.0, 0.0, 0.0], "x")  # scores 0 with everything
    rows[12] = (12, None, [0.5, 0.1, 0.1], "x")
    rows += [(400, 0, [0.1, None, 0.2], "x"), (404, 1, [0.1, math.nan, 0.2], "x"), (408, 1, None, None)]
    rows += [(412, 7, [0.5, 0.5, 0.5], "x"), (416, 2, [0.5, 0.5], "x"), (417, 2, [1.0, 0.5], "x"), (None, 1, [0.5] * 3, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect()
    assert sorted(map(tuple, found)) == plain_triplets(rows)
    assert len(found) > 1_000


def test_odd_tables(spark):
    huge = [(0, 1, [1e30, 1.0], ""), (1, 1, [1e30, 1.0], ""), (2, 2, [0.5, 0.5], ""), (0, 1, [1e30, 1.0], "")]
    vectors = spark.createDataFrame(huge, SCHEMA)
    assert mine_hard_negatives(vectors, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
