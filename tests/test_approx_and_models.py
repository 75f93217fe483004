"""Approximate summaries within their error bounds; models by held-out quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.functions.parsing import milestone_date
from caseflow.plans import approx, models


@pytest.fixture(scope="module")
def cases(spark, sf001):
    return jobs.cases_table(spark, sf001)


def test_approx_distinct_case_ids(cases):
    row = approx.approx_distinct_case_ids(cases).first()
    exact = cases.select("case_id").distinct().count()
    assert row.n_lines == cases.count()
    assert abs(row.n_case_ids - exact) <= 0.02 * exact


def test_approx_distinct_cities(cases):
    got = {r.department: r.n_cities for r in approx.approx_distinct_cities_by_department(cases).collect()}
    exact = {
        r.department: r.n
        for r in cases.groupBy("department").agg(F.count_distinct("city").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for department, n in exact.items():
        assert abs(got[department] - n) <= 0.05 * n, department


def test_approx_quartiles_ranks(cases):
    row = approx.approx_recovery_days_quartiles(cases).first()
    days = sorted(
        r.d
        for r in cases.where(F.col("care_status") == "Recuperado")
        .select(F.datediff(milestone_date("recovered_at"), milestone_date("diagnosed_at")).alias("d"))
        .where("d IS NOT NULL")
        .collect()
    )
    n = len(days)
    assert row.n_cases == n
    assert row.q25 <= row.q50 <= row.q75
    for q, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        lo = sum(1 for d in days if d < value)
        hi = sum(1 for d in days if d <= value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _auc(pairs):
    positives = [p for p, y in pairs if y == 1]
    negatives = [p for p, y in pairs if y == 0]
    wins = 0.0
    negatives.sort()
    import bisect

    for p in positives:
        below = bisect.bisect_left(negatives, p)
        ties = bisect.bisect_right(negatives, p) - below
        wins += below + 0.5 * ties
    return wins / (len(positives) * len(negatives))


def test_death_risk_model_quality(spark, sf001, tmp_path):
    cases = jobs.cases_table(spark, sf001, with_order=True)
    result = models.death_risk_model(cases, model_path=str(tmp_path / "model"))
    evaluation = result.evaluation.first()
    assert evaluation.area_under_roc >= 0.80
    assert abs(evaluation.mean_death_probability - evaluation.observed_death_share) <= 0.2 * evaluation.observed_death_share
    scores = result.scores
    assert scores.where("death_probability < 0 OR death_probability > 1").count() == 0
    assert scores.count() == scores.select("case_id").distinct().count()
    # Held-out AUC recomputed by hand from per-case scores of held-out closed cases.
    held = (
        cases.where(F.col("care_status").isin("Recuperado", "Fallecido"))
        .where(F.pmod(F.xxhash64(F.col("case_id"), F.lit(7)), F.lit(5)) == 0)
        .select("case_id", (F.col("care_status") == "Fallecido").cast("int").alias("y"))
        .dropDuplicates(["case_id"])
    )
    pairs = [(r.death_probability, r.y) for r in held.join(scores, "case_id").collect()]
    assert _auc(pairs) >= 0.75
    again = models.death_risk_model(cases).scores
    assert scores.exceptAll(again).count() == 0
    assert (tmp_path / "model").exists()
    later = models.score_with_saved_model(cases, str(tmp_path / "model"))
    assert scores.exceptAll(later).count() == 0


def test_death_risk_is_judged_per_case(spark, sf001):
    """Every line comes five more times; a case still counts once."""
    cases = jobs.cases_table(spark, sf001, with_order=True)
    repeated = cases.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(5)))).drop("_copy")
    evaluation = models.death_risk_model(repeated).evaluation.first()
    held = cases.where(F.col("care_status").isin("Recuperado", "Fallecido")).where(
        F.pmod(F.xxhash64(F.col("case_id"), F.lit(7)), F.lit(5)) == 0
    )
    assert 0 < evaluation.n_held_out <= held.select("case_id").distinct().count()


def test_department_clusters(cases):
    clusters = models.department_outcome_clusters(cases, k=4)
    rows = clusters.collect()
    assert len(rows) == cases.selectExpr("substr(city_code, 1, 2)").distinct().count()
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
    assert len({r.cluster for r in rows}) > 1
