"""Hot keys: one case id and one city carry a third of all lines.

The table is the sf0.001 line list plus copies of one of its lines (and
corrected copies with another care status) appended at the end, and a change
feed with many changes for that case.  Results must still match the
expected-result SQL exactly.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.plans import feed, histories, quality, surveillance
from caseflow.sources.tables import table_path
from tests.helpers import duck, mismatches

HOT_KEY_JOBS = [
    (jobs.duplicate_case_lines, quality.DUPLICATE_CASE_LINES_SQL),
    (jobs.conflicting_case_ids, quality.CONFLICTING_CASE_IDS_SQL),
    (jobs.case_id_summary, quality.CASE_ID_SUMMARY_SQL),
    (jobs.deduplicated_line_list, quality.DEDUPLICATED_LINE_LIST_SQL),
    (jobs.late_reported_cases, quality.LATE_REPORTED_CASES_SQL),
    (jobs.apply_case_updates, feed.APPLY_CASE_UPDATES_SQL),
    (jobs.status_transitions, feed.STATUS_TRANSITIONS_SQL),
    (jobs.hospitalised_by_department, feed.HOSPITALISED_BY_DEPARTMENT_SQL),
    (jobs.curated_case_table, histories.CURATED_CASES_SQL),
    (jobs.daily_hospital_occupancy, surveillance.DAILY_HOSPITAL_OCCUPANCY_SQL),
]


@pytest.fixture(scope="module")
def skewed_dir(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    cases = spark.read.parquet(table_path(sf0001, "case_reports"))
    n = cases.count()
    hot = cases.orderBy("case_id").limit(1)
    copies = hot.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(n // 3 - 1))))
    corrected = copies.withColumn(
        "care_status", F.when(F.col("copy") % 7 == 0, F.lit("Hospital")).otherwise(F.col("care_status"))
    ).drop("copy")
    skewed = cases.unionByName(corrected)
    # One file, the sf0.001 lines first: the appended copies come last in row order.
    skewed.coalesce(1).write.parquet(str(folder / "case_reports.parquet"))
    updates = spark.read.parquet(table_path(sf0001, "case_updates"))
    hot_id = hot.first().case_id
    feed_copies = spark.range(500).select(
        (F.col("id") + 10_000_000).alias("update_id"),
        F.lit(hot_id).cast("bigint").alias("case_id"),
        F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id") % 50).cast("timestamp_ntz").alias("published_at"),
        F.when(F.col("id") % 2 == 0, F.lit("Hospital UCI")).otherwise(F.lit("Casa")).alias("care_status"),
        F.lit(None).cast("string").alias("health_status"),
        F.lit(None).cast("string").alias("recovered_at"),
        F.lit(None).cast("string").alias("died_at"),
    )
    updates.unionByName(feed_copies).coalesce(1).write.parquet(str(folder / "case_updates.parquet"))
    for name in ("municipalities", "people"):
        spark.read.parquet(table_path(sf0001, name)).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job,sql", HOT_KEY_JOBS, ids=[j.__name__ for j, _ in HOT_KEY_JOBS])
def test_hot_keys_give_exact_results(spark, skewed_dir, job, sql):
    problems = mismatches(job(spark, skewed_dir), sql, duck(skewed_dir))
    assert not problems, problems
