"""Relations that must hold between reports on the same line list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.plans import breakdowns, dates, feed, outcomes, overview, quality
from caseflow.storage import read_latest_run


@pytest.fixture(scope="module")
def cases(spark, sf001):
    return jobs.cases_table(spark, sf001).cache()


def total(df, column="n_cases"):
    return df.agg(F.sum(column)).first()[0]


def test_breakdowns_sum_to_the_line_count(cases):
    n = overview.total_cases(cases).first().n_cases
    for report in (
        overview.cases_by_care_status,
        overview.cases_by_health_status,
        outcomes.cases_by_sex,
        breakdowns.cases_by_case_type,
        breakdowns.cases_by_department_and_care_status,
        breakdowns.cases_by_health_and_care_status,
        breakdowns.care_status_by_sex,
        breakdowns.age_sex_pyramid,
        breakdowns.recovery_period_counts,
        breakdowns.diagnosis_month_counts,
        breakdowns.monthly_cases_by_department,
        breakdowns.weekly_cases_by_department,
    ):
        assert total(report(cases)) == n, report.__name__


def test_cohort_rows_match_their_counts(cases):
    assert overview.ethnic_cases(cases).count() == overview.ethnic_case_count(cases).first().n_cases
    assert outcomes.recovery_days(cases).count() == outcomes.recovered_count(cases).first().n_cases
    assert outcomes.days_to_death(cases).count() == outcomes.deceased_count(cases).first().n_cases
    assert total(breakdowns.ethnic_groups_by_department(cases)) == overview.ethnic_case_count(cases).first().n_cases


def test_recovered_slice_of_sex_by_status(cases):
    sliced = breakdowns.care_status_by_sex(cases).where("care_status = 'Recuperado'").drop("care_status")
    assert sorted(map(tuple, sliced.collect()), key=str) == sorted(
        map(tuple, outcomes.recovered_by_sex(cases).collect()), key=str
    )


def test_status_cross_tab_collapses_to_status_counts(cases):
    collapsed = breakdowns.cases_by_health_and_care_status(cases).groupBy("care_status").agg(
        F.sum("n_cases").alias("n_cases")
    )
    expected = overview.cases_by_care_status(cases)
    assert collapsed.exceptAll(expected).count() == 0 and expected.exceptAll(collapsed).count() == 0


def test_department_in_cohort_ignores_the_top_20_cut(cases):
    counts = breakdowns.cases_in_department(cases, "Quindío").first()
    full = overview.ethnic_cases_in_department(cases, "Quindío").first()
    assert counts.n_cases >= full.n_cases > 0


def test_text_audit_partitions_every_column(cases):
    n = cases.count()
    for row in quality.milestone_text_audit(cases).collect():
        assert row.n_null + row.n_placeholder + row.n_unreadable + row.n_dated == n


def test_case_id_summary_laws(cases):
    row = quality.case_id_summary(cases).first()
    assert row.n_case_ids <= row.n_distinct_lines <= row.n_lines
    assert row.n_surplus == row.n_lines - row.n_case_ids


def test_epidemic_curve_ends_at_the_dated_lines(cases):
    curve = breakdowns.daily_epidemic_curve(cases).orderBy(F.desc("diagnosis_date")).first()
    dated = dates.case_dates(cases).where("diagnosis_date IS NOT NULL").count()
    assert curve.cumulative_cases == dated


def test_current_state_has_one_row_per_case(spark, sf001):
    lines = jobs.cases_table(spark, sf001, with_order=True)
    updates = jobs.updates_table(spark, sf001)
    distinct_ids = lines.select("case_id").distinct().count()
    state = feed.apply_case_updates(lines, updates)
    assert state.count() == distinct_ids == state.select("case_id").distinct().count()
    assert total(feed.current_care_status_counts(lines, updates)) == distinct_ids
    assert total(feed.status_transitions(lines, updates)) == distinct_ids
    again = feed.apply_case_updates(jobs.cases_table(spark, sf001, with_order=True), updates)
    assert state.exceptAll(again).count() == 0


def test_publish_current_state_quarantines_orphans(spark, sf001, tmp_path):
    lines = jobs.cases_table(spark, sf001, with_order=True)
    updates = jobs.updates_table(spark, sf001)
    paths = feed.publish_current_state(lines, updates, str(tmp_path))
    quarantined = read_latest_run(spark, paths["quarantine"])
    known = lines.select("case_id").distinct()
    assert quarantined.join(known, "case_id").count() == 0
    assert quarantined.count() == quality.orphan_case_updates(updates, lines).count()
    # A second run over the same input publishes a new run with the same content.
    first = read_latest_run(spark, paths["current_state"]).collect()
    feed.publish_current_state(lines, updates, str(tmp_path))
    assert sorted(first, key=lambda r: r.case_id) == sorted(
        read_latest_run(spark, paths["current_state"]).collect(), key=lambda r: r.case_id
    )
    assert spark.read.parquet(paths["current_state"]).select("run_id").distinct().count() == 2
