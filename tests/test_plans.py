"""Physical plans: the shapes that keep the jobs fast on large line lists."""

from __future__ import annotations

import re

import pytest

from caseflow import jobs
from caseflow.operators import distinct_lines, duplicate_groups, lines
from caseflow.plans import histories, overview, surveillance


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PER_LINE = [
    jobs.case_dates,
    jobs.case_month_labels,
    jobs.diagnosis_date_parts,
    jobs.recovery_period,
    jobs.recovery_period_week_year,
    jobs.case_dates_report,
    jobs.recovery_days,
    jobs.days_to_death,
    jobs.cases_with_status,
    jobs.ethnic_cases,
    jobs.invalid_ages,
    jobs.milestone_order_violations,
    jobs.outcome_date_gaps,
]

SPARK_ONLY = PER_LINE + [
    jobs.covid_overview,
    jobs.top_departments,
    jobs.avg_age_by_sex,
    jobs.conflicting_case_ids,
    jobs.case_id_summary,
    jobs.late_reported_cases,
    jobs.current_care_status_counts,
    jobs.hospitalised_by_department,
    jobs.growth_rate_by_department,
    jobs.median_recovery_days_by_age_band,
    jobs.approx_distinct_case_ids,
    jobs.active_cases_curve,
    jobs.recovery_survival_curve,
    jobs.fatality_trend_by_month,
    jobs.age_standardised_fatality_by_department,
    jobs.care_status_at_cutoff,
]


@pytest.mark.parametrize("job", PER_LINE, ids=[j.__name__ for j in PER_LINE])
def test_per_line_reports_do_not_shuffle(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    assert "Exchange" not in plan
    # "*(n)" marks operators compiled together by whole-stage code generation.
    assert "*(1) Project" in plan or "*(1) Filter" in plan or "*(1) Generate" in plan


@pytest.mark.parametrize("job", SPARK_ONLY, ids=[j.__name__ for j in SPARK_ONLY])
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_status_filter_reaches_the_scan(spark, sf0001):
    plan = physical(jobs.recovery_days(spark, sf0001))
    assert "EqualTo(care_status,Recuperado)" in plan
    assert "ReadSchema: struct<city:string,care_status:string,diagnosed_at:string,recovered_at:string>" in plan


def test_rankings_use_top_k(spark, sf0001):
    for job in (jobs.top_departments, jobs.ethnic_top_departments, jobs.top_cities, jobs.case_preview):
        assert "TakeOrderedAndProject" in physical(job(spark, sf0001)), job.__name__


def test_overview_is_one_aggregate(spark, sf0001):
    df = overview.covid_overview(jobs.cases_table(spark, sf0001))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Expand") == 1
    assert plan.count("Scan parquet") == 1


def test_counts_aggregate_map_side(spark, sf0001):
    plan = physical(jobs.cases_by_department_and_care_status(spark, sf0001))
    assert "partial_count" in plan


def test_department_rollups_aggregate_before_the_join(spark, sf0001):
    df = jobs.incidence_by_department(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join")
    assert "Aggregate [city_code" in plan[join_at:]


@pytest.mark.parametrize("operator", [duplicate_groups, distinct_lines])
def test_lines_are_dealt_before_they_are_compared(spark, sf0001, operator):
    # Nearly all lines differ, so comparing them where they are read would hold them all in memory.
    plan = physical(operator(jobs.cases_table(spark, sf0001)))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("report", [histories.curated_cases, surveillance.daily_hospital_occupancy])
def test_cases_are_put_together_only_where_they_meet(spark, sf0001, report, monkeypatch):
    # Few lines share a case, so combining them where they are read would sort them all there.
    monkeypatch.setattr(lines, "_DEALT_PER_TASK", 100)
    cases, updates = jobs.cases_table(spark, sf0001, with_order=True), jobs.updates_table(spark, sf0001)
    plan = physical(report(cases, updates, jobs.municipalities_table(spark, sf0001)))
    # The number of tasks follows the number of rows.
    n_tasks = (cases.count() + updates.count()) // 100 + 1
    shuffles = re.findall(r"Exchange hashpartitioning\(case_id#\d+L?, (\d+)\), (\w+)", plan)
    assert shuffles == [(str(n_tasks), "REPARTITION_BY_NUM")] * 2
