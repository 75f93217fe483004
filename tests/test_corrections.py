"""Reports on open, undated and misdated cases, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from caseflow import jobs
from caseflow.functions.parsing import age_years, milestone_date
from caseflow.plans import approx, breakdowns, models, overview
from caseflow.schema import RAW_CASE_SCHEMA
from caseflow.storage import read_latest_run, write_run


def lines(spark, *rows: dict):
    """Case lines made up for the test; what a row doesn't name is null."""
    names = RAW_CASE_SCHEMA.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_CASE_SCHEMA)


@pytest.fixture
def outcomes(spark):
    day = {"diagnosed_at": "2020-05-01", "age": "30", "notified_at": "2020-05-11T00:00:00.000"}
    return lines(
        spark,
        day | {"care_status": "Casa"},
        day | {"care_status": "Recuperado", "recovered_at": "2020-05-05"},
        day | {"care_status": "Recuperado", "recovered_at": "-   -"},
        day | {"care_status": "Fallecido", "died_at": "2020-04-20"},
        day | {"care_status": None},
    )


def test_open_cases_stay_active(outcomes):
    rows = [tuple(r) for r in breakdowns.active_cases_curve(outcomes).orderBy("day").collect()]
    assert rows == [(dt.date(2020, 5, 1), 5, 2, 3), (dt.date(2020, 5, 5), 0, 1, 2)]


def test_undated_outcomes_leave_the_risk_set_at_once(outcomes):
    rows = breakdowns.recovery_survival_curve(outcomes).orderBy("day").collect()
    assert [(r.day, r.n_at_risk, r.n_recovered, r.n_censored) for r in rows] == [
        (0, 5, 0, 2), (4, 3, 1, 0), (10, 2, 0, 2),
    ]
    assert rows[-1].not_recovered == pytest.approx(2 / 3)


def test_spellings_of_a_department_share_a_profile(spark):
    cases = lines(
        spark,
        {"city_code": 63001, "department": "Quindío"},
        {"city_code": 63002, "department": "QUINDIO "},
        {"city_code": 5001, "department": "Otro"},
        {"city_code": None, "department": "Quindío"},
    )
    assert {r.department_code: r.n_cases for r in models.department_profiles(cases).collect()} == {
        63: 2, 50: 1,
    }


def test_totals_of_an_empty_line_list(spark):
    rows = {tuple(r) for r in overview.covid_overview(lines(spark)).collect()}
    assert rows == {("total", None, 0, None), ("ethnic_total", None, 0, None)}


def test_text_edges(spark):
    texts = spark.createDataFrame([("2020-03-31\n", "45.9999999999999999999")], "day string, age string")
    assert texts.select(milestone_date("day"), age_years("age")).first() == (None, 45)
    cities = lines(spark, {"department": "d", "city": ""}, {"department": "d", "city": "x"})
    assert approx.approx_distinct_cities_by_department(cases=cities).first().n_cities == 2


def test_readers_ignore_a_run_that_did_not_finish(spark, tmp_path):
    table = str(tmp_path / "table")
    write_run(spark.range(3), table, "1")
    write_run(spark.range(5), table, "2")
    os.remove(tmp_path / "table" / "run_id=2" / "_SUCCESS")
    assert read_latest_run(spark, table).count() == 3


def test_jobs_keep_their_outputs_where_asked(spark, sf0001, tmp_path):
    work = str(tmp_path / "overview")
    total = jobs.covid_overview(spark, sf0001, work).where("section = 'total'").first().n_cases
    assert set(os.listdir(work)) == {"overview", "preview", "columns", "gender_labels", "top_departments"}
    stream = str(tmp_path / "stream")
    first = jobs.daily_notification_stream(spark, sf0001, stream).collect()
    batches = os.listdir(f"{stream}/result")
    again = jobs.daily_notification_stream(spark, sf0001, stream).collect()
    assert sorted(first) == sorted(again) and os.listdir(f"{stream}/result") == batches
    assert sum(r.n_cases for r in first) <= total
