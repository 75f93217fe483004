"""Forecasts, totals from new files, alerts across restarts, and linked people."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.plans import linkage, surveillance
from caseflow.schema import RAW_CASE_SCHEMA
from caseflow.sources.tables import LINE_ORDER


def test_forecast_beats_repeating_the_last_known_week(spark, sf001):
    found = {(r.department_name, r.week_start): r for r in jobs.weekly_case_forecast(spark, sf001).collect()}
    two_weeks = dt.timedelta(days=14)
    pairs = [(r, found.get((d, w - two_weeks))) for (d, w), r in found.items()]
    error = sum(abs(r.n_expected - r.n_cases) for r, known in pairs if known)
    repeated = sum(abs(known.n_cases - r.n_cases) for r, known in pairs if known)
    assert error < 0.95 * repeated
    assert all(r.n_expected >= 0 for r in found.values())


def test_later_lines_change_no_forecast(spark, sf0001):
    cases = jobs.cases_table(spark, sf0001)
    places = jobs.municipalities_table(spark, sf0001)
    week = dt.date(2021, 3, 1)
    late = F.col("notified_at") >= str(week - dt.timedelta(days=7))
    # Every later line three times, apart from the last week of all, which ends the table.
    more = cases.unionByName(cases.where(late)).unionByName(cases.where(late))
    expected = lambda lines: {
        (r.department_name, r.week_start): r.n_expected
        for r in surveillance.weekly_case_forecast(lines, places).where(F.col("week_start") <= F.lit(week)).collect()
    }
    assert expected(more) == expected(cases)


def test_occupancy_follows_each_change(spark):
    # Made-up cases: 1 has an earlier line and two changes on one day, 2 a change from before its
    # notification that was delivered twice, 3 an unknown place, 4 no date, and one has no id.
    rows = [
        (1, "Hospital UCI", 10, "2020-05-01"),
        (1, "Hospital", 10, "2020-05-01"),
        (2, "Casa", 10, "2020-05-03"),
        (3, "Hospital", 99, "2020-05-01"),
        (4, "Hospital", 10, "-   -"),
        (None, "Casa", 20, "2020-05-02"),
    ]
    lines = spark.createDataFrame(
        [(*row, ("file", i)) for i, row in enumerate(rows)],
        "case_id long, care_status string, city_code long, notified_at string, "
        f"{LINE_ORDER} struct<file: string, row: long>",
    )
    changes = spark.createDataFrame(
        [
            (1, 1, dt.datetime(2020, 5, 2, 10), "Casa"),
            (2, 1, dt.datetime(2020, 5, 2, 12), "Hospital UCI"),
            (3, 1, dt.datetime(2020, 5, 4), None),
            (4, 2, dt.datetime(2020, 5, 1), "Hospital"),
            (4, 2, dt.datetime(2020, 5, 1), "Hospital"),
            (5, 2, dt.datetime(2020, 5, 5), "Recuperado"),
            (6, None, dt.datetime(2020, 5, 3), "Hospital UCI"),
            (7, 50, dt.datetime(2020, 5, 9), "Hospital"),
        ],
        "update_id long, case_id long, published_at timestamp_ntz, care_status string",
    )
    places = spark.createDataFrame([(10, "North"), (20, "South")], "city_code long, department_name string")
    occupied: dict = {"North": [], "South": []}
    for r in surveillance.daily_hospital_occupancy(lines, changes, places).orderBy("day").collect():
        occupied[r.department_name].append((r.day.day, r.n_hospital, r.n_icu))
    assert occupied == {
        "North": [(1, 1, 0), (2, 0, 1), (3, 1, 1), (4, 1, 0), (5, 0, 0)],
        "South": [(1, 0, 0), (2, 0, 0), (3, 0, 1), (4, 0, 1), (5, 0, 1)],
    }
    assert surveillance.daily_hospital_occupancy(lines.limit(0), changes, places).count() == 0


def test_totals_from_new_files(spark, sf001, tmp_path):
    cases, places = jobs.cases_table(spark, sf001), jobs.municipalities_table(spark, sf001)
    files, work = str(tmp_path / "files"), str(tmp_path / "work")
    in_parts = lambda part: cases.where(F.pmod(F.xxhash64("case_id", "age"), F.lit(3)) == part)
    for part in range(3):
        in_parts(part).coalesce(2).write.mode("append").parquet(files)
        totals = jobs.incremental_department_totals(spark, files, places, work)
    # A file delivered again under its path is not counted again.
    again = next(str(f) for f in (tmp_path / "files").iterdir() if f.suffix == ".parquet")
    os.utime(again)
    totals = {r.department_name: r for r in jobs.incremental_department_totals(spark, files, places, work).collect()}
    lines = cases.join(places, "city_code").withColumn("years", F.trim("age").try_cast("double").cast("int"))
    rows: dict = {}
    for row in lines.select("department_name", "case_id", "care_status", "years").collect():
        rows.setdefault(row.department_name, []).append(row)
    assert set(totals) == set(rows)
    for department, found in rows.items():
        total = totals[department]
        assert total.n_cases == len(found)
        assert total.n_deceased == sum(r.care_status == "Fallecido" for r in found)
        assert total.n_case_ids == pytest.approx(len({r.case_id for r in found}), rel=0.05)
        ages = [r.years for r in found if r.years is not None]
        assert sum(a < total.median_age for a in ages) <= 0.51 * len(ages)
        assert sum(a > total.median_age for a in ages) <= 0.51 * len(ages)


def test_agreement_and_hot_names(spark, monkeypatch):
    # Made-up people; half of them share one name.
    rows = [(i, f"Name{i * 7919 % 1000}", "", f"Family{i * 104729 % 1000}", str(20_000 + i * 37), "") for i in range(300)]
    rows += [(1_000 + i, "Ana", "", "Paz", str(30_000 + i * 41), "") for i in range(300)]
    rows += [(2_000 + i, r[1].upper(), "", r[3][:-1], r[4], "") for i, r in enumerate(rows[:30])]
    schema = "case_id long, first_name string, middle_name string, last_name string, dob string, gender string"
    records = spark.createDataFrame(rows, schema)
    for limit in (2_000, 50):
        monkeypatch.setattr(linkage, "MAX_GROUP", limit)
        links = linkage.link_people(records).where("match_probability >= 0.5").collect()
        assert {(r.case_id_a, r.case_id_b) for r in links} == {(i, 2_000 + i) for i in range(30)}
    assert linkage.link_people(records.limit(0)).count() == 0
