"""The parsing and labelling expressions on single values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow.functions import (
    age_band,
    age_years,
    leading_date,
    milestone_date,
    milestone_timestamp,
    week_year,
    week_year_period,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("45", 45), (" 45 ", 45), ("45.0", 45), ("45.9", 45), ("-3.7", -3), ("0", 0),
        ("desconocido", None), ("x", None), ("", None), (None, None), ("99999999999", None),
        ("2147483647", 2147483647), ("2147483648", None), ("NaN", None), ("1e2", 100),
    ],
)
def test_age_years(spark, text, expected):
    assert one(spark, age_years, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-03-31T23:50:00.000", dt.date(2020, 3, 31)),
        ("2020-03-31 23:50:00", dt.date(2020, 3, 31)),
        ("2020-03-31", dt.date(2020, 3, 31)),
        ("2020-02-29T00:00:00.000", dt.date(2020, 2, 29)),
        ("2021-02-29T00:00:00.000", None),
        ("-   -", None),
        ("31/03/2020 00:00:00", None),
        ("2020-03-31X", None),
        ("2020-3-31", None),
        ("", None),
        (None, None),
    ],
)
def test_milestone_date(spark, text, expected):
    assert one(spark, milestone_date, text) == expected


def test_leading_date_ignores_what_follows(spark):
    assert one(spark, leading_date, "2020-03-31X") == dt.date(2020, 3, 31)
    assert one(spark, leading_date, "x2020-03-31") is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-03-31T23:50:00.000", dt.datetime(2020, 3, 31, 23, 50)),
        ("2020-03-31 23:50:00", dt.datetime(2020, 3, 31, 23, 50)),
        ("2020-03-31", dt.datetime(2020, 3, 31)),
        ("2020-03-31T23:50:00.123456", dt.datetime(2020, 3, 31, 23, 50, 0, 123456)),
        ("2020-03-31T23:50:00Z", None),
        ("2020-03-31T24:50:00", None),
        ("-   -", None),
        ("31/03/2020 00:00:00", None),
    ],
)
def test_milestone_timestamp(spark, text, expected):
    assert one(spark, milestone_timestamp, text) == expected


def test_milestones_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        assert one(spark, milestone_date, "2020-03-31T23:50:00.000") == dt.date(2020, 3, 31)
        assert one(spark, milestone_timestamp, "2020-03-31T23:50:00.000") == dt.datetime(2020, 3, 31, 23, 50)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    "age,width,band", [(0, 10, 0), (9, 10, 0), (10, 10, 10), (-1, 10, -10), (47, 5, 45), (None, 10, None)]
)
def test_age_band(spark, age, width, band):
    assert one(spark, lambda c: age_band(c, width), age, "int") == band


def test_week_year_matches_us_week_rules(spark):
    # Week-based year: the calendar year of the Saturday ending the date's week (Sunday start).
    days = spark.range(0, 365 * 41).select(F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = days.select("d", week_year("d").alias("y")).collect()
    for row in got:
        saturday = row.d + dt.timedelta(days=(5 - row.d.weekday()) % 7)
        assert row.y == saturday.year, row.d


def test_week_year_period_examples(spark):
    assert one(spark, week_year_period, dt.date(2020, 12, 28), "date") == "202112"
    assert one(spark, week_year_period, dt.date(2021, 1, 1), "date") == "202101"
    assert one(spark, week_year_period, None, "date") is None
