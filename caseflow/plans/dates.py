"""The dates job: per line, diagnosis and recovery dates with labels and parts.

Every report here is a projection of the line list: one row per line, no
shuffle, computed in a single code-generated stage next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.calendar import (
    calendar_period,
    month_abbr,
    month_name,
    month_text,
    week_year_period,
    year_text,
)
from caseflow.functions.parsing import milestone_date
from caseflow.plans.sql_text import date_sql


def case_dates(cases: DataFrame) -> DataFrame:
    """Per line: case id, care status and the diagnosis and recovery dates."""
    return cases.select(
        "case_id",
        "care_status",
        milestone_date("diagnosed_at").alias("diagnosis_date"),
        milestone_date("recovered_at").alias("recovery_date"),
    )


def case_month_labels(cases: DataFrame) -> DataFrame:
    """``case_dates`` with the diagnosis month name and recovery month, year and number texts."""
    dates = case_dates(cases)
    return dates.withColumns(
        {
            "diagnosis_month_name": month_name("diagnosis_date"),
            "recovery_month_abbr": month_abbr("recovery_date"),
            "recovery_year": year_text("recovery_date"),
            "recovery_month_num": month_text("recovery_date"),
        }
    )


def diagnosis_date_parts(cases: DataFrame) -> DataFrame:
    """Per line, the diagnosis date with its month, year, day of month and day of year."""
    d = F.col("diagnosis_date")
    return case_dates(cases).select(
        d,
        F.month(d).alias("month_num"),
        F.year(d).alias("year_num"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
    )


def recovery_period(cases: DataFrame, week_year: bool = False) -> DataFrame:
    """``case_dates`` with the recovery period, year and two-digit month as one text.

    By default the year is the calendar year.  ``week_year=True`` uses the
    week-based year (weeks Sunday to Saturday, week 1 holding 1 January), so
    2020-12-28 gives '202112': the label that the 'YYYY' date pattern gave in
    Spark releases before 3.0.  Null, never empty, without a recovery date.
    """
    period = week_year_period if week_year else calendar_period
    return case_dates(cases).withColumn("recovery_period", period("recovery_date"))


def case_dates_report(cases: DataFrame) -> DataFrame:
    """All outputs of the dates job side by side, one row per line."""
    d = F.col("diagnosis_date")
    return case_month_labels(cases).select(
        "*",
        calendar_period("recovery_date").alias("recovery_period"),
        F.month(d).alias("month_num"),
        F.year(d).alias("year_num"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
    )


def dates_outputs(cases: DataFrame) -> dict[str, DataFrame]:
    """The separate results of the dates job, by name."""
    return {
        "case_dates": case_dates(cases),
        "case_month_labels": case_month_labels(cases),
        "diagnosis_date_parts": diagnosis_date_parts(cases),
        "recovery_period": recovery_period(cases),
    }


_DATES_CTE = (
    "WITH d AS (SELECT case_id, care_status, "
    f"{date_sql('diagnosed_at')} AS diagnosis_date, {date_sql('recovered_at')} AS recovery_date "
    "FROM case_reports) "
)

# Expected-result queries (DuckDB SQL).
CASE_DATES_SQL = _DATES_CTE + "SELECT * FROM d"
CASE_MONTH_LABELS_SQL = _DATES_CTE + (
    "SELECT *, strftime(diagnosis_date, '%B') AS diagnosis_month_name, "
    "strftime(recovery_date, '%b') AS recovery_month_abbr, "
    "strftime(recovery_date, '%Y') AS recovery_year, "
    "strftime(recovery_date, '%m') AS recovery_month_num FROM d"
)
DIAGNOSIS_DATE_PARTS_SQL = _DATES_CTE + (
    "SELECT diagnosis_date, CAST(month(diagnosis_date) AS INTEGER) AS month_num, "
    "CAST(year(diagnosis_date) AS INTEGER) AS year_num, "
    "CAST(dayofmonth(diagnosis_date) AS INTEGER) AS day_of_month, "
    "CAST(dayofyear(diagnosis_date) AS INTEGER) AS day_of_year FROM d"
)
RECOVERY_PERIOD_SQL = _DATES_CTE + (
    "SELECT *, strftime(recovery_date, '%Y%m') AS recovery_period FROM d"
)
RECOVERY_PERIOD_WEEK_YEAR_SQL = _DATES_CTE + (
    "SELECT *, strftime(recovery_date + CAST(6 - dayofweek(recovery_date) AS INTEGER), '%Y') "
    "|| strftime(recovery_date, '%m') AS recovery_period FROM d"
)
CASE_DATES_REPORT_SQL = _DATES_CTE + (
    "SELECT *, strftime(diagnosis_date, '%B') AS diagnosis_month_name, "
    "strftime(recovery_date, '%b') AS recovery_month_abbr, "
    "strftime(recovery_date, '%Y') AS recovery_year, "
    "strftime(recovery_date, '%m') AS recovery_month_num, "
    "strftime(recovery_date, '%Y%m') AS recovery_period, "
    "CAST(month(diagnosis_date) AS INTEGER) AS month_num, "
    "CAST(year(diagnosis_date) AS INTEGER) AS year_num, "
    "CAST(dayofmonth(diagnosis_date) AS INTEGER) AS day_of_month, "
    "CAST(dayofyear(diagnosis_date) AS INTEGER) AS day_of_year FROM d"
)
