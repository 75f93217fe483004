"""Column-level views of the line list, one parsing or calendar function each.

Every view keeps one row per line with its id, the source text and the
derived value, so a reader can check a single rule over the whole table:
projections, renames, drops, the lenient casts, date parts, date
differences, concatenation and recoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.calendar import month_abbr, month_name, month_text, year_text
from caseflow.functions.parsing import age_years, milestone_date, upper_sex
from caseflow.operators.aggregates import count_by
from caseflow.plans.sql_text import age_sql, date_sql

_DATE_COLUMNS = ["case_id", "care_status", "diagnosed_at", "recovered_at"]


def selected_columns(cases: DataFrame) -> DataFrame:
    """The four columns the dates job starts from, in that order."""
    return cases.select(*_DATE_COLUMNS)


def renamed_columns(cases: DataFrame) -> DataFrame:
    """Those columns under the names the dates job gives them."""
    return selected_columns(cases).withColumnsRenamed(
        {"diagnosed_at": "diagnosis_text", "recovered_at": "recovery_text"}
    )


def derived_columns(cases: DataFrame) -> DataFrame:
    """Milestone texts replaced in place by their dates, plus an appended recovery month."""
    dated = selected_columns(cases).withColumns(
        {"diagnosed_at": milestone_date("diagnosed_at"), "recovered_at": milestone_date("recovered_at")}
    )
    return dated.withColumn("recovery_month", F.month("recovered_at"))


def dropped_columns(cases: DataFrame) -> DataFrame:
    """The line list without its four text milestones."""
    return cases.drop("notified_at", "died_at", "diagnosed_at", "recovered_at")


def parsed_ages(cases: DataFrame) -> DataFrame:
    """Per line, the age text and the age read from it (null when unreadable)."""
    return cases.select("case_id", "age", age_years("age").alias("age_years"))


def diagnosis_dates(cases: DataFrame) -> DataFrame:
    """Per line, the diagnosis text and its date."""
    date = milestone_date("diagnosed_at").alias("diagnosis_date")
    return cases.select("case_id", "diagnosed_at", date)


def upper_sex_codes(cases: DataFrame) -> DataFrame:
    """Per line, the sex code and its upper-cased form (not trimmed)."""
    return cases.select("case_id", "sex", upper_sex("sex").alias("sex_upper"))


def recovery_labels(cases: DataFrame) -> DataFrame:
    """Per line, the recovery date with its month name, abbreviation, year and month texts."""
    d = milestone_date("recovered_at")
    return cases.select(
        "case_id",
        d.alias("recovery_date"),
        month_name(d).alias("month_name"),
        month_abbr(d).alias("month_abbr"),
        year_text(d).alias("year_text"),
        month_text(d).alias("month_text"),
    )


def recovery_period_texts(cases: DataFrame) -> DataFrame:
    """Per line, the recovery year and month joined by ``concat`` (null if either is null)."""
    d = milestone_date("recovered_at")
    period = F.concat(year_text(d), F.lit(""), month_text(d)).alias("recovery_period")
    return cases.select("case_id", period)


def sorted_department_counts(cases: DataFrame) -> DataFrame:
    """Lines per department, all departments, most lines first (ties by name, null last)."""
    return count_by(cases, "department").orderBy(F.desc("n_cases"), F.asc_nulls_last("department"))


# Expected-result queries (DuckDB SQL).
SELECTED_COLUMNS_SQL = "SELECT case_id, care_status, diagnosed_at, recovered_at FROM case_reports"
RENAMED_COLUMNS_SQL = (
    "SELECT case_id, care_status, diagnosed_at AS diagnosis_text, recovered_at AS recovery_text "
    "FROM case_reports"
)
DERIVED_COLUMNS_SQL = (
    f"SELECT case_id, care_status, {date_sql('diagnosed_at')} AS diagnosed_at, "
    f"{date_sql('recovered_at')} AS recovered_at, "
    f"CAST(month({date_sql('recovered_at')}) AS INTEGER) AS recovery_month FROM case_reports"
)
DROPPED_COLUMNS_SQL = (
    "SELECT case_id, city_code, city, department, care_status, age, sex, case_type, health_status, "
    "ethnic_group FROM case_reports"
)
PARSED_AGES_SQL = f"SELECT case_id, age, {age_sql()} AS age_years FROM case_reports"
DIAGNOSIS_DATES_SQL = (
    f"SELECT case_id, diagnosed_at, {date_sql('diagnosed_at')} AS diagnosis_date FROM case_reports"
)
UPPER_SEX_CODES_SQL = "SELECT case_id, sex, upper(sex) AS sex_upper FROM case_reports"
RECOVERY_LABELS_SQL = (
    f"WITH d AS (SELECT case_id, {date_sql('recovered_at')} AS recovery_date FROM case_reports) "
    "SELECT case_id, recovery_date, strftime(recovery_date, '%B') AS month_name, "
    "strftime(recovery_date, '%b') AS month_abbr, strftime(recovery_date, '%Y') AS year_text, "
    "strftime(recovery_date, '%m') AS month_text FROM d"
)
RECOVERY_PERIOD_TEXTS_SQL = (
    f"SELECT case_id, strftime({date_sql('recovered_at')}, '%Y%m') AS recovery_period FROM case_reports"
)
SORTED_DEPARTMENT_COUNTS_SQL = (
    "SELECT department, COUNT(*) AS n_cases FROM case_reports GROUP BY department "
    "ORDER BY n_cases DESC, department ASC NULLS LAST"
)
