"""The recovered- and deceased-patients jobs.

Cohorts come from the care status alone, compared exactly: 'recuperado',
'FALLECIDO' and null are outside them.  The per-sex counts group the whole
line list, as the recovered-patients job's per-sex output does;
``recovered_by_sex`` gives the count its title promised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.parsing import upper_sex
from caseflow.operators.aggregates import count_by, count_rows
from caseflow.operators.cohorts import with_status
from caseflow.operators.durations import outcome_duration
from caseflow.plans.sql_text import date_sql
from caseflow.schema import DECEASED, RECOVERED


def recovered_count(cases: DataFrame) -> DataFrame:
    """Lines whose care status is exactly 'Recuperado'."""
    return count_rows(with_status(cases, RECOVERED))


def deceased_count(cases: DataFrame) -> DataFrame:
    """Lines whose care status is exactly 'Fallecido'."""
    return count_rows(with_status(cases, DECEASED))


def recovery_days(cases: DataFrame) -> DataFrame:
    """Per recovered line: city, status, diagnosis and recovery dates, days between."""
    return outcome_duration(cases, RECOVERED, "recovered_at", "recovery_date", "recovery_days")


def days_to_death(cases: DataFrame) -> DataFrame:
    """Per deceased line: city, status, diagnosis and death dates, days between."""
    return outcome_duration(cases, DECEASED, "died_at", "death_date", "days_to_death")


def cases_by_sex(cases: DataFrame, care_status: str | None = None) -> DataFrame:
    """Lines per upper-cased sex, over all lines or those with one care status."""
    scope = cases if care_status is None else with_status(cases, care_status)
    return count_by(scope, upper_sex("sex").alias("sex"))


def recovered_by_sex(cases: DataFrame) -> DataFrame:
    """Recovered lines per upper-cased sex."""
    return cases_by_sex(cases, RECOVERED)


def recovered_patients_outputs(cases: DataFrame) -> dict[str, DataFrame]:
    """All results of the recovered-patients job, by name."""
    return {
        "recovery_days": recovery_days(cases),
        "recovered_count": recovered_count(cases),
        "cases_by_sex": cases_by_sex(cases),
    }


def deceased_patients_outputs(cases: DataFrame) -> dict[str, DataFrame]:
    """All results of the deceased-patients job, by name."""
    return {"days_to_death": days_to_death(cases), "deceased_count": deceased_count(cases)}


def _duration_sql(status: str, end_column: str, end_name: str, days_name: str) -> str:
    return (
        f"SELECT city, care_status, {date_sql('diagnosed_at')} AS diagnosis_date, "
        f"{date_sql(end_column)} AS {end_name}, "
        f"CAST({date_sql(end_column)} - {date_sql('diagnosed_at')} AS INTEGER) AS {days_name} "
        f"FROM case_reports WHERE care_status = '{status}'"
    )


# Expected-result queries (DuckDB SQL).
RECOVERED_COUNT_SQL = "SELECT COUNT(*) AS n_cases FROM case_reports WHERE care_status = 'Recuperado'"
DECEASED_COUNT_SQL = "SELECT COUNT(*) AS n_cases FROM case_reports WHERE care_status = 'Fallecido'"
RECOVERY_DAYS_SQL = _duration_sql("Recuperado", "recovered_at", "recovery_date", "recovery_days")
DAYS_TO_DEATH_SQL = _duration_sql("Fallecido", "died_at", "death_date", "days_to_death")
CASES_BY_SEX_SQL = "SELECT upper(sex) AS sex, COUNT(*) AS n_cases FROM case_reports GROUP BY upper(sex)"
RECOVERED_BY_SEX_SQL = (
    "SELECT upper(sex) AS sex, COUNT(*) AS n_cases FROM case_reports "
    "WHERE care_status = 'Recuperado' GROUP BY upper(sex)"
)
