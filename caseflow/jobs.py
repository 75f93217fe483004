"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet table per name: ``case_reports``,
``case_updates``, ``municipalities`` and ``people``.  Each job reads what it
needs and returns its main result as a lazy DataFrame; nothing is collected.
Jobs whose purpose includes writing, streaming or training do that work
when called and return the table they produced.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans import (
    approx,
    breakdowns,
    columns,
    dates,
    feed,
    geography,
    histories,
    models,
    outcomes,
    overview,
    quality,
    surveillance,
)
from caseflow.schema import RAW_CASE_SCHEMA, UPDATE_SCHEMA
from caseflow.sources.tables import (
    read_case_reports,
    read_case_updates,
    read_municipalities,
    read_people,
    table_path,
)
from caseflow.sources.typed import parse_failure_counts, type_line_list, write_typed_cases
from caseflow.storage import fresh_work_dir, is_directory, read_latest_run, write_run
from caseflow.streaming import feed as stream_feed
from caseflow.streaming import notifications as stream_notifications
from caseflow.streaming.runner import (
    read_complete_result,
    read_keyed_result,
    read_stream,
    run_append,
    run_complete,
    run_keyed_updates,
)
from caseflow.streaming.silence import report_silent_cases
from caseflow.streaming.totals import update_department_totals

def cases_table(spark: SparkSession, data_dir: str, *, with_order: bool = False) -> DataFrame:
    """The raw line list of ``data_dir``."""
    return read_case_reports(spark, table_path(data_dir, "case_reports"), with_order=with_order)


def updates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status-change feed of ``data_dir``."""
    return read_case_updates(spark, table_path(data_dir, "case_updates"))


def municipalities_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality list of ``data_dir``."""
    return read_municipalities(spark, table_path(data_dir, "municipalities"))


def people_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table of ``data_dir``."""
    return read_people(spark, table_path(data_dir, "people"))


# Loading -------------------------------------------------------------------

def load_case_line_list(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the typed case table and its parse-failure counts; return the written table.

    Ages become int and milestones local timestamps; every line and every
    other text is kept.  Each run writes a fresh folder under the session's
    checkpoint folder and replaces nothing else.
    """
    raw = cases_table(spark, data_dir)
    work = work_dir or fresh_work_dir(spark, "load_case_line_list")
    typed_dir = os.path.join(work, "cases")
    write_typed_cases(type_line_list(raw), typed_dir)
    parse_failure_counts(raw).write.parquet(os.path.join(work, "parse_failures"))
    return read_latest_run(spark, typed_dir)


# Whole jobs with every output ---------------------------------------------

def _write_outputs(outputs: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    paths = {}
    for name, df in outputs.items():
        paths[name] = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def run_overview_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The overview job end to end: overview figures, preview of the first 20
    lines by case id, the columns and types read, gender labels of the people
    table and the top-20 department ranking, each written under ``out_dir``."""
    outputs = overview.overview_outputs(cases_table(spark, data_dir), people_table(spark, data_dir))
    return _write_outputs(outputs, out_dir)


def run_dates_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The dates job end to end: case dates, month labels, date parts and periods."""
    outputs = dates.dates_outputs(cases_table(spark, data_dir))
    outputs["case_dates_report"] = dates.case_dates_report(cases_table(spark, data_dir))
    return _write_outputs(outputs, out_dir)


def run_recovered_patients_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The recovered-patients job end to end: durations, recovered count, cases per sex."""
    return _write_outputs(outcomes.recovered_patients_outputs(cases_table(spark, data_dir)), out_dir)


def run_deceased_patients_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The deceased-patients job end to end: durations and deceased count."""
    return _write_outputs(outcomes.deceased_patients_outputs(cases_table(spark, data_dir)), out_dir)


# Overview job --------------------------------------------------------------

def covid_overview(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The overview job: writes all outputs of ``run_overview_job`` and returns its figures as
    rows ``(section, group_value, n_cases, avg_age)``.
    """
    work = work_dir or fresh_work_dir(spark, "covid_overview")
    return spark.read.parquet(run_overview_job(spark, data_dir, work)["overview"])


def total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases: the number of lines (no deduplication)."""
    return overview.total_cases(cases_table(spark, data_dir))


def cases_by_health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per health status value; null is a group."""
    return overview.cases_by_health_status(cases_table(spark, data_dir))


def cases_by_care_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per care status value; 'Recuperado' and 'recuperado' are separate groups."""
    return overview.cases_by_care_status(cases_table(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 departments with the most lines, ties by name with null last."""
    return overview.top_departments(cases_table(spark, data_dir))


def avg_age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean parsed age per upper-cased sex code."""
    return overview.avg_age_by_sex(cases_table(spark, data_dir))


def ethnic_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that name an ethnic group, all columns as written."""
    return overview.ethnic_cases(cases_table(spark, data_dir))


def ethnic_case_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the ethnic-group cohort."""
    return overview.ethnic_case_count(cases_table(spark, data_dir))


def ethnic_top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 departments with the most ethnic-group cohort lines."""
    return overview.ethnic_top_departments(cases_table(spark, data_dir))


def ethnic_cases_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort lines of department 'Quindío', over the whole cohort; no row when none."""
    return overview.ethnic_cases_in_department(cases_table(spark, data_dir))


def gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table with ``new_gender``: Male, Female or Unknown."""
    return overview.gender_labels(people_table(spark, data_dir))


def case_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 lines by case id, then by the other columns in table order."""
    return overview.case_preview(cases_table(spark, data_dir))


# Dates job -----------------------------------------------------------------

def case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: case id, care status and the diagnosis and recovery dates."""
    return dates.case_dates(cases_table(spark, data_dir))


def case_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``case_dates`` with the diagnosis month name and recovery month, year and number texts."""
    return dates.case_month_labels(cases_table(spark, data_dir))


def diagnosis_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the diagnosis date with its month, year, day of month and day of year."""
    return dates.diagnosis_date_parts(cases_table(spark, data_dir))


def recovery_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """``case_dates`` with the recovery period, year and two-digit month as one text."""
    return dates.recovery_period(cases_table(spark, data_dir))


def recovery_period_week_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``recovery_period`` with the week-based year (weeks Sunday to Saturday, week 1 holding 1
    January).
    """
    return dates.recovery_period(cases_table(spark, data_dir), week_year=True)


def case_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All outputs of the dates job side by side, one row per line."""
    return dates.case_dates_report(cases_table(spark, data_dir))


# Outcome jobs --------------------------------------------------------------

def recovered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose care status is exactly 'Recuperado'."""
    return outcomes.recovered_count(cases_table(spark, data_dir))


def recovery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recovered line: city, status, diagnosis and recovery dates, days between."""
    return outcomes.recovery_days(cases_table(spark, data_dir))


def cases_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per upper-cased sex, over all lines."""
    return outcomes.cases_by_sex(cases_table(spark, data_dir))


def recovered_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered lines per upper-cased sex."""
    return outcomes.recovered_by_sex(cases_table(spark, data_dir))


def deceased_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose care status is exactly 'Fallecido'."""
    return outcomes.deceased_count(cases_table(spark, data_dir))


def days_to_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deceased line: city, status, diagnosis and death dates, days between."""
    return outcomes.days_to_death(cases_table(spark, data_dir))


def recovered_patients_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The recovered-patients job: writes its durations, count and cases per sex; returns the first."""
    work = work_dir or fresh_work_dir(spark, "recovered_patients_report")
    return spark.read.parquet(run_recovered_patients_job(spark, data_dir, work)["recovery_days"])


def deceased_patients_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The deceased-patients job: writes its durations and count; returns the first."""
    work = work_dir or fresh_work_dir(spark, "deceased_patients_report")
    return spark.read.parquet(run_deceased_patients_job(spark, data_dir, work)["days_to_death"])


# Breakdowns ----------------------------------------------------------------

def cases_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines whose care status is exactly 'Recuperado'."""
    return breakdowns.cases_with_status(cases_table(spark, data_dir))


def cases_with_outcome_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with any death or recovery text; only lines null in both are left out."""
    return breakdowns.cases_with_outcome_text(cases_table(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 city names, as typed, with the most lines."""
    return breakdowns.top_cities(cases_table(spark, data_dir))


def cases_by_case_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per case type."""
    return breakdowns.cases_by_case_type(cases_table(spark, data_dir))


def avg_age_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and unrounded mean parsed age per department value."""
    return breakdowns.avg_age_by_department(cases_table(spark, data_dir))


def cases_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of department 'Quindío', matched exactly; no row when it has none."""
    return breakdowns.cases_in_department(cases_table(spark, data_dir))


def cases_by_department_and_care_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (department, care status) pair."""
    return breakdowns.cases_by_department_and_care_status(cases_table(spark, data_dir))


def cases_by_health_and_care_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (health status, care status) pair, to see where the two disagree."""
    return breakdowns.cases_by_health_and_care_status(cases_table(spark, data_dir))


def care_status_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per upper-cased sex and care status."""
    return breakdowns.care_status_by_sex(cases_table(spark, data_dir))


def case_fatality_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, deceased lines and their ratio per department value."""
    return breakdowns.case_fatality_by_department(cases_table(spark, data_dir))


def case_fatality_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, deceased lines and their ratio per age band (0-9, 10-19, ...)."""
    return breakdowns.case_fatality_by_age_band(cases_table(spark, data_dir))


def age_standardised_fatality_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality per department, crude and standardised to the age mix of all cases."""
    return breakdowns.age_standardised_fatality_by_department(cases_table(spark, data_dir))


def fatality_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality per month of diagnosis, crude and standardised to the age mix of all cases."""
    return breakdowns.fatality_trend_by_month(cases_table(spark, data_dir))


def age_sex_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per five-year age band and upper-cased sex."""
    return breakdowns.age_sex_pyramid(cases_table(spark, data_dir))


def ethnic_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: lines, ethnic-group cohort lines and the cohort's share."""
    return breakdowns.ethnic_share_by_department(cases_table(spark, data_dir))


def ethnic_groups_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort lines per department and ethnic group name."""
    return breakdowns.ethnic_groups_by_department(cases_table(spark, data_dir))


def recovery_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per recovery period ('202003'), whatever the care status."""
    return breakdowns.recovery_period_counts(cases_table(spark, data_dir))


def diagnosis_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per calendar year and month of diagnosis."""
    return breakdowns.diagnosis_month_counts(cases_table(spark, data_dir))


def monthly_cases_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly notified lines per month (its first day) and department."""
    return breakdowns.monthly_cases_by_department(cases_table(spark, data_dir))


def weekly_cases_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly notified lines per notification week (its Monday) and department."""
    return breakdowns.weekly_cases_by_department(cases_table(spark, data_dir))


def recovery_days_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: recovered lines with known duration, mean, min and max days."""
    return breakdowns.recovery_days_by_department(cases_table(spark, data_dir))


def median_recovery_days_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median days from diagnosis to recovery per age band."""
    return breakdowns.median_recovery_days_by_age_band(cases_table(spark, data_dir))


def days_to_death_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from diagnosis to death per age band, lines with a known duration."""
    return breakdowns.days_to_death_by_age_band(cases_table(spark, data_dir))


def reporting_delay_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum days from notification to diagnosis per department."""
    return breakdowns.reporting_delay_by_department(cases_table(spark, data_dir))


def active_cases_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases active on each day: diagnosed and not yet recovered or dead."""
    return breakdowns.active_cases_curve(cases_table(spark, data_dir))


def recovery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier share of cases not yet recovered, by days since diagnosis, per age band."""
    return breakdowns.recovery_survival_curve(cases_table(spark, data_dir))


def daily_epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """New lines per diagnosis date and the running total."""
    return breakdowns.daily_epidemic_curve(cases_table(spark, data_dir))


# Data quality --------------------------------------------------------------

def duplicate_case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical lines (all columns equal) with their number of copies."""
    return quality.duplicate_case_lines(cases_table(spark, data_dir))


def conflicting_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case ids sent with differing lines, such as a later care-status correction."""
    return quality.conflicting_case_ids(cases_table(spark, data_dir))


def case_id_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct case ids, distinct lines and surplus lines, in one row."""
    return quality.case_id_summary(cases_table(spark, data_dir))


def deduplicated_line_list(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated line list to a fresh folder and return it."""
    table_dir = os.path.join(work_dir or fresh_work_dir(spark, "deduplicated_line_list"), "cases")
    quality.write_deduplicated_line_list(cases_table(spark, data_dir), table_dir)
    return read_latest_run(spark, table_dir)


def milestone_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column: null, placeholder, unreadable and dated texts."""
    return quality.milestone_text_audit(cases_table(spark, data_dir))


def outcome_date_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per notification week: closed lines and how many carry a readable outcome date."""
    return quality.outcome_date_completeness(cases_table(spark, data_dir))


def invalid_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose age text is present but is not a number in the int range."""
    return quality.invalid_ages(cases_table(spark, data_dir))


def milestone_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose recovery or death date lies before their diagnosis date."""
    return quality.milestone_order_violations(cases_table(spark, data_dir))


def outcome_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered lines without a recovery date and deceased lines without a death date."""
    return quality.outcome_date_gaps(cases_table(spark, data_dir))


def late_reported_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines notified more than 14 days before a case with a smaller id."""
    return quality.late_reported_cases(cases_table(spark, data_dir))


def unknown_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """City codes used by lines but absent from the municipality list, with their lines."""
    return quality.unknown_city_codes(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


def department_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department texts that match an official name only after normalising."""
    return quality.department_spelling_variants(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


def orphan_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes for case ids absent from the line list, one row per update id."""
    return quality.orphan_case_updates(updates_table(spark, data_dir), cases_table(spark, data_dir))


# Geography -----------------------------------------------------------------

def cases_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipality with its official names and lines, 0 where none."""
    return geography.cases_by_municipality(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


def incidence_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per 100,000 inhabitants per department of the municipality list."""
    return geography.incidence_by_department(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


def growth_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent exponential growth of notified lines per department, with doubling time."""
    return geography.growth_rate_by_department(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


# Change feed ---------------------------------------------------------------

def apply_case_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the current-state table and the quarantined changes; return the state."""
    cases = cases_table(spark, data_dir, with_order=True)
    paths = feed.publish_current_state(
        cases, updates_table(spark, data_dir), work_dir or fresh_work_dir(spark, "apply_case_updates")
    )
    return read_latest_run(spark, paths["current_state"])


def care_status_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per care status at the line list's cut-off."""
    return feed.care_status_at_cutoff(
        cases_table(spark, data_dir, with_order=True), updates_table(spark, data_dir)
    )


def current_care_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per current care status."""
    return feed.current_care_status_counts(
        cases_table(spark, data_dir, with_order=True), updates_table(spark, data_dir)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per (reported care status, current care status) pair."""
    return feed.status_transitions(
        cases_table(spark, data_dir, with_order=True), updates_table(spark, data_dir)
    )


def hospitalised_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases currently in hospital or intensive care per department."""
    return feed.hospitalised_by_department(
        cases_table(spark, data_dir, with_order=True),
        updates_table(spark, data_dir),
        municipalities_table(spark, data_dir),
    )


def care_status_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 8, 7)
) -> DataFrame:
    """Cases per care status as they stood when a day began."""
    return feed.care_status_as_of(
        cases_table(spark, data_dir, with_order=True), updates_table(spark, data_dir), as_of
    )


# Surveillance ---------------------------------------------------------------

def daily_hospital_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases in hospital and in intensive care per day and department."""
    return surveillance.daily_hospital_occupancy(
        cases_table(spark, data_dir, with_order=True),
        updates_table(spark, data_dir),
        municipalities_table(spark, data_dir),
    )


def municipality_outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality weeks with clearly more notified lines than the eight weeks before."""
    return surveillance.municipality_outbreak_alerts(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


def reproduction_number_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reproduction number per department."""
    return surveillance.reproduction_number_by_department(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


def weekly_case_nowcast(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 8, 7)
) -> DataFrame:
    """Expected final case counts per week, as seen at a cut-off date."""
    return surveillance.weekly_case_nowcast(cases_table(spark, data_dir), as_of)


def weekly_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's weekly lines, as forecast two weeks ahead and as they came."""
    return surveillance.weekly_case_forecast(
        cases_table(spark, data_dir), municipalities_table(spark, data_dir)
    )


# Case histories -------------------------------------------------------------

def _published(spark: SparkSession, table: DataFrame, name: str, work_dir: str | None) -> DataFrame:
    """Write ``table`` as the new run that replaces the last one for readers, and read it back."""
    table_dir = os.path.join(work_dir or fresh_work_dir(spark, name), name)
    write_run(table, table_dir)
    return read_latest_run(spark, table_dir)


def curated_case_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the analysis-ready case table, one clean row per case, and return it."""
    curated = histories.curated_cases(
        cases_table(spark, data_dir, with_order=True),
        updates_table(spark, data_dir),
        municipalities_table(spark, data_dir),
    )
    return _published(spark, curated, "curated_cases", work_dir)


def case_status_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every care status each case had, with its period, and return the table."""
    history = histories.case_status_history(
        cases_table(spark, data_dir, with_order=True), updates_table(spark, data_dir)
    )
    return _published(spark, history, "status_history", work_dir)


def public_case_extract(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the line list for publication, in which nobody stands out, and return it."""
    extract = histories.public_case_extract(
        cases_table(spark, data_dir, with_order=True), municipalities_table(spark, data_dir)
    )
    return _published(spark, extract, "public_extract", work_dir)


def hospital_stay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hospital stays end, by days since admission."""
    return histories.hospital_stay_outcomes(updates_table(spark, data_dir))


# Approximate summaries -----------------------------------------------------

def approx_distinct_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line count and estimated distinct case ids (within 2%)."""
    return approx.approx_distinct_case_ids(cases_table(spark, data_dir))


def approx_distinct_cities_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct typed city names per department value (within 5%)."""
    return approx.approx_distinct_cities_by_department(cases_table(spark, data_dir))


def approx_recovery_days_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of recovered lines with a duration and approximate quartiles of it."""
    return approx.approx_recovery_days_quartiles(cases_table(spark, data_dir))


# Models --------------------------------------------------------------------

def death_risk_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the death-risk model, save it and its hold-out evaluation, return the scores."""
    work = work_dir or fresh_work_dir(spark, "death_risk_model")
    result = models.death_risk_model(
        cases_table(spark, data_dir, with_order=True), model_path=os.path.join(work, "model")
    )
    result.evaluation.write.parquet(os.path.join(work, "evaluation"))
    return result.scores


def department_outcome_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster departments by their case profile (k-means on standardised features)."""
    return models.department_outcome_clusters(cases_table(spark, data_dir))


# Streams -------------------------------------------------------------------

# Files that a stream takes at a time: a failure repeats one such batch, not the backlog.
FILES_PER_BATCH = 1_000


def _stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    path = table_path(data_dir, name)
    glob = None if is_directory(spark, path) else os.path.basename(path)
    return read_stream(spark, data_dir if glob else path, schema, glob, FILES_PER_BATCH)


def _read_result(spark: SparkSession, path: str, stream: DataFrame) -> DataFrame:
    try:
        result = read_complete_result(spark, path)
    except AnalysisException:
        result = None
    return spark.createDataFrame([], stream.schema) if result is None else result


def daily_notification_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the line list and count lines per notification date; return the final counts."""
    work = work_dir or fresh_work_dir(spark, "daily_notification_stream")
    counts = stream_notifications.daily_notification_counts(
        _stream_table(spark, data_dir, "case_reports", RAW_CASE_SCHEMA)
    )
    out = run_complete(counts, os.path.join(work, "result"), os.path.join(work, "checkpoint"))
    return _read_result(spark, out, counts)


def windowed_notifications_watermark(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_deliveries: int = 8
) -> DataFrame:
    """Stream the line list into weekly counts, each closed after 21 days of lateness.

    The lines arrive in ``n_deliveries`` deliveries in report order, so lateness does
    not depend on how the table is cut into files.  Lines that a delivery brings
    after their week closed are dropped.  Every run starts anew, in a new ``work_dir``.
    """
    work = work_dir or fresh_work_dir(spark, "windowed_notifications_watermark")
    inbox, out, checkpoint = (os.path.join(work, d) for d in ("deliveries", "result", "checkpoint"))
    lines = cases_table(spark, data_dir).select("case_id", "notified_at")
    mode = "errorifexists"
    for delivery in stream_notifications.deliveries(lines, n_deliveries):
        delivery.select("notified_at").write.mode(mode).parquet(inbox)
        mode = "append"
        arriving = read_stream(spark, inbox, lines.select("notified_at").schema)
        weekly = stream_notifications.weekly_notifications(arriving, lateness="21 days")
        run_append(weekly, out, checkpoint)
    return spark.read.schema(weekly.schema).parquet(out)


def latest_status_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the change feed and keep the latest status per case; return the final table."""
    work = work_dir or fresh_work_dir(spark, "latest_status_stream")
    latest = stream_feed.latest_status_updates(
        _stream_table(spark, data_dir, "case_updates", UPDATE_SCHEMA)
    )
    out = run_keyed_updates(latest, os.path.join(work, "result"), os.path.join(work, "checkpoint"))
    try:
        return read_keyed_result(spark, out, ["case_id"])
    except AnalysisException:
        return spark.createDataFrame([], latest.schema)


def status_change_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the change feed and count distinct changes per date and status."""
    work = work_dir or fresh_work_dir(spark, "status_change_counts_stream")
    counts = stream_feed.status_change_counts(
        _stream_table(spark, data_dir, "case_updates", UPDATE_SCHEMA)
    )
    out = run_complete(counts, os.path.join(work, "result"), os.path.join(work, "checkpoint"))
    return _read_result(spark, out, counts)


def silent_hospital_cases_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the change feed and report hospital cases without news for 14 days."""
    work = work_dir or fresh_work_dir(spark, "silent_hospital_cases_stream")
    return report_silent_cases(_stream_table(spark, data_dir, "case_updates", UPDATE_SCHEMA), work)


def incremental_department_totals(
    spark: SparkSession, files_dir: str, municipalities: DataFrame, work_dir: str
) -> DataFrame:
    """Add the line-list files of ``files_dir`` not seen before to the totals in ``work_dir``."""
    lines = read_stream(spark, files_dir, RAW_CASE_SCHEMA, files_per_batch=1)
    return update_department_totals(lines, municipalities, work_dir)


# Single operators over the whole line list ----------------------------------

def selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four columns the dates job starts from, in that order."""
    return columns.selected_columns(cases_table(spark, data_dir))


def renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Those columns under the names the dates job gives them."""
    return columns.renamed_columns(cases_table(spark, data_dir))


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milestone texts replaced in place by their dates, plus an appended recovery month."""
    return columns.derived_columns(cases_table(spark, data_dir))


def dropped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line list without its four text milestones."""
    return columns.dropped_columns(cases_table(spark, data_dir))


def parsed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the age text and the age read from it (null when unreadable)."""
    return columns.parsed_ages(cases_table(spark, data_dir))


def diagnosis_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the diagnosis text and its date."""
    return columns.diagnosis_dates(cases_table(spark, data_dir))


def upper_sex_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the sex code and its upper-cased form (not trimmed)."""
    return columns.upper_sex_codes(cases_table(spark, data_dir))


def recovery_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the recovery date with its month name, abbreviation, year and month texts."""
    return columns.recovery_labels(cases_table(spark, data_dir))


def recovery_period_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the recovery year and month joined by ``concat`` (null if either is null)."""
    return columns.recovery_period_texts(cases_table(spark, data_dir))


def sorted_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per department, all departments, most lines first (ties by name, null last)."""
    return columns.sorted_department_counts(cases_table(spark, data_dir))
