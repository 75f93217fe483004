"""Data-quality audits of the line list and the change feed.

The public export repeats lines, corrects care statuses by re-sending a case,
writes placeholders and day-first dates, types ages as free text and
misspells departments.  These reports find each problem without changing the
data.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.parsing import age_years, leading_date, milestone_date
from caseflow.operators.feed import orphan_changes
from caseflow.operators.lines import conflicting_case_ids as _conflicting_case_ids
from caseflow.operators.lines import distinct_lines, duplicate_groups, line_copies
from caseflow.operators.prefix import exclusive_prefix_max
from caseflow.plans.sql_text import CASE_COLUMN_LIST, age_sql, date_sql, leading_date_sql
from caseflow.schema import DATE_PLACEHOLDER, DECEASED, MILESTONE_COLUMNS, RECOVERED
from caseflow.storage import write_run


def duplicate_case_lines(cases: DataFrame) -> DataFrame:
    """Groups of identical lines (all columns equal) with their number of copies."""
    return duplicate_groups(cases)


def conflicting_case_ids(cases: DataFrame) -> DataFrame:
    """Case ids sent with differing lines, such as a later care-status correction."""
    return _conflicting_case_ids(cases)


def deduplicated_line_list(cases: DataFrame) -> DataFrame:
    """The line list with exact repeated lines removed; corrections stay."""
    return distinct_lines(cases)


def write_deduplicated_line_list(cases: DataFrame, table_dir: str) -> str:
    """Publish the deduplicated line list as a new run of ``table_dir``; returns the run id."""
    return write_run(deduplicated_line_list(cases), table_dir)


def case_id_summary(cases: DataFrame) -> DataFrame:
    """Lines, distinct case ids, distinct lines and surplus lines, in one row.

    Computed as a chain of aggregates (distinct lines, then per case id, then
    totals), each combined map-side, so repeated ids cost no extra shuffle.
    """
    per_case = line_copies(cases, "copies").groupBy("case_id").agg(
        F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("versions")
    )
    totals = per_case.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count("case_id").alias("n_case_ids"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("n_distinct_lines"),
    )
    return totals.withColumn("n_surplus", F.col("n_lines") - F.col("n_case_ids"))


def milestone_text_audit(cases: DataFrame) -> DataFrame:
    """Per date column: null, placeholder, unreadable and dated texts.

    One pass over the table computes all sixteen counts; they are then folded
    into one row per column.
    """
    aggregates = []
    for c in MILESTONE_COLUMNS:
        text, dated = F.col(c), milestone_date(c)
        aggregates += [
            F.count_if(text.isNull()).alias(f"{c}__null"),
            F.count_if(text == DATE_PLACEHOLDER).alias(f"{c}__placeholder"),
            F.count_if(text.isNotNull() & (text != DATE_PLACEHOLDER) & dated.isNull()).alias(
                f"{c}__unreadable"
            ),
            F.count_if(dated.isNotNull()).alias(f"{c}__dated"),
        ]
    counts = cases.agg(*aggregates)
    rows = ", ".join(
        f"'{c}', `{c}__null`, `{c}__placeholder`, `{c}__unreadable`, `{c}__dated`"
        for c in MILESTONE_COLUMNS
    )
    return counts.selectExpr(
        f"stack({len(MILESTONE_COLUMNS)}, {rows}) "
        "AS (column_name, n_null, n_placeholder, n_unreadable, n_dated)"
    )


def outcome_date_completeness(cases: DataFrame) -> DataFrame:
    """Per notification week: closed lines and how many carry a readable outcome date.

    The week is the Monday of the notification date (null without one).
    Closed lines have care status exactly 'Recuperado' or 'Fallecido'; their
    outcome date is the recovery or death date.  ``completeness`` is dated
    closed lines over closed lines, null for a week without closed lines.
    One aggregate over the line list.
    """
    status = F.col("care_status")
    recovered = status == RECOVERED
    deceased = status == DECEASED
    week = F.date_trunc("week", leading_date("notified_at")).cast("date")
    counts = cases.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(recovered).alias("n_recovered"),
        F.count_if(recovered & milestone_date("recovered_at").isNotNull()).alias("n_recovered_dated"),
        F.count_if(deceased).alias("n_deceased"),
        F.count_if(deceased & milestone_date("died_at").isNotNull()).alias("n_deceased_dated"),
    )
    closed = F.col("n_recovered") + F.col("n_deceased")
    dated = F.col("n_recovered_dated") + F.col("n_deceased_dated")
    return counts.withColumn("completeness", F.when(closed > 0, dated / closed))


def invalid_ages(cases: DataFrame) -> DataFrame:
    """Lines whose age text is present but is not a number in the int range."""
    return cases.where(F.col("age").isNotNull() & age_years("age").isNull()).select("case_id", "age")


def milestone_order_violations(cases: DataFrame) -> DataFrame:
    """Lines whose recovery or death date lies before their diagnosis date.

    Both checks come from one pass: each line yields one candidate row per
    check (a generator compiled with the scan) and only failing ones are kept.
    """
    dated = cases.select(
        "case_id",
        milestone_date("diagnosed_at").alias("diagnosis_date"),
        milestone_date("recovered_at").alias("recovery_date"),
        milestone_date("died_at").alias("death_date"),
    )
    checks = dated.selectExpr(
        "case_id",
        "stack(2, 'recovery_before_diagnosis', diagnosis_date, recovery_date, "
        "'death_before_diagnosis', diagnosis_date, death_date) AS (check, diagnosis_date, end_date)",
    )
    return checks.where(F.col("end_date") < F.col("diagnosis_date"))


def outcome_date_gaps(cases: DataFrame) -> DataFrame:
    """Recovered lines without a recovery date and deceased lines without a death date."""
    status = F.col("care_status")
    check = F.when(
        (status == RECOVERED) & milestone_date("recovered_at").isNull(), F.lit("recovered_without_date")
    ).when((status == DECEASED) & milestone_date("died_at").isNull(), F.lit("deceased_without_date"))
    raw = F.when(status == RECOVERED, F.col("recovered_at")).otherwise(F.col("died_at"))
    return (
        cases.select("case_id", check.alias("check"), raw.alias("raw_text"))
        .where(F.col("check").isNotNull())
    )


def late_reported_cases(cases: DataFrame, threshold_days: int = 14) -> DataFrame:
    """Lines notified more than ``threshold_days`` before a case with a smaller id.

    ``prior_max`` is the latest notification date among lines with a smaller
    case id.  It is computed per distinct case id with a digit-level running
    maximum (no single-partition window), then joined back to the lines.
    """
    lines = cases.select("case_id", leading_date("notified_at").alias("notified_date"))
    prior = exclusive_prefix_max(lines, "case_id", "notified_date")
    joined = lines.where(F.col("notified_date").isNotNull()).join(prior, "case_id")
    lag = F.datediff("prior_max", "notified_date")
    return joined.select("case_id", "notified_date", "prior_max", lag.alias("lag_days")).where(
        F.col("lag_days") > threshold_days
    )


def unknown_city_codes(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """City codes used by lines but absent from the municipality list, with their lines.

    Lines are counted per code first, so only one row per code meets the
    municipality list.
    """
    per_code = cases.groupBy("city_code").agg(F.count(F.lit(1)).alias("n_cases"))
    known = municipalities.select("city_code")
    return per_code.join(known, "city_code", "left_anti")


@F.pandas_udf(T.StringType())
def _normal_form(texts: pd.Series) -> pd.Series:
    def fold(text):
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFD", text)
        bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return bare.strip().lower()

    return texts.map(fold)


def department_spelling_variants(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Department texts that match an official name only after normalising.

    Normal form: Unicode NFD, combining marks removed, outer white space
    trimmed, lower-cased.  Spark has no Unicode normalisation built in, so
    the normal form is a small vectorised Python helper; it runs on the
    distinct department texts only, after the lines are counted per text.
    """
    per_text = (
        cases.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )
    official = municipalities.select("department_name").distinct()
    variants = per_text.join(
        official, per_text["department"] == official["department_name"], "left_anti"
    )
    official_forms = official.select("department_name", _normal_form("department_name").alias("form"))
    matched = variants.withColumn("form", _normal_form("department")).join(official_forms, "form")
    return matched.groupBy("department").agg(
        F.min("department_name").alias("department_name"), F.first("n_cases").alias("n_cases")
    )


def orphan_case_updates(updates: DataFrame, cases: DataFrame) -> DataFrame:
    """Changes for case ids absent from the line list, one row per update id."""
    return orphan_changes(updates, cases).select("update_id", "case_id", "published_at", "care_status")


# Expected-result queries (DuckDB SQL).
DUPLICATE_CASE_LINES_SQL = (
    f"SELECT case_id, COUNT(*) AS n_copies FROM case_reports GROUP BY {CASE_COLUMN_LIST} "
    "HAVING COUNT(*) >= 2"
)
CONFLICTING_CASE_IDS_SQL = (
    "SELECT case_id, COUNT(*) AS n_lines, "
    f"COUNT(DISTINCT ({CASE_COLUMN_LIST})) AS n_versions, "
    "COUNT(DISTINCT care_status) + MAX(CASE WHEN care_status IS NULL THEN 1 ELSE 0 END) "
    "AS n_care_statuses FROM case_reports GROUP BY case_id "
    f"HAVING COUNT(DISTINCT ({CASE_COLUMN_LIST})) >= 2"
)
CASE_ID_SUMMARY_SQL = (
    "SELECT COUNT(*) AS n_lines, COUNT(DISTINCT case_id) AS n_case_ids, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT {CASE_COLUMN_LIST} FROM case_reports)) "
    "AS n_distinct_lines, COUNT(*) - COUNT(DISTINCT case_id) AS n_surplus FROM case_reports"
)
DEDUPLICATED_LINE_LIST_SQL = f"SELECT DISTINCT {CASE_COLUMN_LIST} FROM case_reports"
MILESTONE_TEXT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"COUNT(*) FILTER (WHERE {c} = '-   -') AS n_placeholder, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '-   -' AND {date_sql(c)} IS NULL) "
    f"AS n_unreadable, COUNT(*) FILTER (WHERE {date_sql(c)} IS NOT NULL) AS n_dated "
    "FROM case_reports"
    for c in MILESTONE_COLUMNS
)
OUTCOME_DATE_COMPLETENESS_SQL = (
    "WITH c AS (SELECT "
    f"CAST(date_trunc('week', {leading_date_sql('notified_at')}) AS DATE) AS week_start, "
    "COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE care_status = 'Recuperado') AS n_recovered, "
    f"COUNT(*) FILTER (WHERE care_status = 'Recuperado' AND {date_sql('recovered_at')} IS NOT NULL) "
    "AS n_recovered_dated, COUNT(*) FILTER (WHERE care_status = 'Fallecido') AS n_deceased, "
    f"COUNT(*) FILTER (WHERE care_status = 'Fallecido' AND {date_sql('died_at')} IS NOT NULL) "
    "AS n_deceased_dated FROM case_reports GROUP BY ALL) "
    "SELECT *, CASE WHEN n_recovered + n_deceased > 0 THEN (n_recovered_dated + n_deceased_dated) "
    "/ (n_recovered + n_deceased) END AS completeness FROM c"
)
INVALID_AGES_SQL = (
    f"SELECT case_id, age FROM case_reports WHERE age IS NOT NULL AND {age_sql()} IS NULL"
)
MILESTONE_ORDER_VIOLATIONS_SQL = (
    f"SELECT case_id, 'recovery_before_diagnosis' AS \"check\", {date_sql('diagnosed_at')} "
    f"AS diagnosis_date, {date_sql('recovered_at')} AS end_date FROM case_reports "
    f"WHERE {date_sql('recovered_at')} < {date_sql('diagnosed_at')} "
    f"UNION ALL SELECT case_id, 'death_before_diagnosis', {date_sql('diagnosed_at')}, "
    f"{date_sql('died_at')} FROM case_reports WHERE {date_sql('died_at')} < {date_sql('diagnosed_at')}"
)
OUTCOME_DATE_GAPS_SQL = (
    "SELECT case_id, 'recovered_without_date' AS \"check\", recovered_at AS raw_text "
    f"FROM case_reports WHERE care_status = 'Recuperado' AND {date_sql('recovered_at')} IS NULL "
    "UNION ALL SELECT case_id, 'deceased_without_date', died_at FROM case_reports "
    f"WHERE care_status = 'Fallecido' AND {date_sql('died_at')} IS NULL"
)
LATE_REPORTED_CASES_SQL = (
    f"WITH l AS (SELECT case_id, {leading_date_sql('notified_at')} AS d FROM case_reports), "
    "m AS (SELECT case_id, MAX(d) AS m FROM l GROUP BY case_id), "
    "p AS (SELECT case_id, MAX(m) OVER (ORDER BY case_id ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS prior_max FROM m) "
    "SELECT l.case_id, l.d AS notified_date, p.prior_max, CAST(p.prior_max - l.d AS INTEGER) "
    "AS lag_days FROM l JOIN p USING (case_id) WHERE p.prior_max - l.d > 14"
)
UNKNOWN_CITY_CODES_SQL = (
    "SELECT city_code, COUNT(*) AS n_cases FROM case_reports WHERE city_code NOT IN "
    "(SELECT city_code FROM municipalities) GROUP BY city_code"
)
DEPARTMENT_SPELLING_VARIANTS_SQL = (
    "WITH o AS (SELECT DISTINCT department_name, "
    "lower(trim(strip_accents(nfc_normalize(department_name)))) AS f "
    "FROM municipalities), "
    "t AS (SELECT department, COUNT(*) AS n_cases FROM case_reports WHERE department IS NOT NULL "
    "AND department NOT IN (SELECT department_name FROM municipalities) GROUP BY department) "
    "SELECT t.department, MIN(o.department_name) AS department_name, ANY_VALUE(t.n_cases) AS n_cases "
    "FROM t JOIN o ON lower(trim(strip_accents(nfc_normalize(t.department)))) = o.f "
    "GROUP BY t.department"
)
ORPHAN_CASE_UPDATES_SQL = (
    "SELECT DISTINCT update_id, case_id, published_at, care_status FROM case_updates "
    "WHERE case_id NOT IN (SELECT case_id FROM case_reports)"
)
