"""Breakdowns of the line list: cross-tabulations, rates, bands and curves.

Each report is one aggregate over the line list (map-side combined, one
shuffle of partial results), sometimes followed by a window over the small
aggregated table.  Every line counts, repeated lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.calendar import calendar_period
from caseflow.functions.parsing import age_band, age_years, leading_date, milestone_date, upper_sex
from caseflow.operators.aggregates import count_by, filter_groups, top_k
from caseflow.operators.cohorts import with_ethnic_group, with_outcome_text, with_status
from caseflow.plans.overview import DEFAULT_DEPARTMENT
from caseflow.plans.sql_text import age_sql, band_sql, date_sql, leading_date_sql
from caseflow.schema import DECEASED, RECOVERED


def _n() -> F.Column:
    return F.count(F.lit(1))


def cases_with_status(cases: DataFrame, status: str = RECOVERED) -> DataFrame:
    """All lines whose care status equals ``status`` exactly."""
    return with_status(cases, status)


def cases_with_outcome_text(cases: DataFrame) -> DataFrame:
    """Lines with any death or recovery text; only lines null in both are left out."""
    return with_outcome_text(cases)


def top_cities(cases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` city names, as typed, with the most lines."""
    return top_k(count_by(cases, "city"), "city", k)


def cases_by_case_type(cases: DataFrame) -> DataFrame:
    """Lines per case type."""
    return count_by(cases, "case_type")


def avg_age_by_department(cases: DataFrame) -> DataFrame:
    """Lines and unrounded mean parsed age per department value."""
    return cases.groupBy("department").agg(
        _n().alias("n_cases"), F.avg(age_years("age")).alias("avg_age")
    )


def cases_in_department(cases: DataFrame, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Lines of one department, matched exactly; no row when it has none."""
    return filter_groups(count_by(cases, "department"), "department", department)


def cases_by_department_and_care_status(cases: DataFrame) -> DataFrame:
    """Lines per (department, care status) pair."""
    return count_by(cases, "department", "care_status")


def cases_by_health_and_care_status(cases: DataFrame) -> DataFrame:
    """Lines per (health status, care status) pair, to see where the two disagree."""
    return count_by(cases, "health_status", "care_status")


def care_status_by_sex(cases: DataFrame) -> DataFrame:
    """Lines per upper-cased sex and care status."""
    return count_by(cases, upper_sex("sex").alias("sex"), "care_status")


def _fatality(grouped) -> DataFrame:
    n_deceased = F.count_if(F.col("care_status") == DECEASED)
    return grouped.agg(_n().alias("n_cases"), n_deceased.alias("n_deceased")).withColumn(
        "fatality", F.col("n_deceased") / F.col("n_cases")
    )


def case_fatality_by_department(cases: DataFrame) -> DataFrame:
    """Lines, deceased lines and their ratio per department value."""
    return _fatality(cases.groupBy("department"))


def case_fatality_by_age_band(cases: DataFrame, width: int = 10) -> DataFrame:
    """Lines, deceased lines and their ratio per age band (0-9, 10-19, ...)."""
    return _fatality(cases.groupBy(age_band(age_years("age"), width).alias("age_band")))


def _standardised_fatality(cases: DataFrame, group: F.Column, width: int) -> DataFrame:
    """Crude and age-standardised fatality per ``group`` over lines with a parsed age.

    Per group and age band: lines and lines with care status exactly
    'Fallecido'.  The standard weights are each band's share of all such
    lines.  A group's standardised fatality is the weighted mean of its band
    fatalities over the bands it has (weights renormalised to those bands).
    The group-band table is small, so the weights are derived from it rather
    than from another scan.
    """
    aged = cases.select(
        group.alias("_group"),
        age_band(age_years("age"), width).alias("age_band"),
        (F.col("care_status") == DECEASED).cast("int").alias("died"),
    ).where(F.col("age_band").isNotNull())
    cells = aged.groupBy("_group", "age_band").agg(_n().alias("n"), F.sum("died").alias("deaths"))
    # One row per group and age band, so the window over all of them is small.
    in_band = F.sum("n").over(Window.partitionBy("age_band"))
    weighted = cells.withColumn("weight", in_band / F.sum("n").over(Window.partitionBy()))
    return weighted.groupBy("_group").agg(
        F.sum("n").alias("n_cases"),
        F.sum("deaths").alias("n_deceased"),
        (F.sum("deaths") / F.sum("n")).alias("crude_fatality"),
        (F.sum(F.col("weight") * F.col("deaths") / F.col("n")) / F.sum("weight")).alias(
            "standardised_fatality"
        ),
    )


def age_standardised_fatality_by_department(cases: DataFrame, width: int = 10) -> DataFrame:
    """Fatality per department, crude and standardised to the age mix of all cases.

    Standardising lets departments with older or younger cases compare fairly.
    """
    result = _standardised_fatality(cases, F.col("department"), width)
    return result.withColumnRenamed("_group", "department")


def fatality_trend_by_month(cases: DataFrame, width: int = 10) -> DataFrame:
    """Fatality per month of diagnosis, crude and standardised to the age mix of all cases.

    The month is the first day of the diagnosis date's month (null without a
    diagnosis date).  Standardising separates changes in outcome from changes
    in who was diagnosed.
    """
    month = F.trunc(milestone_date("diagnosed_at"), "month")
    result = _standardised_fatality(cases, month, width)
    return result.withColumnRenamed("_group", "diagnosis_month")


def age_sex_pyramid(cases: DataFrame, width: int = 5) -> DataFrame:
    """Lines per five-year age band and upper-cased sex."""
    return count_by(
        cases, age_band(age_years("age"), width).alias("age_band"), upper_sex("sex").alias("sex")
    )


def ethnic_share_by_department(cases: DataFrame) -> DataFrame:
    """Per department: lines, ethnic-group cohort lines and the cohort's share."""
    return (
        cases.groupBy("department")
        .agg(_n().alias("n_cases"), F.count("ethnic_group").alias("n_ethnic"))
        .withColumn("share", F.col("n_ethnic") / F.col("n_cases"))
    )


def ethnic_groups_by_department(cases: DataFrame) -> DataFrame:
    """Cohort lines per department and ethnic group name."""
    return count_by(with_ethnic_group(cases), "department", "ethnic_group")


def recovery_period_counts(cases: DataFrame) -> DataFrame:
    """Lines per recovery period ('202003'), whatever the care status."""
    return count_by(cases, calendar_period(milestone_date("recovered_at")).alias("recovery_period"))


def diagnosis_month_counts(cases: DataFrame) -> DataFrame:
    """Lines per calendar year and month of diagnosis."""
    d = milestone_date("diagnosed_at")
    return count_by(cases, F.year(d).alias("year_num"), F.month(d).alias("month_num"))


def monthly_cases_by_department(cases: DataFrame) -> DataFrame:
    """Newly notified lines per month (its first day) and department."""
    month = F.trunc(leading_date("notified_at"), "month").alias("month")
    return count_by(cases, month, "department")


def weekly_cases_by_department(cases: DataFrame) -> DataFrame:
    """Newly notified lines per notification week (its Monday) and department."""
    week = F.date_trunc("week", leading_date("notified_at")).cast("date").alias("week_start")
    return count_by(cases, week, "department")


def recovery_days_by_department(cases: DataFrame) -> DataFrame:
    """Per department: recovered lines with known duration, mean, min and max days."""
    recovered = with_status(cases, RECOVERED).select(
        "department",
        F.datediff(milestone_date("recovered_at"), milestone_date("diagnosed_at")).alias("days"),
    )
    return (
        recovered.where(F.col("days").isNotNull())
        .groupBy("department")
        .agg(
            _n().alias("n_cases"),
            F.avg("days").alias("avg_days"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
        )
    )


def median_recovery_days_by_age_band(cases: DataFrame, width: int = 10) -> DataFrame:
    """Exact median days from diagnosis to recovery per age band.

    ``median`` is Spark's exact percentile: per group it keeps a count per
    distinct value (a few hundred day counts), merged across tasks, so it
    never gathers a group's rows.
    """
    recovered = with_status(cases, RECOVERED).select(
        age_band(age_years("age"), width).alias("age_band"),
        F.datediff(milestone_date("recovered_at"), milestone_date("diagnosed_at")).alias("days"),
    )
    return (
        recovered.where(F.col("days").isNotNull())
        .groupBy("age_band")
        .agg(_n().alias("n_cases"), F.median("days").cast("double").alias("median_days"))
    )


def days_to_death_by_age_band(cases: DataFrame, width: int = 10) -> DataFrame:
    """Mean days from diagnosis to death per age band, lines with a known duration."""
    deceased = with_status(cases, DECEASED).select(
        age_band(age_years("age"), width).alias("age_band"),
        F.datediff(milestone_date("died_at"), milestone_date("diagnosed_at")).alias("days"),
    )
    return (
        deceased.where(F.col("days").isNotNull())
        .groupBy("age_band")
        .agg(_n().alias("n_cases"), F.avg("days").alias("avg_days"))
    )


def reporting_delay_by_department(cases: DataFrame) -> DataFrame:
    """Mean and maximum days from notification to diagnosis per department."""
    delays = cases.select(
        "department",
        F.datediff(milestone_date("diagnosed_at"), leading_date("notified_at")).alias("delay"),
    )
    return (
        delays.where(F.col("delay").isNotNull())
        .groupBy("department")
        .agg(
            _n().alias("n_cases"),
            F.avg("delay").alias("avg_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def recovery_survival_curve(cases: DataFrame, width: int = 10) -> DataFrame:
    """Kaplan-Meier share of cases not yet recovered, by days since diagnosis, per age band.

    Lines with a diagnosis date enter at day 0.  A line with care status
    exactly 'Recuperado' and a recovery date recovers on day recovery_days;
    a line with care status 'Fallecido' and a death date leaves the risk set
    (censored) on its day of death; a closed line whose outcome date is
    missing or lies before the diagnosis is censored on day 0, as nothing is
    known of it after that; every other line is censored at the line list's
    cut-off (its latest notification date).  Per age band (null a band) and exit day:
    ``n_at_risk`` (lines still in the risk set that day), ``n_recovered``,
    ``n_censored`` and ``not_recovered``, the product of (1 - recovered / at
    risk) over days up to this one.

    Lines are reduced to counts per (band, day) first; the running sums run
    per band over at most one row per day.
    """
    status = F.col("care_status")
    diagnosis = milestone_date("diagnosed_at")
    cutoff = cases.agg(F.max(leading_date("notified_at"))).scalar()
    to_recovery = F.datediff(milestone_date("recovered_at"), diagnosis)
    to_death = F.datediff(milestone_date("died_at"), diagnosis)
    # Null-safe: a line with a null status or no date has not recovered.
    recovered = F.coalesce((status == RECOVERED) & (to_recovery >= 0), F.lit(False))
    last_day = (
        F.when(status == RECOVERED, to_recovery)
        .when(status == DECEASED, to_death)
        .otherwise(F.datediff(cutoff, diagnosis))
    )
    # The greatest value that isn't null.
    exit_day = F.when(diagnosis.isNotNull(), F.greatest(last_day, F.lit(0)))
    exits = cases.select(
        age_band(age_years("age"), width).alias("age_band"),
        exit_day.alias("day"),
        recovered.alias("recovered"),
    ).where(F.col("day").isNotNull())
    per_day = exits.groupBy("age_band", "day").agg(
        F.count_if("recovered").alias("n_recovered"),
        F.count_if(~F.col("recovered")).alias("n_censored"),
    )
    band = Window.partitionBy("age_band")
    earlier = band.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = band.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("n_recovered") + F.col("n_censored")
    at_risk = F.sum(left).over(band) - F.coalesce(F.sum(left).over(earlier), F.lit(0))
    curve = per_day.withColumn("n_at_risk", at_risk.cast("bigint"))
    step = F.lit(1.0) - F.col("n_recovered") / F.col("n_at_risk")
    # A day on which every line at risk recovers takes the curve to 0 for good.
    emptied = F.max((step <= 0).cast("int")).over(so_far) > 0
    not_recovered = F.when(emptied, F.lit(0.0)).otherwise(
        F.exp(F.sum(F.log(F.when(step > 0, step))).over(so_far))
    )
    return curve.withColumn("not_recovered", not_recovered).select(
        "age_band", "day", "n_at_risk", "n_recovered", "n_censored", "not_recovered"
    )


def daily_epidemic_curve(cases: DataFrame) -> DataFrame:
    """New lines per diagnosis date and the running total.

    The running total is a window over the aggregated curve, one row per
    calendar day with cases: its size is bounded by the calendar, not by the
    number of lines.
    """
    daily = (
        cases.select(milestone_date("diagnosed_at").alias("diagnosis_date"))
        .where(F.col("diagnosis_date").isNotNull())
        .groupBy("diagnosis_date")
        .agg(_n().alias("new_cases"))
    )
    running = Window.orderBy("diagnosis_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_cases", F.sum("new_cases").over(running))


def active_cases_curve(cases: DataFrame) -> DataFrame:
    """Cases active on each day: diagnosed and not yet recovered or dead.

    A line with a diagnosis date is active from that date until its outcome
    date (recovery date for care status exactly 'Recuperado', death date for
    'Fallecido'), the outcome day excluded; a line with any other status stays
    active.  A closed line whose outcome date is missing, or not after the
    diagnosis, is never active.  Each line yields at most two events (+1 on diagnosis, -1 on
    its outcome), counted per day; running sums over the days, a table bounded
    by the calendar, give the curve.  One row per day with an event.
    """
    status = F.col("care_status")
    diagnosis = milestone_date("diagnosed_at")
    outcome = F.when(status == RECOVERED, milestone_date("recovered_at")).when(
        status == DECEASED, milestone_date("died_at")
    )
    events = cases.select(
        diagnosis.alias("diagnosis_date"),
        # Of a closed line without an outcome date, the diagnosis is the greatest date known.
        F.when(status.isin(RECOVERED, DECEASED), F.greatest(outcome, diagnosis)).alias("close_date"),
    ).where(F.col("diagnosis_date").isNotNull())
    stacked = events.selectExpr(
        "stack(2, diagnosis_date, 1, close_date, -1) AS (day, change)"
    ).where(F.col("day").isNotNull())
    daily = stacked.groupBy("day").agg(
        F.count_if(F.col("change") > 0).alias("new_cases"),
        F.count_if(F.col("change") < 0).alias("closed_cases"),
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "active_cases", F.sum(F.col("new_cases") - F.col("closed_cases")).over(running)
    )


# Expected-result queries (DuckDB SQL).
_AGE = age_sql()
_DIAG = date_sql("diagnosed_at")
_REC = date_sql("recovered_at")
_DIED = date_sql("died_at")
_NOTIFIED = leading_date_sql("notified_at")

CASES_WITH_STATUS_SQL = "SELECT * FROM case_reports WHERE care_status = 'Recuperado'"
CASES_WITH_OUTCOME_TEXT_SQL = (
    "SELECT * FROM case_reports WHERE died_at IS NOT NULL OR recovered_at IS NOT NULL"
)
TOP_CITIES_SQL = (
    "SELECT city, COUNT(*) AS n_cases FROM case_reports GROUP BY city "
    "ORDER BY n_cases DESC, city ASC NULLS LAST LIMIT 20"
)
CASES_BY_CASE_TYPE_SQL = "SELECT case_type, COUNT(*) AS n_cases FROM case_reports GROUP BY case_type"
AVG_AGE_BY_DEPARTMENT_SQL = (
    f"SELECT department, COUNT(*) AS n_cases, AVG({_AGE}) AS avg_age FROM case_reports "
    "GROUP BY department"
)
CASES_IN_DEPARTMENT_SQL = (
    "SELECT department, COUNT(*) AS n_cases FROM case_reports WHERE department = 'Quindío' "
    "GROUP BY department"
)
CASES_BY_DEPARTMENT_AND_CARE_STATUS_SQL = (
    "SELECT department, care_status, COUNT(*) AS n_cases FROM case_reports GROUP BY ALL"
)
CASES_BY_HEALTH_AND_CARE_STATUS_SQL = (
    "SELECT health_status, care_status, COUNT(*) AS n_cases FROM case_reports GROUP BY ALL"
)
CARE_STATUS_BY_SEX_SQL = (
    "SELECT upper(sex) AS sex, care_status, COUNT(*) AS n_cases FROM case_reports GROUP BY ALL"
)
CASE_FATALITY_BY_DEPARTMENT_SQL = (
    "SELECT department, COUNT(*) AS n_cases, "
    "COUNT(*) FILTER (WHERE care_status = 'Fallecido') AS n_deceased, "
    "COUNT(*) FILTER (WHERE care_status = 'Fallecido') / COUNT(*) AS fatality "
    "FROM case_reports GROUP BY department"
)
CASE_FATALITY_BY_AGE_BAND_SQL = (
    f"SELECT {band_sql(_AGE, 10)} AS age_band, COUNT(*) AS n_cases, "
    "COUNT(*) FILTER (WHERE care_status = 'Fallecido') AS n_deceased, "
    "COUNT(*) FILTER (WHERE care_status = 'Fallecido') / COUNT(*) AS fatality "
    "FROM case_reports GROUP BY ALL"
)
AGE_STANDARDISED_FATALITY_BY_DEPARTMENT_SQL = (
    f"WITH a AS (SELECT department, {band_sql(_AGE, 10)} AS age_band, "
    "CASE WHEN care_status = 'Fallecido' THEN 1 ELSE 0 END AS died FROM case_reports "
    f"WHERE {_AGE} IS NOT NULL), "
    "c AS (SELECT department, age_band, COUNT(*) AS n, SUM(died) AS deaths FROM a GROUP BY ALL), "
    "w AS (SELECT age_band, SUM(n) / (SELECT SUM(n) FROM c) AS weight FROM c GROUP BY age_band) "
    "SELECT department, CAST(SUM(n) AS BIGINT) AS n_cases, CAST(SUM(deaths) AS BIGINT) AS n_deceased, "
    "SUM(deaths) / SUM(n) AS crude_fatality, "
    "SUM(weight * deaths / n) / SUM(weight) AS standardised_fatality "
    "FROM c JOIN w USING (age_band) GROUP BY department"
)
FATALITY_TREND_BY_MONTH_SQL = (
    f"WITH a AS (SELECT CAST(date_trunc('month', {_DIAG}) AS DATE) AS diagnosis_month, "
    f"{band_sql(_AGE, 10)} AS age_band, "
    "CASE WHEN care_status = 'Fallecido' THEN 1 ELSE 0 END AS died FROM case_reports "
    f"WHERE {_AGE} IS NOT NULL), "
    "c AS (SELECT diagnosis_month, age_band, COUNT(*) AS n, SUM(died) AS deaths FROM a GROUP BY ALL), "
    "w AS (SELECT age_band, SUM(n) / (SELECT SUM(n) FROM c) AS weight FROM c GROUP BY age_band) "
    "SELECT diagnosis_month, CAST(SUM(n) AS BIGINT) AS n_cases, "
    "CAST(SUM(deaths) AS BIGINT) AS n_deceased, "
    "SUM(deaths) / SUM(n) AS crude_fatality, "
    "SUM(weight * deaths / n) / SUM(weight) AS standardised_fatality "
    "FROM c JOIN w USING (age_band) GROUP BY diagnosis_month"
)
AGE_SEX_PYRAMID_SQL = (
    f"SELECT {band_sql(_AGE, 5)} AS age_band, upper(sex) AS sex, COUNT(*) AS n_cases "
    "FROM case_reports GROUP BY ALL"
)
ETHNIC_SHARE_BY_DEPARTMENT_SQL = (
    "SELECT department, COUNT(*) AS n_cases, COUNT(ethnic_group) AS n_ethnic, "
    "COUNT(ethnic_group) / COUNT(*) AS share FROM case_reports GROUP BY department"
)
ETHNIC_GROUPS_BY_DEPARTMENT_SQL = (
    "SELECT department, ethnic_group, COUNT(*) AS n_cases FROM case_reports "
    "WHERE ethnic_group IS NOT NULL GROUP BY ALL"
)
RECOVERY_PERIOD_COUNTS_SQL = (
    f"SELECT strftime({_REC}, '%Y%m') AS recovery_period, COUNT(*) AS n_cases "
    "FROM case_reports GROUP BY ALL"
)
DIAGNOSIS_MONTH_COUNTS_SQL = (
    f"SELECT CAST(year({_DIAG}) AS INTEGER) AS year_num, CAST(month({_DIAG}) AS INTEGER) AS month_num, "
    "COUNT(*) AS n_cases FROM case_reports GROUP BY ALL"
)
MONTHLY_CASES_BY_DEPARTMENT_SQL = (
    f"SELECT CAST(date_trunc('month', {_NOTIFIED}) AS DATE) AS month, department, "
    "COUNT(*) AS n_cases FROM case_reports GROUP BY ALL"
)
WEEKLY_CASES_BY_DEPARTMENT_SQL = (
    f"SELECT CAST(date_trunc('week', {_NOTIFIED}) AS DATE) AS week_start, department, "
    "COUNT(*) AS n_cases FROM case_reports GROUP BY ALL"
)
RECOVERY_DAYS_BY_DEPARTMENT_SQL = (
    f"WITH r AS (SELECT department, CAST({_REC} - {_DIAG} AS INTEGER) AS days FROM case_reports "
    "WHERE care_status = 'Recuperado') "
    "SELECT department, COUNT(*) AS n_cases, AVG(days) AS avg_days, MIN(days) AS min_days, "
    "MAX(days) AS max_days FROM r WHERE days IS NOT NULL GROUP BY department"
)
MEDIAN_RECOVERY_DAYS_BY_AGE_BAND_SQL = (
    f"WITH r AS (SELECT {band_sql(_AGE, 10)} AS age_band, CAST({_REC} - {_DIAG} AS INTEGER) AS days "
    "FROM case_reports WHERE care_status = 'Recuperado') "
    "SELECT age_band, COUNT(*) AS n_cases, CAST(median(days) AS DOUBLE) AS median_days FROM r "
    "WHERE days IS NOT NULL GROUP BY age_band"
)
DAYS_TO_DEATH_BY_AGE_BAND_SQL = (
    f"WITH r AS (SELECT {band_sql(_AGE, 10)} AS age_band, CAST({_DIED} - {_DIAG} AS INTEGER) AS days "
    "FROM case_reports WHERE care_status = 'Fallecido') "
    "SELECT age_band, COUNT(*) AS n_cases, AVG(days) AS avg_days FROM r "
    "WHERE days IS NOT NULL GROUP BY age_band"
)
REPORTING_DELAY_BY_DEPARTMENT_SQL = (
    f"WITH r AS (SELECT department, CAST({_DIAG} - {_NOTIFIED} AS INTEGER) AS delay FROM case_reports) "
    "SELECT department, COUNT(*) AS n_cases, AVG(delay) AS avg_delay_days, "
    "MAX(delay) AS max_delay_days FROM r WHERE delay IS NOT NULL GROUP BY department"
)
ACTIVE_CASES_CURVE_SQL = (
    f"WITH e AS (SELECT {_DIAG} AS d, CASE WHEN care_status = 'Recuperado' THEN greatest({_REC}, {_DIAG}) "
    f"WHEN care_status = 'Fallecido' THEN greatest({_DIED}, {_DIAG}) END AS c FROM case_reports "
    f"WHERE {_DIAG} IS NOT NULL), "
    "v AS (SELECT d AS day, 1 AS change FROM e UNION ALL SELECT c, -1 FROM e WHERE c IS NOT NULL), "
    "daily AS (SELECT day, COUNT(*) FILTER (WHERE change > 0) AS new_cases, "
    "COUNT(*) FILTER (WHERE change < 0) AS closed_cases FROM v GROUP BY day) "
    "SELECT day, new_cases, closed_cases, "
    "CAST(SUM(new_cases - closed_cases) OVER (ORDER BY day) AS BIGINT) AS active_cases FROM daily"
)
RECOVERY_SURVIVAL_CURVE_SQL = (
    f"WITH cut AS (SELECT MAX({_NOTIFIED}) AS d FROM case_reports), "
    f"x AS (SELECT {band_sql(_AGE, 10)} AS age_band, "
    f"COALESCE(care_status = 'Recuperado' AND {_REC} >= {_DIAG}, false) AS rec, CASE "
    f"WHEN care_status = 'Recuperado' THEN COALESCE({_REC} - {_DIAG}, 0) "
    f"WHEN care_status = 'Fallecido' THEN COALESCE({_DIED} - {_DIAG}, 0) "
    f"ELSE (SELECT d FROM cut) - {_DIAG} END AS days FROM case_reports WHERE {_DIAG} IS NOT NULL), "
    "e AS (SELECT age_band, rec, CAST(greatest(days, 0) AS INTEGER) AS day FROM x), "
    "p AS (SELECT age_band, day, COUNT(*) FILTER (WHERE rec) AS n_recovered, "
    "COUNT(*) FILTER (WHERE NOT rec) AS n_censored FROM e GROUP BY ALL), "
    "q AS (SELECT *, CAST(SUM(n_recovered + n_censored) OVER (PARTITION BY age_band ORDER BY day "
    "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS n_at_risk FROM p) "
    "SELECT age_band, day, n_at_risk, n_recovered, n_censored, "
    "product(1.0 - n_recovered / n_at_risk) OVER (PARTITION BY age_band ORDER BY day "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS not_recovered FROM q"
)
DAILY_EPIDEMIC_CURVE_SQL = (
    f"WITH d AS (SELECT {_DIAG} AS diagnosis_date, COUNT(*) AS new_cases FROM case_reports "
    f"WHERE {_DIAG} IS NOT NULL GROUP BY ALL) "
    "SELECT diagnosis_date, new_cases, "
    "CAST(SUM(new_cases) OVER (ORDER BY diagnosis_date) AS BIGINT) AS cumulative_cases FROM d"
)
