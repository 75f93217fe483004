"""Case histories: curated tables that are written, and how hospital stays end.

A case is a distinct case id.  Its line is the one that comes last in the table,
and its changes come from the status-change feed, repeated deliveries once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.parsing import age_band, age_years, leading_date, readable_date, upper_sex
from caseflow.operators.feed import STATE_COLUMNS, current_state
from caseflow.operators.lines import deal_by_case, last_line_per_case
from caseflow.plans.feed import STATE_SQL
from caseflow.plans.sql_text import age_sql, band_sql, leading_date_sql
from caseflow.schema import DECEASED, HOSPITAL, INTENSIVE_CARE, RECOVERED
from caseflow.sources.tables import LINE_ORDER

HOME = "Casa"
# The values that the national surveillance system uses.
CARE_STATUSES = [RECOVERED, HOME, HOSPITAL, INTENSIVE_CARE, DECEASED, "N/A"]
HEALTH_STATUSES = ["Leve", "Moderado", "Grave", "Asintomático", DECEASED, "N/A"]
SEXES = ["F", "M"]
_SPACE = " \t\n\x0b\f\r"
_MAX_COPIES = 10_000


def _uniform(column: str, values: list[str]) -> Column:
    """Whichever of ``values`` the text equals apart from case and outer white space, else null."""
    text = F.lower(F.btrim(F.col(column), F.lit(_SPACE)))
    return F.coalesce(*[F.when(text == value.lower(), value) for value in values])


def curated_cases(cases: DataFrame, updates: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One clean row per case, ready for analysis.

    The statuses and the dates of recovery and death are the case's current ones;
    all else comes from its line.  Places are named as in the municipality list
    (null for unknown codes), codes take one spelling or become null, and dates
    are read in both forms that the export uses.  ``cases`` must carry ``_line_order``.
    """
    state = {
        "care_status": _uniform("care_status", CARE_STATUSES),
        "health_status": _uniform("health_status", HEALTH_STATUSES),
        "recovered_at": readable_date("recovered_at"),
        "died_at": readable_date("died_at"),
    }
    line = {
        "notified_at": readable_date("notified_at"),
        "city_code": F.col("city_code"),
        "age": age_years("age"),
        "sex": _uniform("sex", SEXES),
        "case_type": F.col("case_type"),
        "diagnosed_at": readable_date("diagnosed_at"),
        "ethnic_group": F.col("ethnic_group"),
    }
    # Texts are read first: dates and numbers take less room than they do while cases are put together.
    lines = cases.select("case_id", LINE_ORDER, *[c.alias(name) for name, c in (state | line).items()])
    current = current_state(*deal_by_case(lines, updates.withColumns(state)), extra_line_columns=list(line))
    places = municipalities.select("city_code", "city_name", "department_name")
    return current.join(places, "city_code", "left").select(
        "case_id",
        F.col("notified_at").alias("notified_date"),
        "city_code",
        "city_name",
        "department_name",
        "care_status",
        "health_status",
        "age",
        "sex",
        "case_type",
        F.col("diagnosed_at").alias("diagnosis_date"),
        F.col("recovered_at").alias("recovery_date"),
        F.col("died_at").alias("death_date"),
        "ethnic_group",
    )


def case_status_history(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Every care status a case had, as one row per unbroken period.

    ``valid_from`` is when the change that began the period was published, null
    for the status of the case's line; ``valid_to`` is the start of the next period,
    null for the status still in force.  Of changes published at one moment the
    one with the greatest ``update_id`` counts.  Null is a status of its own.
    Changes of unknown cases are left out.  ``cases`` must carry ``_line_order``.
    """
    lines = last_line_per_case(cases, ["care_status"]).withColumn("known", F.lit(True))
    changes = (
        updates.groupBy("case_id", F.col("published_at").alias("valid_from"))
        .agg(F.max_by(F.struct("care_status"), "update_id").alias("last"))
        .select("case_id", "valid_from", "last.care_status")
    )
    # The line, which has no date, stands before the changes of its case.
    in_order = Window.partitionBy("case_id").orderBy("valid_from")
    before = F.lag(F.struct("care_status")).over(in_order)
    statuses = lines.unionByName(changes, allowMissingColumns=True).select(
        "case_id",
        "care_status",
        "valid_from",
        F.first("known").over(in_order).alias("known"),
        (before.isNotNull() & before["care_status"].eqNullSafe(F.col("care_status"))).alias("repeats"),
    )
    return statuses.where("known AND NOT repeats").select(
        "case_id", "care_status", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to")
    )


def public_case_extract(cases: DataFrame, municipalities: DataFrame, smallest_group: int = 5) -> DataFrame:
    """One row per case without its id, in which nobody stands out.

    Cases alike in month, age band, sex and place form a group.  Those in groups of
    fewer than ``smallest_group`` lose their municipality and are grouped anew
    among themselves, then their department too; those still in too small a
    group are withheld.  ``cases`` must carry ``_line_order``.
    """
    places = municipalities.select("city_code", "city_name", "department_name")
    who = ["month", "age_band", "sex"]
    profiles = (
        last_line_per_case(cases, ["notified_at", "city_code", "age", "sex", "care_status"])
        .groupBy(
            "city_code",
            F.trunc(leading_date("notified_at"), "month").alias("month"),
            age_band(age_years("age"), 10).alias("age_band"),
            upper_sex("sex").alias("sex"),
            "care_status",
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .join(places, "city_code", "left")
        .withColumn("published", F.lit(False))
    )
    # From here on, rows are kinds of cases with their number.
    for withheld in ([], ["city_name"], ["city_name", "department_name"]):
        for column in withheld:
            profiles = profiles.withColumn(column, F.when(F.col("published"), F.col(column)))
        alike = Window.partitionBy("published", *who, "department_name", "city_name")
        enough = F.sum("n").over(alike) >= smallest_group
        profiles = profiles.withColumn("published", F.col("published") | enough)
    copies = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / _MAX_COPIES))
    parts = profiles.where("published").withColumn("part", F.explode(copies))
    in_part = F.least(F.col("n") - F.col("part") * _MAX_COPIES, F.lit(_MAX_COPIES)).cast("int")
    return parts.withColumn("copy", F.explode(F.array_repeat(F.lit(1), in_part))).select(
        "month", "department_name", "city_name", "age_band", "sex", "care_status"
    )


def hospital_stay_outcomes(updates: DataFrame) -> DataFrame:
    """Cumulative incidence of discharge, intensive care and death by days since admission.

    A change to hospital opens a stay, unless one is open; the case's next change
    to home or recovered, intensive care or deceased ends it.  Stays still open
    are at risk until the feed's latest change.  Returns one row per day since
    admission with the stays at risk, how many ended which way, and the
    probability of each end by that day, the others competing with it.
    """
    status = F.col("care_status")
    outcomes = {
        "discharged": status.isin(HOME, RECOVERED),
        "icu": status == INTENSIVE_CARE,
        "died": status == DECEASED,
    }
    outcome = F.coalesce(*[F.when(is_end, name) for name, is_end in outcomes.items()])
    changes = updates.select("case_id", "update_id", "published_at", "care_status").dropDuplicates(["update_id"])
    in_order = Window.partitionBy("case_id").orderBy("published_at", "update_id")
    ends_before = F.count(outcome).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stays = (
        changes.select("case_id", "published_at", "care_status", outcome.alias("outcome"), ends_before.alias("stay"))
        .groupBy("case_id", "stay")
        .agg(
            F.min(F.when(status == HOSPITAL, F.col("published_at"))).alias("opened"),
            F.max(F.when(F.col("outcome").isNotNull(), F.col("published_at"))).alias("ended"),
            F.max("outcome").alias("outcome"),
        )
        .where(F.col("opened").isNotNull())
    )
    cut_off = updates.agg(F.max("published_at")).scalar()
    per_length = (
        stays.groupBy(F.datediff(F.coalesce("ended", cut_off), F.col("opened")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in outcomes])
    )
    counts = ["n", *[f"n_{o}" for o in outcomes]]
    # One row per length in days from here on; lengths that no stay has count as zero.
    none = [F.lit(0).cast("bigint").alias(c) for c in counts]
    lengths = per_length.agg(F.collect_list(F.struct("day", *counts)).alias("known"), F.max("day").alias("last"))
    zeros = F.transform(F.sequence(F.lit(0), F.col("last")), lambda day: F.struct(day.alias("day"), *none))
    dense = (
        lengths.select(F.inline(F.concat("known", zeros)))
        .groupBy("day")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    up_to, from_here = Window.orderBy("day"), Window.orderBy(F.desc("day"))
    at_risk = dense.withColumn("n_at_risk", F.sum("n").over(from_here))
    ended = sum(F.col(f"n_{o}") for o in outcomes)
    # The product of the shares that stay each day; only on the last day can it reach zero.
    share_staying = 1 - ended / F.col("n_at_risk")
    before = up_to.rowsBetween(Window.unboundedPreceding, -1)
    staying = F.exp(F.coalesce(F.sum(F.log(share_staying)).over(before), F.lit(0.0)))
    with_staying = at_risk.withColumn("staying", staying)
    incidence = lambda o: F.sum(F.col("staying") * F.col(f"n_{o}") / F.col("n_at_risk")).over(up_to)
    return with_staying.select(
        "day", "n_at_risk", *[f"n_{o}" for o in outcomes], *[incidence(o).alias(f"p_{o}") for o in outcomes]
    )


# Expected-result queries (DuckDB SQL); those that need the line list's row order read
# ``case_reports_ordered``, see plans.feed.
def _uniform_sql(column: str, values: list[str]) -> str:
    matches = " ".join(f"WHEN '{value.lower()}' THEN '{value}'" for value in values)
    return f"CASE lower(trim({column}, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) {matches} END"


def _readable_date_sql(column: str) -> str:
    return (
        f"COALESCE(CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)') "
        f"THEN TRY_CAST({column}[1:10] AS DATE) END, "
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}([T ]|$)') "
        f"THEN TRY_CAST(concat({column}[7:10], '-', {column}[4:5], '-', {column}[1:2]) AS DATE) END)"
    )


_LAST_LINES = (
    "(SELECT * FROM case_reports_ordered "
    "QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY file_row_number DESC) = 1)"
)
CURATED_CASES_SQL = (
    f"{STATE_SQL} SELECT s.case_id, {_readable_date_sql('l.notified_at')} AS notified_date, l.city_code, "
    f"m.city_name, m.department_name, {_uniform_sql('s.care_status', CARE_STATUSES)} AS care_status, "
    f"{_uniform_sql('s.health_status', HEALTH_STATUSES)} AS health_status, {age_sql('l.age')} AS age, "
    f"{_uniform_sql('l.sex', SEXES)} AS sex, l.case_type, {_readable_date_sql('l.diagnosed_at')} AS diagnosis_date, "
    f"{_readable_date_sql('s.recovered_at')} AS recovery_date, {_readable_date_sql('s.died_at')} AS death_date, "
    f"l.ethnic_group FROM s JOIN {_LAST_LINES} l USING (case_id) LEFT JOIN municipalities m ON m.city_code = l.city_code"
)
CASE_STATUS_HISTORY_SQL = (
    f"WITH l AS {_LAST_LINES}, u AS (SELECT case_id, published_at AS valid_from, care_status FROM case_updates "
    "SEMI JOIN l USING (case_id) QUALIFY row_number() OVER (PARTITION BY case_id, published_at ORDER BY update_id DESC) = 1), "
    "a AS (SELECT case_id, care_status, CAST(NULL AS TIMESTAMP) AS valid_from FROM l "
    "UNION ALL SELECT case_id, care_status, valid_from FROM u), "
    "p AS (SELECT * FROM a QUALIFY valid_from IS NULL OR care_status IS DISTINCT FROM "
    "LAG(care_status) OVER (PARTITION BY case_id ORDER BY valid_from NULLS FIRST)) "
    "SELECT *, LEAD(valid_from) OVER (PARTITION BY case_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM p"
)
PUBLIC_CASE_EXTRACT_SQL = (
    f"WITH c AS (SELECT CAST(date_trunc('month', {leading_date_sql('notified_at')}) AS DATE) AS month, "
    f"department_name, city_name, {band_sql(age_sql(), 10)} AS age_band, upper(sex) AS sex, care_status "
    f"FROM {_LAST_LINES} LEFT JOIN municipalities USING (city_code)), "
    "a AS (SELECT *, COUNT(*) OVER (PARTITION BY month, age_band, sex, department_name, city_name) AS n FROM c), "
    "b AS (SELECT * REPLACE (NULL AS city_name, COUNT(*) OVER (PARTITION BY month, age_band, sex, department_name) AS n) "
    "FROM a WHERE n < 5), "
    "d AS (SELECT * REPLACE (NULL AS department_name, COUNT(*) OVER (PARTITION BY month, age_band, sex) AS n) "
    "FROM b WHERE n < 5) "
    "SELECT * EXCLUDE n FROM (FROM a UNION ALL FROM b UNION ALL FROM d) WHERE n >= 5"
)
HOSPITAL_STAY_OUTCOMES_SQL = (
    "WITH u AS (SELECT DISTINCT case_id, update_id, published_at, care_status FROM case_updates), "
    "e AS (SELECT * FROM u WHERE care_status IN ('Casa', 'Recuperado', 'Hospital UCI', 'Fallecido')), "
    "h AS (SELECT u.case_id, u.published_at AS opened, arg_min(e, (e.published_at, e.update_id)) AS e FROM u "
    "LEFT JOIN e ON e.case_id = u.case_id AND (e.published_at, e.update_id) > (u.published_at, u.update_id) "
    "WHERE u.care_status = 'Hospital' GROUP BY u.case_id, u.update_id, u.published_at), "
    "s AS (SELECT MIN(opened) AS opened, e FROM h GROUP BY case_id, e), "
    "d AS (SELECT COALESCE(CAST(e.published_at AS DATE), (SELECT CAST(MAX(published_at) AS DATE) FROM u)) "
    "- CAST(opened AS DATE) AS days, e.care_status AS o FROM s), "
    "r AS (SELECT CAST(r.range AS INTEGER) AS day, COUNT(*) AS n_at_risk, "
    "COUNT(*) FILTER (WHERE days = r.range AND o IN ('Casa', 'Recuperado')) AS n_discharged, "
    "COUNT(*) FILTER (WHERE days = r.range AND o = 'Hospital UCI') AS n_icu, "
    "COUNT(*) FILTER (WHERE days = r.range AND o = 'Fallecido') AS n_died "
    "FROM range(0, 2000) r JOIN d ON d.days >= r.range GROUP BY ALL), "
    "s2 AS (SELECT *, COALESCE(PRODUCT(1 - (n_discharged + n_icu + n_died) / n_at_risk) OVER "
    "(ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS s FROM r) "
    "SELECT * EXCLUDE s, SUM(s * n_discharged / n_at_risk) OVER w AS p_discharged, "
    "SUM(s * n_icu / n_at_risk) OVER w AS p_icu, SUM(s * n_died / n_at_risk) OVER w AS p_died "
    "FROM s2 WINDOW w AS (ORDER BY day)"
)
