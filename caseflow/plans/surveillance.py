"""What health teams watch while an epidemic runs.

Lines are placed by their municipality code and dated by their notification.
Every report first reduces the lines to one row per municipality code (or
delay) and day, so all that follows handles a few rows per day, however long the
line list is.  Days and weeks without cases count as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.parsing import leading_date, milestone_date
from caseflow.operators.calendar_grid import on_every_day
from caseflow.operators.lines import deal_by_case, last_line_per_case
from caseflow.plans.sql_text import date_sql, leading_date_sql
from caseflow.schema import HOSPITAL, INTENSIVE_CARE
from caseflow.sources.tables import LINE_ORDER

_NO_ID = -(2**63)


def _lines_per_day(cases: DataFrame, municipalities: DataFrame, place: str) -> DataFrame:
    """Notified lines per ``place`` (a column of the municipality list) and day."""
    per_code = (
        cases.groupBy("city_code", leading_date("notified_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_cases"))
        .where(F.col("day").isNotNull())
    )
    places = municipalities.select(*dict.fromkeys(["city_code", place]))
    return per_code.join(places, "city_code").groupBy(place, "day").agg(F.sum("n_cases").alias("n_cases"))


def _departments(municipalities: DataFrame) -> DataFrame:
    return municipalities.select("department_name").distinct()


def municipality_outbreak_alerts(
    cases: DataFrame, municipalities: DataFrame, baseline_weeks: int = 8, deviations: float = 2.0
) -> DataFrame:
    """Municipality weeks (from Monday) with clearly more notified lines than the weeks before.

    A week is an alert if its lines exceed the mean of the ``baseline_weeks``
    before it by more than ``deviations`` sample standard deviations.  Weeks are
    judged once so many have passed since the first line of any municipality.
    """
    daily = _lines_per_day(cases, municipalities, "city_code")
    weekly = daily.select("city_code", F.trunc("day", "week").alias("day"), "n_cases")
    dense = on_every_day(weekly, municipalities, "city_code", ["n_cases"], step_days=7)
    in_order = Window.partitionBy("city_code").orderBy("day")
    before = in_order.rowsBetween(-baseline_weeks, -1)
    judged = dense.select(
        "city_code",
        F.col("day").alias("week_start"),
        "n_cases",
        F.avg("n_cases").over(before).alias("baseline_mean"),
        F.stddev_samp("n_cases").over(before).alias("baseline_sd"),
        F.row_number().over(in_order).alias("_week"),
    )
    excess = F.col("n_cases") > F.col("baseline_mean") + deviations * F.col("baseline_sd")
    return (
        judged.where(excess & (F.col("_week") > baseline_weeks))
        .join(municipalities.select("city_code", "city_name"), "city_code")
        .select("city_code", "city_name", "week_start", "n_cases", "baseline_mean", "baseline_sd")
    )


def reproduction_number_by_department(
    cases: DataFrame, municipalities: DataFrame, window_days: int = 7, generation_days: int = 4
) -> DataFrame:
    """Daily reproduction number per department: new lines per line of a generation earlier.

    Compares the lines of the ``window_days`` up to each day with those of as
    many days up to ``generation_days`` before it; null where there were none.
    Starts once both windows lie within the line list.
    """
    daily = _lines_per_day(cases, municipalities, "department_name")
    dense = on_every_day(daily, _departments(municipalities), "department_name", ["n_cases"])
    in_order = Window.partitionBy("department_name").orderBy("day")
    lines_until = lambda days_ago: F.sum("n_cases").over(
        in_order.rowsBetween(-days_ago - window_days + 1, -days_ago)
    )
    counted = dense.select(
        "department_name",
        "day",
        lines_until(0).alias("n_recent"),
        lines_until(generation_days).alias("n_before"),
        F.row_number().over(in_order).alias("_day"),
    )
    return counted.where(F.col("_day") >= window_days + generation_days).select(
        "department_name",
        "day",
        "n_recent",
        "n_before",
        F.when(F.col("n_before") > 0, F.col("n_recent") / F.col("n_before")).alias("reproduction_number"),
    )


def daily_hospital_occupancy(
    cases: DataFrame, updates: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Cases in hospital and in intensive care per day and department.

    A case counts from its notification date on, with the status of its latest
    change published by the end of each day, or of its line before any change.
    Cases without a readable notification date or a known municipality are left
    out.  A case is added on its notification date, and each change moves it from one
    status to the next; running totals of these moves give the occupancy.

    ``cases`` must carry ``_line_order``.
    """
    # Lines and changes without an id make up one case, so they take an id that no case has.
    case_id = F.coalesce("case_id", F.lit(_NO_ID)).alias("case_id")
    # All other statuses count alike, so their texts are left behind.
    in_hospital = F.when(F.col("care_status").isin(HOSPITAL, INTENSIVE_CARE), F.col("care_status"))
    reported = cases.select(
        case_id, "city_code", leading_date("notified_at").alias("notified"), in_hospital.alias("reported"), LINE_ORDER
    )
    published = updates.select(case_id, "published_at", "update_id", in_hospital.alias("care_status"))
    in_time = F.struct("published_at", "update_id")
    changed = F.to_date("published_at").alias("changed")
    reported, published = deal_by_case(reported, published, changed)
    lines = last_line_per_case(reported, ["reported", "city_code", "notified"])
    in_order = Window.partitionBy("case_id").orderBy("changed")
    changes = (
        published.groupBy("case_id", changed)
        .agg(F.max_by(F.struct("care_status"), in_time).alias("new"))
        .withColumn("old", F.lag("new").over(in_order))
    )
    # Lines and changes were dealt by case, so they meet without being sent once more.
    # The first change of a case replaces the status of its line.
    is_first = F.col("old").isNull()
    old = F.when(is_first, F.col("reported")).otherwise(F.col("old.care_status"))
    having = lambda status, name: F.when(status == name, 1).otherwise(0)
    event = lambda day, new, old: F.struct(
        day.alias("day"),
        *[
            (having(new, status) - having(old, status)).alias(name)
            for name, status in (("n_hospital", HOSPITAL), ("n_icu", INTENSIVE_CARE))
        ],
    )
    notified = event(F.when(is_first, F.col("notified")), F.col("reported"), F.lit(None))
    day = F.when(F.col("changed").isNotNull(), F.greatest("changed", "notified"))
    per_code = (
        lines.where(F.col("notified").isNotNull())
        .join(changes, "case_id", "left")
        .select("city_code", F.inline(F.array(notified, event(day, F.col("new.care_status"), old))))
        .where(F.col("day").isNotNull())
        .groupBy("city_code", "day")
        .agg(F.sum("n_hospital").alias("n_hospital"), F.sum("n_icu").alias("n_icu"))
    )
    located = per_code.join(municipalities.select("city_code", "department_name"), "city_code")
    columns = ["n_hospital", "n_icu"]
    dense = on_every_day(
        located.select("department_name", "day", *columns), _departments(municipalities), "department_name", columns
    )
    so_far = Window.partitionBy("department_name").orderBy("day")
    return dense.select("day", "department_name", *[F.sum(c).over(so_far).alias(c) for c in columns])


def weekly_case_nowcast(cases: DataFrame, as_of: dt.date = dt.date(2020, 8, 7)) -> DataFrame:
    """Expected final counts per notification week (from Monday), as seen at a cut-off date.

    A line becomes known with its diagnosis, some days after its notification.
    How counts grew from each delay to the next in the days old enough to tell
    says how much the known counts of recent days will still grow.  Repeated lines
    count; lines without a readable notification or diagnosis date are left out.
    """
    day = leading_date("notified_at")
    per_delay = (
        cases.select(
            F.datediff(F.lit(as_of), day).alias("age"),
            F.greatest(F.datediff(milestone_date("diagnosed_at"), day), F.lit(0)).alias("delay"),
            milestone_date("diagnosed_at").isNotNull().alias("diagnosed"),
        )
        .where(F.col("diagnosed") & (F.col("delay") <= F.col("age")))
        .groupBy("age", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A line of age a and delay d is part of the growth after k days, for k from d to a - 1,
    # as one that was known by then, and for k = d - 1 as one that came the day after.
    n, zero = F.col("n"), F.lit(0).cast("bigint")
    role = lambda k, before, after, known: F.struct(
        k.alias("k"), before.alias("before"), after.alias("after"), known.alias("known")
    )
    per_k = (
        per_delay.select(
            F.inline(
                F.array(
                    role(F.col("delay") - 1, zero, n, zero),
                    role(F.col("delay"), n, zero, zero),
                    role(F.col("age"), -n, zero, n),
                )
            )
        )
        .groupBy("k")
        .agg(*[F.sum(c).alias(c) for c in ("before", "after", "known")])
    )
    # One row per day of delay or age.
    known_by_then = F.sum("before").over(Window.orderBy("k"))
    growth = F.when(known_by_then > 0, 1 + F.col("after") / known_by_then).otherwise(1.0)
    still_to_come = F.exp(F.sum(F.log("growth")).over(Window.orderBy(F.desc("k"))))
    expected = per_k.withColumn("growth", growth).select(
        F.date_sub(F.lit(as_of), F.col("k")).alias("day"),
        "known",
        (F.col("known") * still_to_come).alias("expected"),
    )
    return (
        expected.where(F.col("known") > 0)
        .groupBy(F.trunc("day", "week").alias("week_start"))
        .agg(F.sum("known").alias("n_known"), F.sum("expected").alias("n_expected"))
    )


def weekly_case_forecast(cases: DataFrame, municipalities: DataFrame, damping: float = 0.5) -> DataFrame:
    """Each department's weekly lines, as forecast two weeks ahead and as they came.

    A forecast takes the department's latest known week, the one two weeks before,
    and carries on the growth of the whole country: its last two known weeks over
    the two before them, to the power ``damping``, since growth seldom lasts.
    Starts with the tenth week of the line list; weeks begin on Monday.
    """
    daily = _lines_per_day(cases, municipalities, "department_name")
    weekly = daily.select("department_name", F.trunc("day", "week").alias("day"), "n_cases")
    dense = on_every_day(weekly, _departments(municipalities), "department_name", ["n_cases"], step_days=7)
    # All departments have the same weeks, so the country's sums line up with each of them.
    country = dense.withColumn("country", F.sum("n_cases").over(Window.partitionBy("day")))
    in_order = Window.partitionBy("department_name").orderBy("day")
    two_weeks = lambda last: F.sum("country").over(in_order.rowsBetween(last - 1, last))
    growth = (two_weeks(-2) + 1) / (two_weeks(-4) + 1)
    forecast = country.select(
        "department_name",
        F.col("day").alias("week_start"),
        "n_cases",
        (F.lag("n_cases", 2).over(in_order) * F.pow(growth, F.lit(damping))).alias("n_expected"),
        F.row_number().over(in_order).alias("_week"),
    )
    return forecast.where(F.col("_week") >= 10).drop("_week")


# Expected-result queries (DuckDB SQL).  Occupancy needs the line list's row order, see plans.feed.
_NOTIFIED = leading_date_sql("notified_at")
_LOCATED = (
    f"l AS (SELECT m.city_code, m.city_name, m.department_name, {_NOTIFIED} AS day "
    f"FROM case_reports JOIN municipalities m USING (city_code) WHERE {_NOTIFIED} IS NOT NULL), "
)
MUNICIPALITY_OUTBREAK_ALERTS_SQL = (
    f"WITH {_LOCATED} c AS (SELECT city_code, date_trunc('week', day) AS w, COUNT(*) AS n FROM l GROUP BY ALL), "
    "s AS (SELECT UNNEST(generate_series(MIN(w), MAX(w), INTERVAL 7 DAY)) AS w FROM c), "
    "g AS (SELECT m.city_code, m.city_name, CAST(s.w AS DATE) AS week_start, COALESCE(c.n, 0) AS n_cases "
    "FROM municipalities m CROSS JOIN s LEFT JOIN c ON c.city_code = m.city_code AND c.w = s.w), "
    "b AS (SELECT *, AVG(n_cases) OVER w AS baseline_mean, STDDEV_SAMP(n_cases) OVER w AS baseline_sd, "
    "COUNT(*) OVER w AS weeks FROM g WINDOW w AS (PARTITION BY city_code ORDER BY week_start "
    "ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) "
    "SELECT city_code, city_name, week_start, n_cases, baseline_mean, baseline_sd FROM b "
    "WHERE weeks = 8 AND n_cases > baseline_mean + 2 * baseline_sd"
)
REPRODUCTION_NUMBER_BY_DEPARTMENT_SQL = (
    f"WITH {_LOCATED} s AS (SELECT UNNEST(generate_series(MIN(day) + INTERVAL 10 DAY, MAX(day), INTERVAL 1 DAY)) "
    "AS t FROM l), d AS (SELECT DISTINCT department_name FROM municipalities), "
    "c AS (SELECT department_name, day, COUNT(*) AS n FROM l GROUP BY ALL), "
    "r AS (SELECT d.department_name, CAST(s.t AS DATE) AS day, "
    "CAST(COALESCE(SUM(c.n) FILTER (WHERE c.day > s.t - INTERVAL 7 DAY), 0) AS BIGINT) AS n_recent, "
    "CAST(COALESCE(SUM(c.n) FILTER (WHERE c.day <= s.t - INTERVAL 4 DAY), 0) AS BIGINT) AS n_before "
    "FROM d CROSS JOIN s LEFT JOIN c ON c.department_name = d.department_name "
    "AND c.day > s.t - INTERVAL 11 DAY AND c.day <= s.t GROUP BY ALL) "
    "SELECT *, CASE WHEN n_before > 0 THEN n_recent / n_before END AS reproduction_number FROM r"
)
DAILY_HOSPITAL_OCCUPANCY_SQL = (
    "WITH l AS (SELECT case_id, city_code, care_status, "
    f"{_NOTIFIED} AS notified FROM case_reports_ordered "
    "QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY file_row_number DESC) = 1), "
    "c AS (SELECT case_id, department_name, care_status, notified FROM l JOIN municipalities USING (city_code) "
    "WHERE notified IS NOT NULL), "
    "u AS (SELECT DISTINCT case_id, update_id, published_at, care_status FROM case_updates SEMI JOIN c USING (case_id)), "
    "s AS (SELECT UNNEST(generate_series((SELECT MIN(notified) FROM c), GREATEST((SELECT MAX(notified) FROM c), "
    "(SELECT CAST(MAX(published_at) AS DATE) FROM u)), INTERVAL 1 DAY)) AS t), "
    "e AS (SELECT case_id, published_at AS since, COALESCE(LEAD(published_at) OVER "
    "(PARTITION BY case_id ORDER BY published_at, update_id), TIMESTAMP '9999-01-01') AS until, care_status FROM u "
    "UNION ALL SELECT c.case_id, TIMESTAMP '0001-01-01', COALESCE(MIN(u.published_at), TIMESTAMP '9999-01-01'), "
    "ANY_VALUE(c.care_status) FROM c LEFT JOIN u USING (case_id) GROUP BY c.case_id), "
    "h AS (SELECT c.department_name, s.t, e.care_status FROM e JOIN c USING (case_id) JOIN s "
    "ON s.t >= c.notified AND e.since < s.t + INTERVAL 1 DAY AND e.until >= s.t + INTERVAL 1 DAY "
    "WHERE e.care_status IN ('Hospital', 'Hospital UCI')) "
    "SELECT CAST(s.t AS DATE) AS day, d.department_name, COUNT(*) FILTER (WHERE h.care_status = 'Hospital') "
    "AS n_hospital, COUNT(*) FILTER (WHERE h.care_status = 'Hospital UCI') AS n_icu "
    "FROM (SELECT DISTINCT department_name FROM municipalities) d CROSS JOIN s "
    "LEFT JOIN h ON h.department_name = d.department_name AND h.t = s.t GROUP BY ALL"
)
WEEKLY_CASE_NOWCAST_SQL = (
    f"WITH l AS (SELECT {_NOTIFIED} AS day, GREATEST({date_sql('diagnosed_at')} - {_NOTIFIED}, 0) AS delay "
    f"FROM case_reports WHERE {_NOTIFIED} IS NOT NULL AND {date_sql('diagnosed_at')} IS NOT NULL), "
    "k AS (SELECT * FROM l WHERE day + CAST(delay AS INTEGER) <= DATE '2020-08-07'), "
    "c AS (SELECT day, delay, COUNT(*) AS n FROM k GROUP BY ALL), "
    "g AS (SELECT r.range AS k, SUM(n) FILTER (WHERE delay <= r.range + 1) AS later, "
    "SUM(n) FILTER (WHERE delay <= r.range) AS sooner FROM range(0, 2000) r "
    "JOIN c ON DATE '2020-08-07' - c.day > r.range GROUP BY ALL), "
    "d AS (SELECT day, COUNT(*) AS n FROM k GROUP BY day), "
    "e AS (SELECT d.day, d.n, d.n * COALESCE(PRODUCT(g.later / g.sooner) FILTER (WHERE g.sooner > 0), 1) AS x "
    "FROM d LEFT JOIN g ON g.k >= DATE '2020-08-07' - d.day GROUP BY d.day, d.n) "
    "SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(SUM(n) AS BIGINT) AS n_known, "
    "SUM(x) AS n_expected FROM e GROUP BY ALL"
)
