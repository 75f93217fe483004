"""Reports that place lines by their municipality code.

The municipality list is small and fixed, while the line list grows.  Every
report here first reduces the lines to one row per code (or per code and
day), combined map-side, and only then joins the municipality list, so the
join handles a few thousand rows whatever the size of the line list; Spark
picks a broadcast join from the measured size of those aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import leading_date
from caseflow.plans.sql_text import leading_date_sql


def _lines_per_code(cases: DataFrame) -> DataFrame:
    return cases.groupBy("city_code").agg(F.count(F.lit(1)).alias("n_lines"))


def cases_by_municipality(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Every municipality with its official names and lines, 0 where none."""
    counts = _lines_per_code(cases)
    joined = municipalities.join(counts, "city_code", "left")
    return joined.select(
        "city_code",
        "city_name",
        "department_name",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_cases"),
    )


def incidence_by_department(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Lines per 100,000 inhabitants per department of the municipality list.

    Lines are placed by municipality code (their typed department is
    ignored; unknown codes are left out).  Departments without lines are kept
    with 0.  Incidence is null when the population is unknown or 0.
    """
    counts = _lines_per_code(cases)
    per_municipality = municipalities.join(counts, "city_code", "left")
    per_department = per_municipality.groupBy("department_code", "department_name").agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_cases"),
        F.sum("population").alias("population"),
    )
    incidence = F.when(
        F.col("population") > 0, F.col("n_cases") * F.lit(100000.0) / F.col("population")
    )
    return per_department.withColumn("incidence", incidence)


def growth_rate_by_department(
    cases: DataFrame, municipalities: DataFrame, window_days: int = 28
) -> DataFrame:
    """Recent exponential growth of notified lines per department, with doubling time.

    With D the latest notification day of the whole table and t = 0..n-1 the
    days D-n+1..D, ``growth_rate`` is the least-squares slope of ln(1 + c_t)
    on t, c_t being the department's lines on day t.  Days without lines
    contribute ln(1) = 0, so the slope sums only over days that have lines:
    slope = sum((t - mean_t) * ln(1 + c_t)) / sum((t - mean_t)^2).  Slopes that
    are zero in exact arithmetic come out as exactly 0, so they get no doubling time.
    D is a scalar subquery, evaluated once inside the plan.
    """
    n = window_days
    # sum((t - mean_t)^2) over t = 0..n-1, doubled to match the integer weights below.
    sxx2 = n * (n * n - 1) / 6.0
    days = cases.select("city_code", leading_date("notified_at").alias("day")).where(
        F.col("day").isNotNull()
    )
    last_day = days.agg(F.max("day")).scalar()
    t = F.lit(n - 1) - F.datediff(last_day, F.col("day"))
    per_code_day = (
        days.withColumn("t", t)
        .where(F.col("t").between(0, n - 1))
        .groupBy("city_code", "t")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    located = per_code_day.join(municipalities.select("city_code", "department_name"), "city_code")
    per_department_day = located.groupBy("department_name", "t").agg(F.sum("c").alias("c"))
    # Weight each distinct daily count by the integer sum of 2 * (t - mean_t) over its days:
    # a count seen symmetrically around the middle of the window cancels exactly, so a
    # flat curve gives a slope of exactly 0 rather than rounding noise.
    per_count = per_department_day.groupBy("department_name", "c").agg(
        F.sum(F.lit(2) * F.col("t") - F.lit(n - 1)).alias("w"),
        F.count(F.lit(1)).alias("n_days"),
    )
    per_department = per_count.groupBy("department_name").agg(
        F.sum(F.col("c") * F.col("n_days")).alias("n_window"),
        (F.sum(F.col("w") * F.log1p("c")) / F.lit(sxx2)).alias("growth_rate"),
    )
    departments = municipalities.select("department_name").distinct()
    result = departments.join(per_department, "department_name", "left")
    growth = F.coalesce(F.col("growth_rate"), F.lit(0.0))
    return result.select(
        "department_name",
        F.coalesce(F.col("n_window"), F.lit(0)).cast("bigint").alias("n_window"),
        growth.alias("growth_rate"),
        F.when(growth > 0, F.lit(math.log(2.0)) / growth).alias("doubling_days"),
    )


# Expected-result queries (DuckDB SQL).
CASES_BY_MUNICIPALITY_SQL = (
    "SELECT m.city_code, m.city_name, m.department_name, COUNT(c.city_code) AS n_cases "
    "FROM municipalities m LEFT JOIN case_reports c ON c.city_code = m.city_code "
    "GROUP BY ALL"
)
INCIDENCE_BY_DEPARTMENT_SQL = (
    "WITH c AS (SELECT city_code, COUNT(*) AS n FROM case_reports GROUP BY city_code), "
    "d AS (SELECT m.department_code, m.department_name, "
    "CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS n_cases, "
    "CAST(SUM(m.population) AS BIGINT) AS population FROM municipalities m "
    "LEFT JOIN c USING (city_code) GROUP BY ALL) "
    "SELECT *, CASE WHEN population > 0 THEN n_cases * 100000.0 / population END AS incidence FROM d"
)
_NOTIFIED = leading_date_sql("notified_at")
GROWTH_RATE_BY_DEPARTMENT_SQL = (
    f"WITH l AS (SELECT city_code, {_NOTIFIED} AS day FROM case_reports WHERE {_NOTIFIED} IS NOT NULL), "
    "dmax AS (SELECT MAX(day) AS d FROM l), "
    "t AS (SELECT range AS t FROM range(28)), "
    "deps AS (SELECT DISTINCT department_name FROM municipalities), "
    "c AS (SELECT m.department_name, 27 - (dmax.d - l.day) AS t, COUNT(*) AS c "
    "FROM l JOIN municipalities m USING (city_code), dmax "
    "WHERE dmax.d - l.day BETWEEN 0 AND 27 GROUP BY ALL), "
    "g AS (SELECT deps.department_name, t.t, COALESCE(c.c, 0) AS c FROM deps CROSS JOIN t "
    "LEFT JOIN c ON c.department_name = deps.department_name AND c.t = t.t), "
    "s AS (SELECT department_name, CAST(SUM(c) AS BIGINT) AS n_window, "
    "CASE WHEN abs(regr_slope(ln(1 + c), t)) < 1e-12 THEN 0.0 "
    "ELSE regr_slope(ln(1 + c), t) END AS slope "
    "FROM g GROUP BY department_name) "
    "SELECT department_name, n_window, slope AS growth_rate, "
    "CASE WHEN slope > 0 THEN ln(2) / slope END AS doubling_days FROM s"
)
