"""The overview job: totals, breakdowns, mean age by sex and the ethnic-group cohort.

All counts are of lines: the line list counts a confirmed case per line, and
repeated lines are counted as the export has them.  Status and name texts are
compared exactly (case, accents, Unicode form and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.labels import gender_label
from caseflow.functions.parsing import age_years, upper_sex
from caseflow.operators.aggregates import count_by, count_rows, filter_groups, preview, top_k
from caseflow.operators.cohorts import with_ethnic_group
from caseflow.plans.sql_text import age_sql
from caseflow.schema import CASE_COLUMNS

DEFAULT_DEPARTMENT = "Quindío"


def total_cases(cases: DataFrame) -> DataFrame:
    """Confirmed cases: the number of lines (no deduplication)."""
    return count_rows(cases)


def cases_by_health_status(cases: DataFrame) -> DataFrame:
    """Lines per health status value; null is a group."""
    return count_by(cases, "health_status")


def cases_by_care_status(cases: DataFrame) -> DataFrame:
    """Lines per care status value; 'Recuperado' and 'recuperado' are separate groups."""
    return count_by(cases, "care_status")


def top_departments(cases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` departments with the most lines, ties by name with null last."""
    return top_k(count_by(cases, "department"), "department", k)


def avg_age_by_sex(cases: DataFrame) -> DataFrame:
    """Unrounded mean parsed age per upper-cased sex code."""
    return cases.groupBy(upper_sex("sex").alias("sex")).agg(
        F.avg(age_years("age")).alias("avg_age")
    )


def ethnic_cases(cases: DataFrame) -> DataFrame:
    """Lines that name an ethnic group, all columns as written."""
    return with_ethnic_group(cases)


def ethnic_case_count(cases: DataFrame) -> DataFrame:
    """Size of the ethnic-group cohort."""
    return count_rows(with_ethnic_group(cases))


def ethnic_top_departments(cases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` departments with the most ethnic-group cohort lines."""
    return top_k(count_by(with_ethnic_group(cases), "department"), "department", k)


def ethnic_cases_in_department(cases: DataFrame, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Cohort lines of one department, counted over the whole cohort; no row when none."""
    return filter_groups(count_by(with_ethnic_group(cases), "department"), "department", department)


def gender_labels(people: DataFrame) -> DataFrame:
    """The people table with ``new_gender``: Male, Female or Unknown."""
    return people.withColumn("new_gender", gender_label("gender"))


def case_preview(cases: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` lines by case id, then by the other columns in table order."""
    return preview(cases.select(*CASE_COLUMNS), n, CASE_COLUMNS)


def column_report(df: DataFrame) -> DataFrame:
    """Names and types of a DataFrame's columns as a table."""
    schema = T.StructType(
        [
            T.StructField("ordinal", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema)]
    return df.sparkSession.createDataFrame(rows, schema)


# grouping_id() of each grouping set below: a bit is set for every key that
# the set does not group by (health_status, care_status, department, sex).
_TOTAL, _HEALTH, _CARE, _DEPARTMENT, _SEX = 0b1111, 0b0111, 0b1011, 0b1101, 0b1110


def _section(name: str, value, n, avg=None):
    return F.struct(
        F.lit(name).alias("section"),
        (value if value is not None else F.lit(None).cast("string")).alias("group_value"),
        n.cast("bigint").alias("n_cases"),
        (avg if avg is not None else F.lit(None).cast("double")).alias("avg_age"),
    )


def covid_overview(cases: DataFrame) -> DataFrame:
    """Every figure of the overview job as rows ``(section, group_value, n_cases, avg_age)``.

    Sections: 'total'; 'health_status', 'care_status' and 'department' (lines
    per value); 'sex' (lines and mean age per upper-cased sex); 'ethnic_total'
    (cohort size) and 'ethnic_department' (cohort lines per department).

    One scan and one shuffle: the five groupings are grouping sets of a single
    aggregate, and the cohort counts are conditional sums inside it.
    """
    prepared = cases.select(
        "health_status",
        "care_status",
        "department",
        upper_sex("sex").alias("sex"),
        age_years("age").alias("age_years"),
        F.col("ethnic_group").isNotNull().cast("int").alias("is_ethnic"),
        F.lit(1).alias("lines"),
    )
    # A row that counts as no line, so that an empty table has its totals as well.
    nothing = cases.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in prepared.schema[:-2]],
        F.lit(0).alias("is_ethnic"),
        F.lit(0).alias("lines"),
    )
    prepared = prepared.unionAll(nothing)
    keys = ["health_status", "care_status", "department", "sex"]
    sets = [[], ["health_status"], ["care_status"], ["department"], ["sex"]]
    grouped = prepared.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("gid"),
        F.sum("lines").alias("n"),
        F.sum("is_ethnic").alias("n_ethnic"),
        F.avg("age_years").alias("avg"),
    )
    grouped = grouped.where((F.col("n") > 0) | (F.col("gid") == _TOTAL))
    gid, n, n_ethnic = F.col("gid"), F.col("n"), F.col("n_ethnic")
    department_rows = F.when(
        n_ethnic > 0,
        F.array(
            _section("department", F.col("department"), n),
            _section("ethnic_department", F.col("department"), n_ethnic),
        ),
    ).otherwise(F.array(_section("department", F.col("department"), n)))
    rows = (
        F.when(
            gid == _TOTAL,
            F.array(_section("total", None, n), _section("ethnic_total", None, n_ethnic)),
        )
        .when(gid == _HEALTH, F.array(_section("health_status", F.col("health_status"), n)))
        .when(gid == _CARE, F.array(_section("care_status", F.col("care_status"), n)))
        .when(gid == _DEPARTMENT, department_rows)
        .when(gid == _SEX, F.array(_section("sex", F.col("sex"), n, F.col("avg"))))
    )
    return grouped.select(F.inline(rows))


def overview_outputs(
    cases: DataFrame, people: DataFrame, k: int = 20, n: int = 20
) -> dict[str, DataFrame]:
    """All results of the overview job, by name."""
    return {
        "overview": covid_overview(cases),
        "preview": case_preview(cases, n),
        "columns": column_report(cases),
        "gender_labels": gender_labels(people),
        "top_departments": top_departments(cases, k),
    }


# Expected-result queries (DuckDB SQL over the tables registered under their names).
TOTAL_CASES_SQL = "SELECT COUNT(*) AS n_cases FROM case_reports"
CASES_BY_HEALTH_STATUS_SQL = (
    "SELECT health_status, COUNT(*) AS n_cases FROM case_reports GROUP BY health_status"
)
CASES_BY_CARE_STATUS_SQL = (
    "SELECT care_status, COUNT(*) AS n_cases FROM case_reports GROUP BY care_status"
)
TOP_DEPARTMENTS_SQL = (
    "SELECT department, COUNT(*) AS n_cases FROM case_reports GROUP BY department "
    "ORDER BY n_cases DESC, department ASC NULLS LAST LIMIT 20"
)
AVG_AGE_BY_SEX_SQL = (
    f"SELECT upper(sex) AS sex, AVG({age_sql()}) AS avg_age FROM case_reports GROUP BY upper(sex)"
)
ETHNIC_CASES_SQL = "SELECT * FROM case_reports WHERE ethnic_group IS NOT NULL"
ETHNIC_CASE_COUNT_SQL = "SELECT COUNT(*) AS n_cases FROM case_reports WHERE ethnic_group IS NOT NULL"
ETHNIC_TOP_DEPARTMENTS_SQL = (
    "SELECT department, COUNT(*) AS n_cases FROM case_reports WHERE ethnic_group IS NOT NULL "
    "GROUP BY department ORDER BY n_cases DESC, department ASC NULLS LAST LIMIT 20"
)
ETHNIC_CASES_IN_DEPARTMENT_SQL = (
    "SELECT department, COUNT(*) AS n_cases FROM case_reports WHERE ethnic_group IS NOT NULL "
    "GROUP BY department HAVING department = 'Quindío'"
)
GENDER_LABELS_SQL = (
    "SELECT *, CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' "
    "ELSE 'Unknown' END AS new_gender FROM people"
)
CASE_PREVIEW_SQL = (
    "SELECT * FROM case_reports ORDER BY case_id, notified_at NULLS FIRST, city_code NULLS FIRST, "
    "city NULLS FIRST, department NULLS FIRST, care_status NULLS FIRST, age NULLS FIRST, "
    "sex NULLS FIRST, case_type NULLS FIRST, health_status NULLS FIRST, died_at NULLS FIRST, "
    "diagnosed_at NULLS FIRST, recovered_at NULLS FIRST, ethnic_group NULLS FIRST LIMIT 20"
)
COVID_OVERVIEW_SQL = f"""
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS group_value, COUNT(*) AS n_cases,
       CAST(NULL AS DOUBLE) AS avg_age FROM case_reports
UNION ALL
SELECT 'health_status', health_status, COUNT(*), NULL FROM case_reports GROUP BY health_status
UNION ALL
SELECT 'care_status', care_status, COUNT(*), NULL FROM case_reports GROUP BY care_status
UNION ALL
SELECT 'department', department, COUNT(*), NULL FROM case_reports GROUP BY department
UNION ALL
SELECT 'sex', upper(sex), COUNT(*), AVG({age_sql()}) FROM case_reports GROUP BY upper(sex)
UNION ALL
SELECT 'ethnic_total', NULL, COUNT(*), NULL FROM case_reports WHERE ethnic_group IS NOT NULL
UNION ALL
SELECT 'ethnic_department', department, COUNT(*), NULL FROM case_reports
WHERE ethnic_group IS NOT NULL GROUP BY department
"""
