"""The typed case table: the raw line list with ages and milestones parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import age_years, milestone_timestamp
from caseflow.schema import CASE_COLUMNS, MILESTONE_COLUMNS
from caseflow.storage import write_run

_PARSED = ["age", *MILESTONE_COLUMNS]


def _parse(name: str):
    if name == "age":
        return age_years(name)
    return milestone_timestamp(name)


def type_line_list(raw: DataFrame) -> DataFrame:
    """Parse ``age`` to int and the four milestones to local timestamps.

    Every line is kept, repeats included; other columns pass through untouched
    (no trimming, case change or Unicode normalisation).  Parse failures give
    null rather than an error.  Columns beyond the fourteen known ones are kept
    after them.
    """
    known = [_parse(c).alias(c) if c in _PARSED else F.col(c) for c in CASE_COLUMNS]
    extra = [F.col(c) for c in raw.columns if c not in CASE_COLUMNS]
    return raw.select(*known, *extra)


def parse_failure_counts(raw: DataFrame) -> DataFrame:
    """Per parsed column, how many non-null texts failed to parse.

    One pass over the table; the five counts are folded into rows
    ``(column_name, n_failed)``.
    """
    counts = raw.agg(
        *[
            F.count_if(F.col(c).isNotNull() & _parse(c).isNull()).alias(c)
            for c in _PARSED
        ]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in _PARSED)
    return counts.selectExpr(f"stack({len(_PARSED)}, {pairs}) AS (column_name, n_failed)")


def write_typed_cases(typed: DataFrame, table_dir: str) -> str:
    """Publish the typed case table as a new run of ``table_dir``; returns the run id.

    Readers of the newest run (``caseflow.storage.read_latest_run``) see the
    table replaced as a whole; earlier runs are left in place.
    """
    return write_run(typed, table_dir)


def _timestamp_sql(column: str) -> str:
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
    return f"(CASE WHEN regexp_matches({column}, '{pattern}') THEN TRY_CAST({column} AS TIMESTAMP) END)"


# Expected-result query (DuckDB SQL): the typed case table.
TYPED_LINE_LIST_SQL = (
    f"SELECT case_id, {_timestamp_sql('notified_at')} AS notified_at, city_code, city, department, "
    "care_status, TRY_CAST(trunc(TRY_CAST(trim(age) AS DOUBLE)) AS INTEGER) AS age, sex, case_type, "
    f"health_status, {_timestamp_sql('died_at')} AS died_at, {_timestamp_sql('diagnosed_at')} "
    f"AS diagnosed_at, {_timestamp_sql('recovered_at')} AS recovered_at, ethnic_group FROM case_reports"
)
