"""SQL fragments that state the parsing rules in DuckDB, for the expected-result queries.

They mirror ``caseflow.functions.parsing``: an age is the trimmed text read as
a number and truncated toward zero; a milestone date is a valid yyyy-MM-dd at
the start of the text followed by nothing, 'T' or a space.
"""

from __future__ import annotations


def age_sql(column: str = "age") -> str:
    """Age in whole years, null for text that is not a number or is out of int range."""
    return f"TRY_CAST(trunc(TRY_CAST(trim({column}) AS DOUBLE)) AS INTEGER)"


def date_sql(column: str) -> str:
    """Milestone date from its text."""
    return (
        f"(CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)') "
        f"THEN TRY_CAST(substr({column}, 1, 10) AS DATE) END)"
    )


def leading_date_sql(column: str) -> str:
    """Date at the start of a text, whatever follows."""
    return (
        f"(CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(substr({column}, 1, 10) AS DATE) END)"
    )


def band_sql(expr: str, width: int) -> str:
    """Lower bound of the band of the given width, floor also for negatives."""
    return f"CAST(floor({expr} / {width}) * {width} AS INTEGER)"


CASE_COLUMN_LIST = (
    "case_id, notified_at, city_code, city, department, care_status, age, sex, case_type, "
    "health_status, died_at, diagnosed_at, recovered_at, ethnic_group"
)
