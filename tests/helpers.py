"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["case_reports", "case_updates", "municipalities", "people"]
_DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables of ``data_dir`` as views, plus the line list with row numbers."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(
        "CREATE VIEW case_reports_ordered AS SELECT * FROM "
        f"read_parquet('{data_dir}/case_reports.parquet', file_row_number = true)"
    )
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def mismatches(df, sql: str, con, ordered: bool = False) -> list[str]:
    """Differences between a DataFrame and a DuckDB query: names, types and rows."""
    problems = []
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    rel = con.sql(sql)
    duck_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if list(df.columns) != list(rel.columns):
        problems.append(f"columns {df.columns} != {rel.columns}")
    spark_types = [f.dataType.simpleString() for f in df.schema]
    duck_types = [_DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    if spark_types != duck_types:
        problems.append(f"types {spark_types} != {duck_types}")
    if not ordered:
        spark_rows.sort(key=_key)
        duck_rows.sort(key=_key)
    if len(spark_rows) != len(duck_rows):
        problems.append(f"rows {len(spark_rows)} != {len(duck_rows)}")
    diffs = [(a, b) for a, b in zip(spark_rows, duck_rows) if a != b]
    if diffs:
        problems.append(f"{len(diffs)} differing rows, first: {diffs[0][0]} vs {diffs[0][1]}")
    return problems
