"""Counting, averaging and ranking.

Every aggregate here is a hash aggregate with a map-side partial phase, so a
hot group (one department holding a third of the lines) is reduced inside each
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def count_rows(df: DataFrame, name: str = "n_cases") -> DataFrame:
    """One row with the number of rows of ``df``; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: ColumnLike, name: str = "n_cases") -> DataFrame:
    """Rows per distinct key; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, key: ColumnLike, value: ColumnLike, name: str) -> DataFrame:
    """Unrounded mean of ``value`` per key, skipping nulls (null when a group has none)."""
    return df.groupBy(key).agg(F.avg(value).alias(name))


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "n_cases") -> DataFrame:
    """The ``k`` groups with the highest count.

    Ties are broken by the key, ascending in code-point order with null last,
    so the ranking is repeatable.  Spark plans this as a per-partition top-k
    and a merge of ``k`` rows per partition, with no full sort.
    """
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(k)


def preview(df: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given column order (all columns by default).

    Each order column is ascending with null first.  Ordering makes the
    preview repeatable, unlike a bare ``show``.
    """
    order = order or df.columns
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def filter_groups(counts: DataFrame, key: str, value) -> DataFrame:
    """Keep the group whose key equals ``value`` exactly (a HAVING clause).

    Catalyst moves the filter below the aggregate, so only matching rows are
    counted.  A value with no lines gives no row.
    """
    return counts.where(F.col(key) == F.lit(value))
