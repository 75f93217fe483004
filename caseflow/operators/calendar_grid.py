"""Counts on every day or week, those without cases included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def on_every_day(
    counts: DataFrame, places: DataFrame, key: str, columns: list[str], step_days: int = 1
) -> DataFrame:
    """Fill ``counts`` (key, ``day``, columns) with zeros for all of ``places`` and all days.

    The days run from the first to the last of any place, ``step_days`` apart,
    and ``places`` holds each key once.  ``counts`` may have several rows for a key
    and day, which are added up, but should be aggregated: a place's days are
    gathered in one row.  Without counts the result is empty.
    """
    zero = F.lit(0).cast("bigint")
    row = F.struct("day", *[F.col(c).cast("bigint").alias(c) for c in columns])
    known = counts.groupBy(key).agg(
        F.collect_list(row).alias("_rows"), F.min("day").alias("_first"), F.max("day").alias("_last")
    )
    all_places = Window.partitionBy()
    days = F.sequence(
        F.min("_first").over(all_places),
        F.max("_last").over(all_places),
        F.make_dt_interval(days=F.lit(step_days)),
    )
    zeros = F.transform("_days", lambda day: F.struct(day.alias("day"), *[zero.alias(c) for c in columns]))
    return (
        places.select(key)
        .join(known, key, "left")
        .select(key, "_rows", days.alias("_days"))
        .select(key, F.inline(F.concat(F.coalesce("_rows", F.filter(zeros, lambda _: F.lit(False))), zeros)))
        .groupBy(key, "day")
        .agg(*[F.sum(c).alias(c) for c in columns])
    )
