"""Running maximum over a key order, computed without a single-partition window.

A window ``max(v) OVER (ORDER BY key)`` with no partitioning moves the whole
table into one task.  Here the key's bits are split into fixed-width digits
and the running maximum is assembled from one partitioned window per digit
level: within a level every window partition holds at most ``2**bits`` rows,
whatever the table size or the spread of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY_BITS = 64


def exclusive_prefix_max(df: DataFrame, key: str, value: str, bits: int = 16) -> DataFrame:
    """For each distinct ``key``, the greatest ``value`` among rows with a smaller key.

    ``df`` may hold several rows per key; they are first reduced to one row
    per key (map-side combined).  Nulls in ``value`` are ignored; the result
    ``prior_max`` is null when no smaller key has a value.  Works for any long
    key, including negative ones.

    Level ``j`` groups keys by ``key >> (bits*j)``.  For a key, the smaller
    keys split into: same level-1 group (window at level 0), same level-2
    group but smaller level-1 group (window at level 1), and so on; the top
    level has at most ``2**bits`` rows and is ranked in one window.
    """
    levels = -(-_KEY_BITS // bits)
    per_key = df.groupBy(F.col(key).alias("_k0")).agg(F.max(value).alias("_v"))
    current = per_key.select(F.col("_k0").alias("_k"), "_v")
    prefixes = []
    for level in range(levels):
        top = level == levels - 1
        window = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
        if not top:
            window = Window.partitionBy(F.shiftright("_k", bits)).orderBy("_k").rowsBetween(
                Window.unboundedPreceding, -1
            )
        prefixes.append(
            current.select(
                F.col("_k").alias(f"_k{level}"), F.max("_v").over(window).alias(f"_p{level}")
            )
        )
        if not top:
            current = current.groupBy(F.shiftright("_k", bits).alias("_k")).agg(
                F.max("_v").alias("_v")
            )
    # From the top down, each level takes over what the coarser ones know.  The table of all
    # keys is joined last and once, where at most ``2**bits`` of them share a value.
    known = prefixes[-1]
    for level in reversed(range(levels - 1)):
        coarser, own, above = f"_k{level + 1}", f"_p{level}", f"_p{level + 1}"
        known = (
            prefixes[level]
            .withColumn(coarser, F.shiftright(f"_k{level}", bits))
            .join(known, coarser, "left")
            .select(f"_k{level}", F.greatest(own, above).alias(own))
        )
    return known.select(F.col("_k0").alias(key), F.col("_p0").alias("prior_max"))
