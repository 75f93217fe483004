"""Merging the status-change feed into the line list.

A change is one row of the feed.  The feed may deliver a change twice (same
``update_id``, identical row); taking a maximum is unaffected by copies, so
the latest change is found with a single map-side-combined aggregate and no
separate deduplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.lines import last_line_per_case

# Values a change sets on its case.
STATE_COLUMNS = ["care_status", "health_status", "recovered_at", "died_at"]


def latest_change(updates: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per case id, its latest change: greatest ``published_at``, ties by greater ``update_id``.

    Returns ``case_id``, the given columns of that change (state columns by
    default), ``update_id`` and ``published_at``.
    """
    columns = columns or STATE_COLUMNS
    rank = F.struct("published_at", "update_id")
    picked = updates.groupBy("case_id").agg(
        F.max_by(F.struct(*columns, "update_id", "published_at"), rank).alias("_latest")
    )
    return picked.select(
        "case_id",
        *[F.col(f"_latest.{c}").alias(c) for c in columns],
        F.col("_latest.update_id").alias("update_id"),
        F.col("_latest.published_at").alias("published_at"),
    )


def current_state(
    cases: DataFrame,
    updates: DataFrame,
    extra_line_columns: list[str] | None = None,
    as_of=None,
) -> DataFrame:
    """One row per distinct case id of the line list with its current state.

    With a change, the state columns are the latest change's values (nulls
    included) and ``update_id``/``updated_at`` identify it.  Without one, they
    come from the case's line that is last in table order, and
    ``update_id``/``updated_at`` are null.  Changes for unknown case ids are
    ignored.  ``cases`` must carry ``_line_order``.  ``extra_line_columns``
    are taken from that last line as well (for example ``city_code``).

    Both sides are aggregated by case id before the join, so the join is
    between two tables already partitioned on its key.
    """
    extra = extra_line_columns or []
    base = last_line_per_case(cases, STATE_COLUMNS + extra)
    if as_of is not None:
        updates = updates.where(F.col("published_at") < F.lit(as_of).cast("timestamp_ntz"))
    latest = latest_change(updates).select(
        "case_id",
        *[F.col(c).alias(f"_new_{c}") for c in STATE_COLUMNS],
        F.col("update_id"),
        F.col("published_at").alias("updated_at"),
    )
    merged = base.join(latest, "case_id", "left")
    changed = F.col("update_id").isNotNull()
    return merged.select(
        "case_id",
        *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS],
        "update_id",
        "updated_at",
        *extra,
    )


def orphan_changes(updates: DataFrame, cases: DataFrame) -> DataFrame:
    """Changes whose case id is absent from the line list, one row per ``update_id``."""
    known = cases.select("case_id").distinct()
    orphans = updates.join(known, "case_id", "left_anti")
    return orphans.dropDuplicates(["update_id"])
