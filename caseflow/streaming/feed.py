"""The status-change feed as a stream.

The feed may deliver a change twice, far apart; deduplication on
``update_id`` keeps every id seen in the query's state, so a repeated
delivery is dropped however late it comes.  For very large feeds, run the
session with the RocksDB state store so that state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_status_updates(changes: DataFrame) -> DataFrame:
    """Per case id, its latest change so far and its number of distinct changes.

    Latest: greatest ``published_at``, ties by greater ``update_id``.  A late
    change (published before changes already seen) wins only if it is the
    latest.  Use in update mode: each micro-batch emits the cases it touched.
    """
    unique = changes.dropDuplicates(["update_id"])
    latest = F.max(F.struct("published_at", "update_id", "care_status", "health_status"))
    per_case = unique.groupBy("case_id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("n_changes")
    )
    return per_case.select(
        "case_id",
        F.col("_latest.care_status").alias("care_status"),
        F.col("_latest.health_status").alias("health_status"),
        F.col("_latest.published_at").alias("published_at"),
        F.col("_latest.update_id").alias("update_id"),
        "n_changes",
    )


def status_change_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes per publication date (as written) and new care status."""
    unique = changes.dropDuplicates(["update_id"])
    return unique.groupBy(
        F.to_date("published_at").alias("published_date"), "care_status"
    ).agg(F.count(F.lit(1)).alias("n_changes"))


# Expected-result queries (DuckDB SQL): final results once the whole feed is read.
LATEST_STATUS_SQL = (
    "WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id "
    "ORDER BY published_at DESC, update_id DESC) AS rn FROM case_updates) WHERE rn = 1), "
    "n AS (SELECT case_id, COUNT(DISTINCT update_id) AS n_changes FROM case_updates GROUP BY case_id) "
    "SELECT u.case_id, u.care_status, u.health_status, u.published_at, u.update_id, n.n_changes "
    "FROM u JOIN n USING (case_id)"
)
STATUS_CHANGE_COUNTS_SQL = (
    "SELECT CAST(published_at AS DATE) AS published_date, care_status, "
    "COUNT(DISTINCT update_id) AS n_changes FROM case_updates GROUP BY ALL"
)
