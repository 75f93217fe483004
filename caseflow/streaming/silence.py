"""Hospital cases that have had no news for some time, from the change feed as a stream.

Changes of a case no further apart than the time allowed belong together, as
one session of news.  So each session ends with a change that silence followed,
and the state holds one row per session.  A late change can join two sessions,
which takes back an alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.schema import HOSPITAL, INTENSIVE_CARE
from caseflow.storage import folders
from caseflow.streaming.runner import attempt_dir, newest_rows, run_complete

ALERT_COLUMNS = ["care_status", "last_news_at"]


def news_sessions(changes: DataFrame, days: int = 14) -> DataFrame:
    """Per case and session of news, its last change; repeated deliveries alter nothing."""
    session = F.session_window("published_at", f"{days} days 1 microsecond")
    last = F.max(F.struct("published_at", "update_id", "care_status"))
    return changes.groupBy("case_id", session).agg(last.alias("last")).select("case_id", "last.*")


def silent_cases(sessions: DataFrame, days: int = 14) -> DataFrame:
    """Per case, its first change to hospital or intensive care that silence followed.

    The time runs until the latest change of the whole feed.
    """
    latest = sessions.agg(F.max("published_at")).scalar()
    silent = F.col("published_at") < latest - F.make_dt_interval(days=F.lit(days))
    in_hospital = F.col("care_status").isin(HOSPITAL, INTENSIVE_CARE)
    first = F.min(F.struct(F.col("published_at").alias("last_news_at"), "care_status"))
    return (
        sessions.where(silent & in_hospital)
        .groupBy("case_id")
        .agg(first.alias("first"))
        .select("case_id", *[F.col(f"first.{c}").alias(c) for c in ALERT_COLUMNS])
    )


def report_silent_cases(changes: DataFrame, work_dir: str, days: int = 14) -> DataFrame:
    """Run the stream ``changes`` until drained; return the alerts that stand.

    After each micro-batch, new and withdrawn alerts are added to the table
    ``alerts`` in ``work_dir``.  Started again with the same folder, the stream
    goes on where it stopped and reports no case twice.
    """
    spark = changes.sparkSession
    log = os.path.join(work_dir, "alerts")
    schema = "case_id bigint, care_status string, last_news_at timestamp_ntz, withdrawn boolean"

    def reported(before: int | None = None) -> DataFrame:
        batches = [f for f in folders(spark, log) if before is None or int(f.rsplit("=", 1)[1]) < before]
        if not batches:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", log).parquet(*batches)
        return newest_rows(rows, ["case_id"]).where("NOT withdrawn")

    def report(sessions: DataFrame, batch_id: int) -> None:
        known = reported(before=batch_id).select("case_id", F.struct(*ALERT_COLUMNS).alias("known"))
        now = silent_cases(sessions, days).select("case_id", F.struct(*ALERT_COLUMNS).alias("now"))
        changed = known.join(now, "case_id", "full").where("NOT known <=> now")
        alerts = changed.select(
            "case_id", F.coalesce("now", "known").alias("alert"), F.col("now").isNull().alias("withdrawn")
        )
        alerts.select("case_id", "alert.*", "withdrawn").write.parquet(attempt_dir(log, batch_id))

    run_complete(
        news_sessions(changes, days),
        os.path.join(work_dir, "sessions"),
        os.path.join(work_dir, "checkpoint"),
        after=report,
    )
    return reported().select("case_id", *ALERT_COLUMNS)


# Expected-result query (DuckDB SQL): the alerts that stand once the whole feed is read.
SILENT_HOSPITAL_CASES_SQL = (
    "WITH u AS (SELECT DISTINCT case_id, update_id, published_at, care_status FROM case_updates), "
    "n AS (SELECT *, LEAD(published_at) OVER (PARTITION BY case_id ORDER BY published_at, update_id) AS next, "
    "MAX(published_at) OVER () AS latest FROM u) "
    "SELECT case_id, arg_min(care_status, (published_at, update_id)) AS care_status, "
    "MIN(published_at) AS last_news_at FROM n WHERE care_status IN ('Hospital', 'Hospital UCI') "
    "AND (next IS NULL OR next > published_at + INTERVAL 14 DAY) AND latest > published_at + INTERVAL 14 DAY "
    "GROUP BY case_id"
)
