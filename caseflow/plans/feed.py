"""The status-change feed applied to the line list.

A case's current state is its latest change (greatest ``published_at``,
ties by greater ``update_id``; repeated deliveries count once), or, without
a change, its line that comes last in the table.  Changes for case ids not
in the line list are quarantined, never applied.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import leading_date
from caseflow.operators.aggregates import count_by
from caseflow.operators.feed import current_state, latest_change, orphan_changes
from caseflow.operators.lines import last_line_per_case
from caseflow.plans.sql_text import leading_date_sql
from caseflow.schema import HOSPITAL, INTENSIVE_CARE
from caseflow.storage import new_run_id, write_run


def apply_case_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Current state per distinct case id of the line list.

    ``cases`` must carry ``_line_order`` (``read_case_reports(..., with_order=True)``).
    The result is a pure function of the two inputs, so rerunning it gives
    the same table.
    """
    return current_state(cases, updates)


def publish_current_state(cases: DataFrame, updates: DataFrame, out_dir: str) -> dict[str, str]:
    """Publish the current-state table and the quarantined changes under ``out_dir``.

    Each is written as a new run of its table (``current_state``,
    ``quarantine``), so readers of the newest run see both replaced as a
    whole.  The state is recomputed from the full feed on every run and
    taking the latest change is idempotent, so a run that stops half-way is
    repaired by running again: no change is lost or applied twice.  Returns
    the two table folders.
    """
    paths = {
        "current_state": os.path.join(out_dir, "current_state"),
        "quarantine": os.path.join(out_dir, "quarantine"),
    }
    run_id = new_run_id()
    write_run(apply_case_updates(cases, updates), paths["current_state"], run_id)
    write_run(orphan_changes(updates, cases), paths["quarantine"], run_id)
    return paths


def care_status_as_of(cases: DataFrame, updates: DataFrame, as_of: dt.date = dt.date(2020, 8, 7)) -> DataFrame:
    """Cases per care status as they stood when the day ``as_of`` began.

    Only cases notified on an earlier date count, with the latest change
    published before that moment, or else with the status of their line.  Cases
    without a readable notification date are left out.
    """
    state = current_state(cases, updates, extra_line_columns=["notified_at"], as_of=as_of)
    return count_by(state.where(leading_date("notified_at") < F.lit(as_of)), "care_status")


def care_status_at_cutoff(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Cases per care status at the line list's cut-off.

    The cut-off is the start of the day after the latest notification date in
    the line list: the moment the snapshot was taken.  Changes published later
    are left out, so the counts describe the snapshot, not today.  The cut-off
    is a scalar subquery evaluated inside the plan.
    """
    last_day = cases.agg(F.max(leading_date("notified_at")))
    cutoff = F.date_add(last_day.scalar(), 1).cast("timestamp_ntz")
    return count_by(current_state(cases, updates, as_of=cutoff), "care_status")


def current_care_status_counts(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Cases per current care status."""
    return count_by(current_state(cases, updates), "care_status")


def status_transitions(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Cases per (reported care status, current care status) pair."""
    reported = last_line_per_case(cases, ["care_status"])
    latest = latest_change(updates, ["care_status"]).select(
        "case_id", F.col("care_status").alias("_new"), "update_id"
    )
    joined = reported.join(latest, "case_id", "left")
    to_status = F.when(F.col("update_id").isNotNull(), F.col("_new")).otherwise(F.col("care_status"))
    return count_by(
        joined.select(F.col("care_status").alias("from_status"), to_status.alias("to_status")),
        "from_status",
        "to_status",
    )


def hospitalised_by_department(
    cases: DataFrame, updates: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Cases currently in hospital or intensive care per department.

    A case's department comes from the municipality code of its last line.
    Cases are counted per code before the municipality list is joined.
    """
    state = current_state(cases, updates, extra_line_columns=["city_code"])
    status = F.col("care_status")
    per_code = (
        state.where(status.isin(HOSPITAL, INTENSIVE_CARE))
        .groupBy("city_code")
        .agg(
            F.count_if(status == HOSPITAL).alias("n_hospital"),
            F.count_if(status == INTENSIVE_CARE).alias("n_icu"),
        )
    )
    located = per_code.join(municipalities.select("city_code", "department_name"), "city_code")
    return located.groupBy("department_name").agg(
        F.sum("n_hospital").cast("bigint").alias("n_hospital"),
        F.sum("n_icu").cast("bigint").alias("n_icu"),
    )


def latest_status(updates: DataFrame) -> DataFrame:
    """Per case id of the feed: its latest change and its number of distinct changes."""
    latest = latest_change(updates, ["care_status", "health_status"])
    n_changes = updates.groupBy("case_id").agg(F.count_distinct("update_id").alias("n_changes"))
    return latest.join(n_changes, "case_id").select(
        "case_id", "care_status", "health_status", "published_at", "update_id", "n_changes"
    )


_LAST_LINE = (
    "l AS (SELECT case_id, care_status, health_status, recovered_at, died_at, city_code FROM "
    "(SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY file_row_number DESC) AS rn "
    "FROM case_reports_ordered) WHERE rn = 1)"
)
_LATEST = (
    "u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id "
    "ORDER BY published_at DESC, update_id DESC) AS rn FROM case_updates) WHERE rn = 1)"
)
STATE_SQL = (
    f"WITH {_LAST_LINE}, {_LATEST}, s AS (SELECT l.case_id, "
    "CASE WHEN u.update_id IS NOT NULL THEN u.care_status ELSE l.care_status END AS care_status, "
    "CASE WHEN u.update_id IS NOT NULL THEN u.health_status ELSE l.health_status END AS health_status, "
    "CASE WHEN u.update_id IS NOT NULL THEN u.recovered_at ELSE l.recovered_at END AS recovered_at, "
    "CASE WHEN u.update_id IS NOT NULL THEN u.died_at ELSE l.died_at END AS died_at, "
    "u.update_id, u.published_at AS updated_at, l.city_code, l.care_status AS from_status "
    "FROM l LEFT JOIN u USING (case_id)) "
)

# Expected-result queries (DuckDB SQL).  They need the line list's row order, so
# they read ``case_reports_ordered``: the line list read with DuckDB's
# ``file_row_number = true``, which adds each line's position in its file.
APPLY_CASE_UPDATES_SQL = (
    STATE_SQL + "SELECT case_id, care_status, health_status, recovered_at, died_at, update_id, "
    "updated_at FROM s"
)
CARE_STATUS_AS_OF_SQL = (
    f"WITH l AS (SELECT case_id, care_status, {leading_date_sql('notified_at')} AS day FROM case_reports_ordered "
    "QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY file_row_number DESC) = 1), "
    "u AS (SELECT case_id, arg_max((care_status, 1), (published_at, update_id)) AS c FROM case_updates "
    "WHERE published_at < TIMESTAMP '2020-08-07' GROUP BY case_id) "
    "SELECT CASE WHEN u.c IS NULL THEN l.care_status ELSE u.c[1] END AS care_status, COUNT(*) AS n_cases "
    "FROM l LEFT JOIN u USING (case_id) WHERE l.day < DATE '2020-08-07' GROUP BY ALL"
)
CARE_STATUS_AT_CUTOFF_SQL = (
    f"WITH {_LAST_LINE}, "
    "cut AS (SELECT CAST(MAX(CASE WHEN regexp_matches(notified_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(substr(notified_at, 1, 10) AS DATE) END) + 1 AS TIMESTAMP) AS t FROM case_reports), "
    "u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id "
    "ORDER BY published_at DESC, update_id DESC) AS rn FROM case_updates, cut "
    "WHERE published_at < cut.t) WHERE rn = 1) "
    "SELECT CASE WHEN u.update_id IS NOT NULL THEN u.care_status ELSE l.care_status END AS care_status, "
    "COUNT(*) AS n_cases FROM l LEFT JOIN u USING (case_id) GROUP BY 1"
)
CURRENT_CARE_STATUS_COUNTS_SQL = (
    STATE_SQL + "SELECT care_status, COUNT(*) AS n_cases FROM s GROUP BY care_status"
)
STATUS_TRANSITIONS_SQL = (
    STATE_SQL + "SELECT from_status, care_status AS to_status, COUNT(*) AS n_cases FROM s GROUP BY ALL"
)
HOSPITALISED_BY_DEPARTMENT_SQL = (
    STATE_SQL + "SELECT m.department_name, COUNT(*) FILTER (WHERE s.care_status = 'Hospital') "
    "AS n_hospital, COUNT(*) FILTER (WHERE s.care_status = 'Hospital UCI') AS n_icu "
    "FROM s JOIN municipalities m USING (city_code) "
    "WHERE s.care_status IN ('Hospital', 'Hospital UCI') GROUP BY m.department_name"
)
