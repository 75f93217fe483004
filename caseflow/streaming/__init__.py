"""Structured Streaming jobs over the line list and the change feed.

Sources are Parquet folders read as streams; state lives in the query's
checkpoint, so a stopped query restarts where it left off without counting
anything twice.
"""

from caseflow.streaming.feed import latest_status_updates, status_change_counts

__all__ = [
    "latest_status_updates",
    "status_change_counts",
]
