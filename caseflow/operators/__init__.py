"""Reusable DataFrame shapes shared by the reports."""

from caseflow.operators.aggregates import count_by, count_rows, filter_groups, mean_by, preview, top_k
from caseflow.operators.cohorts import drop_null_rows, with_ethnic_group, with_outcome_text, with_status
from caseflow.operators.durations import outcome_duration
from caseflow.operators.feed import current_state, latest_change, orphan_changes
from caseflow.operators.lines import (
    conflicting_case_ids,
    deal_by_case,
    distinct_lines,
    duplicate_groups,
    last_line_per_case,
    line_copies,
)
from caseflow.operators.prefix import exclusive_prefix_max

__all__ = [
    "conflicting_case_ids",
    "count_by",
    "count_rows",
    "current_state",
    "deal_by_case",
    "distinct_lines",
    "drop_null_rows",
    "duplicate_groups",
    "exclusive_prefix_max",
    "filter_groups",
    "last_line_per_case",
    "latest_change",
    "line_copies",
    "mean_by",
    "orphan_changes",
    "outcome_duration",
    "preview",
    "top_k",
    "with_ethnic_group",
    "with_outcome_text",
    "with_status",
]
