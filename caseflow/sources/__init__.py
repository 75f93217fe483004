"""Readers and writers of the case tables."""

from caseflow.sources.csv import (
    inferred_schema,
    load_line_list_csv,
    read_csv_header,
    read_line_list_csv,
    write_line_list_csv,
)
from caseflow.sources.inline import inline_table
from caseflow.sources.tables import (
    LINE_ORDER,
    read_case_reports,
    read_case_updates,
    read_municipalities,
    read_people,
    table_path,
    with_line_order,
)
from caseflow.sources.typed import parse_failure_counts, type_line_list, write_typed_cases

__all__ = [
    "LINE_ORDER",
    "inferred_schema",
    "inline_table",
    "load_line_list_csv",
    "parse_failure_counts",
    "read_case_reports",
    "read_case_updates",
    "read_csv_header",
    "read_line_list_csv",
    "read_municipalities",
    "read_people",
    "table_path",
    "type_line_list",
    "with_line_order",
    "write_line_list_csv",
    "write_typed_cases",
]
