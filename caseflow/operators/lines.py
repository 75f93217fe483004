"""Repeated lines, corrections and the last line of each case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.sources.tables import LINE_ORDER

# About 300 MB of memory in the task that counts them.
_LINES_PER_TASK = 250_000
# Lines and changes that meet by case are narrower: about 150 MB of memory.
_DEALT_PER_TASK = 500_000
# Cases with more than a hundredth of all lines, or more than a task should hold, are very
# frequent.  So many of them are looked for at most.
_MOST_FREQUENT = 100


def _line_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != LINE_ORDER]


def _frequent_cases(df: DataFrame) -> tuple[int, list[int]]:
    """The number of rows, and the ids of very frequent cases."""
    found = df.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(case_id, {_MOST_FREQUENT}, 10000)").alias("top")
    ).first()
    most = min(found["n"] / _MOST_FREQUENT, _LINES_PER_TASK)
    return found["n"], [t["item"] for t in found["top"] or [] if t["count"] > most]


def _reduce_frequent(rows: DataFrame, order: Column, *within: Column) -> tuple[int, DataFrame]:
    """The number of rows, and the rows, of very frequent cases only the last per ``within``."""
    n_rows, frequent = _frequent_cases(rows)
    if not frequent:
        return n_rows, rows
    is_frequent = F.coalesce(F.col("case_id").isin(frequent), F.lit(False))
    last = F.max_by(F.struct(*rows.columns), order).alias("_last")
    reduced = rows.where(is_frequent).groupBy("case_id", *within).agg(last).select("_last.*")
    return n_rows, rows.where(~is_frequent).unionByName(reduced)


def deal_by_case(lines: DataFrame, changes: DataFrame, *within: Column) -> tuple[DataFrame, DataFrame]:
    """Lines and changes with those of each case in one task, ready to be grouped and joined by ``case_id``.

    Few rows share a case, so combining them where they are read would sort nearly all
    of them there and save little.  They are sent as they are instead, to as many tasks
    as their number asks for.  Only very frequent cases are reduced first, to their last
    line and their last change per ``within``; a pass over the case ids of either table,
    made when this is called, finds those.  ``lines`` must carry ``_line_order``.
    """
    n_lines, lines = _reduce_frequent(lines, F.col(LINE_ORDER))
    n_changes, changes = _reduce_frequent(changes, F.struct("published_at", "update_id"), *within)
    n_tasks = (n_lines + n_changes) // _DEALT_PER_TASK + 1
    return lines.repartition(n_tasks, "case_id"), changes.repartition(n_tasks, "case_id")


def line_copies(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Each distinct line (all columns equal, null matching null) with its number of copies.

    Few lines repeat, so a task that combined its lines before sending them would
    hold nearly all of them in memory.  Lines are therefore dealt by their content
    first, to as many tasks as their number asks for, and counted there.  Only
    the lines of very frequent cases are combined before they are sent; a pass over
    the case ids, made when this is called, finds those and the number of lines.
    """
    columns = _line_columns(df)
    count = F.count(F.lit(1)).alias(name)
    n_lines, frequent = _frequent_cases(df)
    is_frequent = F.coalesce(F.col("case_id").isin(frequent), F.lit(False))
    others = df.where(~is_frequent) if frequent else df
    n_tasks = n_lines // _LINES_PER_TASK + 1
    copies = others.repartition(n_tasks, *columns).groupBy(*columns).agg(count)
    return copies.unionAll(df.where(is_frequent).groupBy(*columns).agg(count)) if frequent else copies


def distinct_lines(df: DataFrame) -> DataFrame:
    """The table with exact repeated lines collapsed; lines that differ anywhere all stay."""
    return line_copies(df).select(*_line_columns(df))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Groups of identical lines with at least two members: ``(case_id, n_copies)``."""
    return line_copies(df).where(F.col("n_copies") >= 2).select("case_id", "n_copies")


def conflicting_case_ids(df: DataFrame) -> DataFrame:
    """Case ids reported with at least two different lines.

    Per case id: ``n_lines`` lines, ``n_versions`` distinct lines and
    ``n_care_statuses`` distinct care statuses, null counted as a value.
    Lines are first collapsed to distinct versions (map-side combined), so a
    case id repeated millions of times costs one row per version.
    """
    versions = line_copies(df, "n_copies")
    per_status = versions.groupBy("case_id", "care_status").agg(
        F.sum("n_copies").alias("n_lines"), F.count(F.lit(1)).alias("n_versions")
    )
    # One row per (case id, care status) group, null included, so counting rows
    # counts distinct statuses with null as a value of its own.
    per_case = per_status.groupBy("case_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_versions").alias("n_versions"),
        F.count(F.lit(1)).alias("n_care_statuses"),
    )
    return per_case.where(F.col("n_versions") >= 2).select(
        "case_id",
        F.col("n_lines").cast("bigint"),
        F.col("n_versions").cast("bigint"),
        "n_care_statuses",
    )


def last_line_per_case(cases: DataFrame, columns: list[str]) -> DataFrame:
    """Per case id, the given columns of its line that comes last in the table.

    ``cases`` must carry ``_line_order`` (see ``read_case_reports``).  The
    choice is a ``max_by`` aggregate, combined map-side, so a case id with many
    lines never gathers them in one place.
    """
    picked = cases.groupBy("case_id").agg(
        F.max_by(F.struct(*columns), F.col(LINE_ORDER)).alias("_last")
    )
    return picked.select("case_id", *[F.col(f"_last.{c}").alias(c) for c in columns])
