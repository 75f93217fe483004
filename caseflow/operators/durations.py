"""Days from diagnosis to an outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import milestone_date
from caseflow.operators.cohorts import with_status


def outcome_duration(
    cases: DataFrame, status: str, end_column: str, end_name: str, days_name: str
) -> DataFrame:
    """Per line with care status ``status``: diagnosis date, outcome date and days between.

    Dates are read from the start of the milestone texts, so times of day are
    dropped (23:50 to 00:10 is one day).  Days are null when either date is
    null; negative values are kept.  Output columns: city, care_status,
    diagnosis_date, ``end_name``, ``days_name``.
    """
    cohort = with_status(cases, status)
    dated = cohort.select(
        "city",
        "care_status",
        milestone_date("diagnosed_at").alias("diagnosis_date"),
        milestone_date(end_column).alias(end_name),
    )
    return dated.withColumn(days_name, F.datediff(F.col(end_name), F.col("diagnosis_date")))
