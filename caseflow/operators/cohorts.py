"""Row filters that define the cohorts of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_status(df: DataFrame, status: str, column: str = "care_status") -> DataFrame:
    """Lines whose status equals ``status`` exactly: case, accents and spaces matter."""
    return df.where(F.col(column) == F.lit(status))


def with_ethnic_group(df: DataFrame) -> DataFrame:
    """Lines that name an ethnic group.  Only null leaves the cohort; ' ' stays."""
    return df.where(F.col("ethnic_group").isNotNull())


def drop_null_rows(df: DataFrame, columns: list[str], how: str = "all") -> DataFrame:
    """Drop rows whose listed columns are all null (``how='all'``) or any null."""
    return df.na.drop(how=how, subset=columns)


def with_outcome_text(df: DataFrame) -> DataFrame:
    """Lines with any text in the death or recovery column, placeholders included."""
    return df.where(F.col("died_at").isNotNull() | F.col("recovered_at").isNotNull())
