"""Parquet readers for the case tables.

Each reader declares the table's schema, so Parquet binds columns by name and
a file with extra or reordered columns reads the same.  Filters and column
selections made later reach the Parquet scan (pushdown and pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.schema import MUNICIPALITY_SCHEMA, PEOPLE_SCHEMA, RAW_CASE_SCHEMA, UPDATE_SCHEMA

# Name of the column that records where a line sits in its table.
LINE_ORDER = "_line_order"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_case_reports(spark: SparkSession, path: str, *, with_order: bool = False) -> DataFrame:
    """The raw line list: one row per exported line, every value as written.

    With ``with_order`` the lines carry ``_line_order``, their position in the
    table (file path, then row index within the file).  Jobs that
    must pick "the line that comes last in the table" compare this value; it
    is read from the files themselves, so it is the same on every run and
    every retry.
    """
    df = spark.read.schema(RAW_CASE_SCHEMA).parquet(path)
    return with_line_order(df) if with_order else df


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``_line_order``, which sorts lines as they sit in their Parquet files.

    The order is the struct (file path, row index within the file), which every
    scan knows, so it costs neither another pass nor a join.
    """
    return df.withColumn(
        LINE_ORDER,
        F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
        ),
    )


def read_case_updates(spark: SparkSession, path: str) -> DataFrame:
    """The status-change feed, one row per delivered change."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(path)


def read_municipalities(spark: SparkSession, path: str) -> DataFrame:
    """The fixed list of municipalities with their department and population."""
    return spark.read.schema(MUNICIPALITY_SCHEMA).parquet(path)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """The small people table used by the label-recoding job."""
    return spark.read.schema(PEOPLE_SCHEMA).parquet(path)
