"""Reading corpus tables and writing tables between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources.tables import table_path
from caseflow.storage import fresh_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Later steps read the files, so they neither repeat the work nor depend on
    executors that hold parts of it.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
