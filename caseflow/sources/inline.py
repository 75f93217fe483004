"""Tables made from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def inline_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType) -> DataFrame:
    """A small table from literal rows with a declared schema.

    The schema is stated rather than inferred so that, for example, a salary
    column stays int.  Meant for lookup tables and examples, not for data.
    """
    return spark.createDataFrame(list(rows), schema)
