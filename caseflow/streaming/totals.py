"""Department totals kept up to date from new line-list files alone.

What is stored per department is small and can be merged: exact counts, a
sketch of the distinct case ids and a sketch of the ages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import age_years
from caseflow.schema import DECEASED
from caseflow.streaming.runner import read_complete_result, run_merged

# 2**14 buckets: distinct ids within about 1%, well inside an error of 5%.
_ID_SKETCH_LG = 14
# Ranks within about half a percent.
_AGE_SKETCH_K = 800


def summarise_departments(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One summary per department of the municipality list that has lines."""
    places = municipalities.select("city_code", "department_name")
    return (
        lines.select("case_id", "care_status", "city_code", age_years("age").cast("bigint").alias("age"))
        .join(places, "city_code")
        .groupBy("department_name")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            F.count_if(F.col("care_status") == DECEASED).alias("n_deceased"),
            F.hll_sketch_agg("case_id", _ID_SKETCH_LG).alias("case_ids"),
            F.kll_sketch_agg_bigint("age", _AGE_SKETCH_K).alias("ages"),
        )
    )


def merge_departments(summaries: DataFrame) -> DataFrame:
    """One summary per department from several."""
    return summaries.groupBy("department_name").agg(
        F.sum("n_cases").alias("n_cases"),
        F.sum("n_deceased").alias("n_deceased"),
        F.hll_union_agg("case_ids").alias("case_ids"),
        F.kll_merge_agg_bigint("ages", _AGE_SKETCH_K).alias("ages"),
    )


def department_totals(summaries: DataFrame) -> DataFrame:
    """The totals that a table of summaries stands for.

    ``n_cases`` and ``n_deceased`` are exact, ``n_case_ids`` is within 5% and
    ``median_age`` within 1% of the ranks, null if no age is known.
    """
    has_ages = F.kll_sketch_get_n_bigint("ages") > 0
    return summaries.select(
        "department_name",
        "n_cases",
        "n_deceased",
        F.hll_sketch_estimate("case_ids").alias("n_case_ids"),
        F.when(has_ages, F.kll_sketch_get_quantile_bigint("ages", F.lit(0.5))).cast("int").alias("median_age"),
    )


def update_department_totals(lines: DataFrame, municipalities: DataFrame, work_dir: str) -> DataFrame:
    """Add the new files of the stream ``lines`` to the stored summaries; return all totals.

    Run it again with the same ``work_dir`` when more files have arrived: only
    those are read, and a file delivered again under its path is ignored.
    """
    output = run_merged(
        lines,
        lambda batch: summarise_departments(batch, municipalities),
        merge_departments,
        os.path.join(work_dir, "summaries"),
        os.path.join(work_dir, "checkpoint"),
    )
    spark = lines.sparkSession
    stored = read_complete_result(spark, output)
    if stored is None:
        nothing = spark.createDataFrame([], lines.schema)
        stored = summarise_departments(nothing, municipalities)
    return department_totals(stored)
