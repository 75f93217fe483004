"""Approximate summaries for very large line lists.

Distinct counts use Spark's built-in HyperLogLog sketches (the Apache
DataSketches implementation): a sketch keeps the exact set of hashed values
while it is small and switches to a fixed-size HLL array as it grows, so
small groups are counted exactly and large ones within a fraction of a
percent.  Quantiles use the Greenwald-Khanna summary.  Sketches are merged
across tasks, so memory per group stays bounded however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import milestone_date
from caseflow.operators.cohorts import with_status
from caseflow.schema import RECOVERED

# Sketch sizes (log2 of the number of buckets).  Relative standard errors are
# about 1.04 / sqrt(2**lg): 0.2% for case ids, 0.8% for large city sets, far
# inside allowed errors of 2% and 5%.
CASE_ID_SKETCH_LG = 18
CITY_SKETCH_LG = 14
# Rank accuracy of the quantile summary: ranks within 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def approx_distinct_case_ids(cases: DataFrame) -> DataFrame:
    """Exact line count and estimated distinct case ids (within 2%)."""
    return cases.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("case_id", CASE_ID_SKETCH_LG)).alias("n_case_ids"),
    )


def approx_distinct_cities_by_department(cases: DataFrame) -> DataFrame:
    """Estimated distinct typed city names per department value (within 5%)."""
    named = F.concat(F.lit("="), "city")  # sketches ignore empty texts
    return cases.groupBy("department").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(named, CITY_SKETCH_LG)), F.lit(0)
        ).alias("n_cities")
    )


def approx_recovery_days_quartiles(cases: DataFrame) -> DataFrame:
    """Exact number of recovered lines with a duration and approximate quartiles of it."""
    days = F.datediff(milestone_date("recovered_at"), milestone_date("diagnosed_at"))
    recovered = with_status(cases, RECOVERED).select(days.alias("days")).where(
        F.col("days").isNotNull()
    )
    summary = recovered.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.percentile_approx("days", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
    )
    return summary.select(
        "n_cases",
        F.col("q")[0].cast("int").alias("q25"),
        F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
    )
