"""Models over the line list: death risk per case and department profiles.

Both use Spark MLlib, so features are computed and models trained on the
cluster; only model coefficients and cluster centres live on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.parsing import age_years, milestone_date, upper_sex
from caseflow.operators.lines import last_line_per_case
from caseflow.schema import DECEASED, RECOVERED


_RISK_INPUTS = ["age_value", "age_squared", "sex_code", "department_text"]
# Weighted training rows per partition.
_ROWS_PER_TRAINING_PARTITION = 200_000


def _risk_features(df: DataFrame) -> DataFrame:
    age = age_years("age")
    return df.select(
        "*",
        age.cast("double").alias("age_value"),
        (age.cast("double") * age.cast("double") / F.lit(100.0)).alias("age_squared"),
        F.coalesce(upper_sex("sex"), F.lit("?")).alias("sex_code"),
        F.coalesce(F.col("department"), F.lit("?")).alias("department_text"),
    ).where(F.col("age_value").isNotNull())


def _weighted(cases: DataFrame) -> DataFrame:
    """Collapse cases with equal features, label and fold into one row weighted by their count.

    The likelihood of a weighted row equals that of its cases, so the fitted
    model is the same, but each training iteration reads a table bounded by
    the number of distinct (age, sex, department, label) combinations rather
    than the number of cases.
    """
    return cases.groupBy(*_RISK_INPUTS, "label", "held_out").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def _risk_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol="sex_code", outputCol="sex_index", handleInvalid="keep"),
        StringIndexer(
            inputCol="department_text",
            outputCol="department_index",
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
    ]
    encoder = OneHotEncoder(
        inputCols=["sex_index", "department_index"],
        outputCols=["sex_vector", "department_vector"],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["age_value", "age_squared", "sex_vector", "department_vector"], outputCol="features"
    )
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.0
    )
    return Pipeline(stages=[*indexers, encoder, assembler, classifier])


def _is_held_out(seed: int, folds: int) -> F.Column:
    """A fixed fifth (by default) of case ids, chosen by a seeded hash of the id."""
    return F.pmod(F.xxhash64(F.col("case_id"), F.lit(seed)), F.lit(folds)) == 0


@dataclass
class DeathRiskResult:
    """Scores per case, the hold-out evaluation and the fitted pipeline."""

    scores: DataFrame
    evaluation: DataFrame
    model: PipelineModel


def death_risk_model(
    cases: DataFrame, seed: int = 7, folds: int = 5, model_path: str | None = None
) -> DeathRiskResult:
    """Train a logistic model of death on closed cases and score every case.

    Closed cases have a line with care status exactly 'Recuperado' (label 0) or
    'Fallecido' (label 1); the last such line counts, so a case reported on many
    lines weighs no more than others.  Features: parsed age (and its square), upper-cased
    sex and department as written; lines with a null age are neither trained
    on nor scored.  One case id in ``folds`` is held out of training, chosen
    by a seeded hash so reruns pick the same ones; ``evaluation`` reports the
    area under the ROC curve and the mean predicted against the observed
    death share on the held-out cases.  Scores: one row per distinct case id
    whose last line has an age, scored from that line.  ``cases`` must carry
    ``_line_order``.  With ``model_path`` the fitted pipeline is saved there.

    Training and evaluation run on cases collapsed to weighted feature
    combinations (see ``_weighted``); only scoring touches every case.
    """
    status = F.col("care_status")
    closed_lines = cases.where(status.isin(RECOVERED, DECEASED))
    last_closed = last_line_per_case(closed_lines, ["age", "sex", "department", "care_status"])
    closed = _risk_features(last_closed).select(
        *_RISK_INPUTS,
        (status == DECEASED).cast("double").alias("label"),
        _is_held_out(seed, folds).alias("held_out"),
    )
    # One pass over the line list builds both the training and the hold-out rows;
    # every pipeline stage and every optimiser iteration then reads this small table.
    cached = _weighted(closed).persist()
    try:
        # Each optimiser iteration is a job over this table; size its partitions by
        # its measured row count instead of the shuffle default.
        # Sums of floating-point numbers depend on their order, so fix that as well.
        partitions = max(1, -(-cached.count() // _ROWS_PER_TRAINING_PARTITION))
        weighted = cached.repartition(partitions, *_RISK_INPUTS).sortWithinPartitions(*cached.columns)
        model = _risk_pipeline().fit(weighted.where(~F.col("held_out")))
        if model_path:
            model.write().save(model_path)
        probability = vector_to_array("probability")[1]
        tested = model.transform(weighted.where(F.col("held_out")))
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction",
            labelCol="label",
            weightCol="weight",
            metricName="areaUnderROC",
        ).evaluate(tested)
        weight = F.col("weight")
        summary = tested.agg(
            F.sum(weight).cast("bigint").alias("n_held_out"),
            (F.sum(probability * weight) / F.sum(weight)).alias("mean_death_probability"),
            (F.sum(F.col("label") * weight) / F.sum(weight)).alias("observed_death_share"),
        ).first()
    finally:
        cached.unpersist()
    spark = cases.sparkSession
    evaluation = spark.createDataFrame(
        [(summary.n_held_out, summary.mean_death_probability, summary.observed_death_share, auc)],
        "n_held_out bigint, mean_death_probability double, observed_death_share double, "
        "area_under_roc double",
    )

    return DeathRiskResult(scores=score_cases(cases, model), evaluation=evaluation, model=model)


def score_cases(cases: DataFrame, model: PipelineModel) -> DataFrame:
    """Death probability per distinct case id from its last line (with an age).

    ``cases`` must carry ``_line_order``.  Scoring is a per-row projection,
    so it runs wherever the cases are, with no shuffle beyond picking each
    case's last line.
    """
    last = last_line_per_case(cases, ["age", "sex", "department"])
    scored = model.transform(_risk_features(last))
    return scored.select("case_id", vector_to_array("probability")[1].alias("death_probability"))


def score_with_saved_model(cases: DataFrame, model_path: str) -> DataFrame:
    """Score cases with a model saved by ``death_risk_model(..., model_path=...)``."""
    return score_cases(cases, PipelineModel.load(model_path))


def department_profiles(cases: DataFrame) -> DataFrame:
    """Per department code: lines, age mix, fatality, recovery time and ethnic share.

    The code is the first two digits of the municipality code, so spellings of a
    department's name don't matter.  Recovery times leave out dates before the
    diagnosis; a department without any has a null mean.
    """
    age = age_years("age")
    days = F.when(
        F.col("care_status") == RECOVERED,
        F.datediff(milestone_date("recovered_at"), milestone_date("diagnosed_at")),
    )
    code = F.substring(F.col("city_code").cast("string"), 1, 2).cast("int")
    coded = cases.withColumn("department_code", code).where(F.col("department_code").isNotNull())
    return coded.groupBy("department_code").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.avg((age < 30).cast("double")).alias("share_under_30"),
        F.avg(((age >= 30) & (age < 60)).cast("double")).alias("share_30_to_59"),
        F.avg((age >= 60).cast("double")).alias("share_60_plus"),
        F.avg((F.col("care_status") == DECEASED).cast("double")).alias("fatality"),
        F.avg(F.when(days >= 0, days)).alias("mean_recovery_days"),
        F.avg(F.col("ethnic_group").isNotNull().cast("double")).alias("ethnic_share"),
    )


_PROFILE_FEATURES = [
    "share_under_30",
    "share_30_to_59",
    "share_60_plus",
    "fatality",
    "mean_recovery_days",
    "ethnic_share",
]


def department_outcome_clusters(cases: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster departments by their case profile (k-means on standardised features).

    Profiles are aggregated over all lines first, so k-means runs on one row
    per department, weighted by its lines.  Departments that lack a profile
    value (no parsed age, no recovery with dates) have a null cluster.  Output:
    the profile columns plus ``cluster``.
    """
    # One row per department: small, and read by every k-means pass, so keep it
    # while fitting.  The returned table recomputes it once when it is used.
    profiles = department_profiles(cases)
    complete = profiles.na.drop(subset=_PROFILE_FEATURES)
    cached = complete.withColumn("weight", F.col("n_cases").cast("double")).persist()
    try:
        assembler = VectorAssembler(inputCols=_PROFILE_FEATURES, outputCol="raw_features")
        scaler = StandardScaler(
            inputCol="raw_features", outputCol="features", withMean=True, withStd=True
        )
        kmeans = KMeans(featuresCol="features", predictionCol="cluster", weightCol="weight", k=k, seed=seed)
        model = Pipeline(stages=[assembler, scaler, kmeans]).fit(cached)
    finally:
        cached.unpersist()
    clusters = model.transform(complete.withColumn("weight", F.lit(1.0))).select(
        "department_code", F.col("cluster").cast("int")
    )
    return profiles.join(clusters, "department_code", "left").select(
        "department_code", "n_cases", *_PROFILE_FEATURES, "cluster"
    )
