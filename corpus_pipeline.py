"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage's documents are written to the
shared folder and read back, so a stage starts from files and a lost executor
costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.language_codes import keep_clear_languages, train_languages
from caseflow.llm.line_quality import clean_documents
from caseflow.llm.personal_data import redact_documents
from caseflow.llm.queries import pack_documents
from caseflow.llm.shingle_dedup import drop_near_duplicates
from caseflow.llm.tables import read_table, written


def _sized(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` brought up to date after a change of text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return _sized(clean_documents(docs))


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are clearly in one language."""
    return keep_clear_languages(docs, train_languages(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data in their texts replaced by its kind."""
    return _sized(redact_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
