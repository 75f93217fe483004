"""The corpus operators applied to the tables of a data folder, one function per question.

Each takes ``(spark, data_dir)`` and covers all rows and whole texts.  Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names, which must exist
on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.chunk_reuse import encode_corpus
from caseflow.llm.language_codes import identify_languages, train_languages
from caseflow.llm.license_scan import scan_licences
from caseflow.llm.line_quality import MEASURES, judge_quality
from caseflow.llm.packing import pack, token_pieces
from caseflow.llm.personal_data import BASE_KINDS
from caseflow.llm.personal_data import personal_data as find_in_documents
from caseflow.llm.shingle_dedup import link_near_duplicates
from caseflow.llm.tables import read_table, written
from caseflow.llm.token_counts import count_tokens
from caseflow.llm.toxicity import score_toxicity, train_toxicity
from caseflow.llm.url_filter import SiteRule, judge_urls
from caseflow.llm.vector_dedup import link_vectors

SEQUENCE_TOKENS = 2048
SITE_RULES = [
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, id_column: str = "doc_id") -> Column:
    """Which of some equal folds a document belongs to, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of each kind, and digests of the basic and of all spans."""
    found = find_in_documents(read_table(spark, data_dir, "documents"))
    is_base = lambda span: span["kind"].isin(*BASE_KINDS)
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(listed(F.filter("spans", is_base)).cast("binary"), 256)
    spans = listed(F.col("spans")).alias("spans")
    return found.select("doc_id", *counts, digest.alias("base_sha256"), spans)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens, and digests of its token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return encode_corpus(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its links to others of the same label, its group, and whether it is kept."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity, learnt from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(_fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality measures, whether they fail it, and whether it is kept."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds a training sequence."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json")).withColumn(
        "over_limit", F.col("n_tokens") > SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: host, path, the site rule that fits, and whether the page is allowed."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language, learnt from documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(_fold(4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Per piece of a document: its tokens' checksum, and its sequence and place there."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).select(columns)
    return pack(written(narrow, "token-pieces"), columns, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its distinct four-word shingles, its group, and whether it is kept."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the places of licence names, the licences found, and how sure they are."""
    return scan_licences(read_table(spark, data_dir, "documents"))
