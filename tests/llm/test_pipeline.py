"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_tokens import check_packing


def test_each_stage_keeps_the_columns(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = odd_docs.selectExpr("doc_id", "text", "lang", "source", "99L AS n_chars")
    docs = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert before / 2 < docs.count() <= before
        assert docs.where("n_chars != length(text)").count() == 0
    assert corpus_pipeline.packing(spark, docs, sf001).where("piece = 0").count() == docs.count()


def test_whole_run(spark, sf0001):
    check_packing(corpus_pipeline.run(spark, sf0001).collect(), 2048)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
