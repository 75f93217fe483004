"""What the corpus queries return for a small data folder, against plain Python.

Every text, person and number below is made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from caseflow.llm import queries

TEXTS = {
    1: "write to a@b.example or 10.0.0.1, card 4111 1111 1111 1111, phone +1 555 010 1234",
    2: "call 555-010-1234 or +44 20 7946 0000; ñandú 😀 a@b.example",
    3: "",
    4: None,
    5: "one more text of words " * 500,
    6: "ein kurzer Text über das Wetter und die Katze",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(
        [(i, text, "de" if i == 6 else "en", "s") for i, text in TEXTS.items()],
        "doc_id long, text string, lang string, source string",
    )
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def rows_of(found):
    rows = {row.doc_id: row for row in found.collect()}
    assert rows.keys() == TEXTS.keys()
    return rows


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_personal_data(spark, data_dir):
    rows = rows_of(queries.personal_data(spark, data_dir))
    spans = "email:9:20,ip:24:32,card:39:58,phone:66:81"
    assert rows[1][1:] == (1, 1, 1, 1, sha256(spans.encode()), spans)
    base = "phone:21:37,email:47:58"
    assert rows[2][1:6] == (1, 0, 0, 1, sha256(base.encode()))
    assert rows[2].spans == "local_phone:5:17," + base
    assert rows[3][1:] == rows[4][1:] == (0, 0, 0, 0, sha256(b""), "")


def test_encoded_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, row in rows_of(queries.encoded_documents(spark, data_dir)).items():
        ids = tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected = (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(decoded.encode()))
        assert row[1:] == expected, i


def test_token_counts(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, row in rows_of(queries.token_counts(spark, data_dir)).items():
        n = len(tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((TEXTS[i] or "").encode()), n, n > 2048)


def test_held_out_folds(spark, data_dir):
    fold = lambda i, folds: zlib.crc32(str(i).encode()) % folds
    for i, row in rows_of(queries.toxicity_scores(spark, data_dir)).items():
        assert (row.held_out, row.predicted) == (fold(i, 5) == 0, int(row.score >= 0.5))
    for i, row in rows_of(queries.document_languages(spark, data_dir)).items():
        assert row.held_out == (fold(i, 4) == 2)
        assert (row.lang_pred == "und") == (i in (3, 4)) and 0 <= row.score <= 1


def test_verdicts_and_groups(spark, data_dir):
    quality = rows_of(queries.quality_verdicts(spark, data_dir))
    assert quality[5].n_words == 2_500 and quality[5].n_repeat_words == 2_500
    assert all(row.base_failed and not row.kept for row in quality.values())
    groups = rows_of(queries.near_duplicate_documents(spark, data_dir))
    assert [groups[i].n_shingles for i in (3, 4, 5, 6)] == [0, 0, 5, 6]
    assert all(row.component_id == i and row.kept for i, row in groups.items())
