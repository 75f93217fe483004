"""Tables of odd documents, made up for the tests."""

from __future__ import annotations

import os

import pytest

LONG = "long word salad\nof many lines " * 4_000


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, null and repeated ids, clashing columns."""
    rows = [
        (1, None, "en", "a", 0.5, 1),
        (2, "", "en", "a", 0.5, 1),
        (3, " \n\t ", "en", None, 0.5, 1),
        (4, LONG, None, "a", 0.5, 1),
        (5, "some words that come twice", "en", "b", 0.5, 1),
        (5, "some words that come twice", "en", "b", 0.5, 1),
        (5, "another text under a used id", "en", "b", 0.5, 1),
        (None, "a text without id 😀 ñandú <|endoftext|> end", "es", "b", None, None),
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, score double, length int"
    ).repartition(3)


def by_text(docs, result, column):
    """Values of a result column by document id, repeated ids as sorted lists."""
    found: dict = {}
    for row in result.collect():
        found.setdefault(row.doc_id, []).append(row[column])
    assert sum(map(len, found.values())) == docs.count()
    return {k: sorted(v, key=str) for k, v in found.items()}
