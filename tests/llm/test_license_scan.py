"""Licence notices against searching every text word by word."""

from __future__ import annotations

import random
import re

import pytest

from caseflow.llm.license_scan import NOTICES, PHRASES, scan_licences


def base_places(text):
    """The words of a text and the (start, label) of every phrase."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), sorted(
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_in_random_texts(spark, odd_docs):
    draw = random.Random(4)
    vocabulary = "mit MIT apache License license, general public gnu the é ÀB x2 \n - version 2.0".split(" ")
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(30))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for table in (docs, odd_docs):
        expected, found = [], []
        for row in table.collect():
            n, places = base_places(row.text)
            starts = [i for i, _ in places] or [None]
            labels = ",".join(sorted({label for _, label in places}))
            expected.append((row.doc_id, n, len(places), starts[0], starts[-1], labels))
        for row in scan_licences(table).collect():
            found.append(tuple(row)[:6])
            assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
            assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
        assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("between", [" ", ",\n* "])
def test_notices(spark, between):
    own = "All rights to this text are with its author and any reader may use it for free in public"
    texts = [f"{own}. {notice.upper().replace(' ', between)}. {own}" for _, notice, _ in NOTICES]
    texts += [own, "license the source of a free public software version", " ".join(texts) * 20]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    found = {row.doc_id: row for row in scan_licences(docs).collect()}
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in found[i].labels.split(",") and found[i].score == 1, NOTICES[i]
    assert found[len(NOTICES)].labels == found[len(NOTICES) + 1].labels == ""
    assert set(found[len(NOTICES) + 2].labels.split(",")) == {label for label, _, _ in NOTICES}


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
