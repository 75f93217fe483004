"""Near-duplicate links against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from caseflow.llm import components, shingle_dedup, vector_dedup
from caseflow.llm.shingle_dedup import drop_near_duplicates, link_near_duplicates
from caseflow.llm.vector_dedup import link_vectors


def smallest_reachable(ids, linked):
    """Per item the smallest id that it reaches by links."""
    found = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(found[i], found[j])
            changed |= found[i] != found[j]
            found[i] = found[j] = low
    return found


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 140)] + [(7_000, 139), (-5, 7_000)]
    links = spark.createDataFrame([*chain, *star, (200, 200), (1, 0)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {i: -5 for i in [*range(100, 140), 7_000, -5]}
    assert components.connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("small_blocks", [False, True])
def test_texts(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(shingle_dedup, "_BLOCK_TEXTS", 15)
        monkeypatch.setattr(shingle_dedup, "_LONG_LIST", 10)
        monkeypatch.setattr(shingle_dedup, "_BLOCK_SKETCHES", 12)
    draw = random.Random(8)
    own = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    base, passage = own(120), own(60)
    texts = ["", None, " \n ", "One", "one", "one two", "One  two\n", "one two three four five"]
    for _ in range(80):  # edited copies, some linked through others only
        words = list(base)
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = own(1)[0]
        texts.append(" ".join(words))
    texts += [" ".join(own(60) + passage + own(60)) for _ in range(40)]
    texts += [texts[20]] * 30 + [texts[20].upper()]
    ids = draw.sample(range(1000), len(texts))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    linked = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    expected = smallest_reachable(ids, linked)
    docs = spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string").selectExpr("*", "1 AS node")
    rows = {r.doc_id: r for r in link_near_duplicates(docs, words=4).collect()}
    assert [rows[i].component_id for i in ids] == expected
    assert [rows[i].n_shingles for i in ids] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_copies_of_a_large_group_grow_with_its_size(spark):
    def copies(size):
        members = spark.range(size).selectExpr("1L AS group", "id AS node", "IF(id < 20, id, -1L) AS part")
        return shingle_dedup._between_parts(members, 100).count() / size

    # Most members hang together, and only the few others meet them.
    assert copies(8_000) < 1.5 * copies(1_000) < 6


def test_odd_texts(odd_docs):
    rows = link_near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.component_id == r.doc_id and r.kept for r in rows)
    assert link_near_duplicates(odd_docs.limit(0)).count() == 0


def test_near_copies_go_where_ids_repeat_or_are_missing(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(1, text("a")), (5, text("a") + " end"), (5, text("b")), (5, text("b") + " end")]
    rows += [(None, text("c")), (None, text("c") + " end"), (None, text("d")), (None, ""), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((str(r.doc_id), (r.text or "")[:2]) for r in kept)
    assert found == [("1", "a0"), ("5", "b0"), *[("None", x) for x in ("", "", "c0", "d0")]]


@pytest.mark.parametrize("small_cells", [False, True])
def test_vectors(spark, monkeypatch, small_cells):
    if small_cells:
        monkeypatch.setattr(vector_dedup, "_CELL_VECTORS", 40)
        monkeypatch.setattr(vector_dedup, "_BLOCK_VECTORS", 25)
        monkeypatch.setattr(vector_dedup, "_fewest_copies", lambda sample, pivots, *_: pivots)
    random_ = np.random.default_rng(9)
    centers = random_.normal(size=(12, 8))
    vectors = centers[random_.integers(12, size=300)] + random_.normal(0, 0.25, (300, 8))
    vectors[100:140] = vectors[100]
    values = [v.tolist() for v in vectors]
    values[0], values[1], values[2], values[3] = None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4
    values[4], values[5], values[6] = [], [1.0, 2.0], [2.0, 4.0]
    labels = [None if i == 150 else i % 2 if not 5 <= i <= 6 else 1 for i in range(300)]
    ids = random_.permutation(300).tolist()
    usable = [
        v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all() and np.any(v)) and x is not None
        for v, x in zip(values, labels)
    ]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = [
        (i, j)
        for i in range(300)
        for j in range(i)
        if usable[i] and usable[j] and labels[i] == labels[j] and len(values[i]) == len(values[j])
        and cosine(values[i], values[j]) >= 0.93
    ]
    n_links = np.bincount(np.array(linked).ravel(), minlength=300).tolist()
    table = spark.createDataFrame(
        [*zip(ids, values, labels, ids)], "vec_id long, embedding array<double>, label int, node long"
    )
    rows = {r.vec_id: r for r in link_vectors(table).collect()}
    assert [rows[i].n_links for i in ids] == n_links
    assert [rows[i].component_id for i in ids] == smallest_reachable(ids, linked)
    assert link_vectors(table.limit(0)).count() == 0


def test_pivots_cause_few_copies(spark, data_root, monkeypatch):
    monkeypatch.setattr(vector_dedup, "_CELL_VECTORS", 10)
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    distinct = vectors.selectExpr(
        "vec_id AS node", "label", "CAST(embedding AS array<double>) AS vector", "size(embedding) AS size"
    )
    placed = vector_dedup._in_cells(distinct, (2 - 2 * 0.93) ** 0.5)
    assert distinct.count() <= placed.count() <= 3 * distinct.count()
