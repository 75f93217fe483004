"""Token ids, counts and packing against the tokenizers library and direct checks."""

from __future__ import annotations

import os
import random
from array import array
from collections import Counter

import pytest
from tokenizers import Tokenizer

from caseflow.llm.byte_bpe import ByteBpe
from caseflow.llm.chunk_reuse import ChunkEncoder, chunk_cuts, encode_corpus
from caseflow.llm.packing import PackingPlan, pack, token_pieces
from caseflow.llm.token_counts import TokenCounter, count_tokens
from tests.llm.conftest import LONG, by_text

PARTS = ["a", "B", " ", "  ", "\n", "<|endoftext|>", "<|endof", "text|>", "é", "é", "1", "'s", "."]
PARTS += ["the", "\t", " ", "\x1c", "日", "　", "😀", "İ", "Σ"]


def odd_texts(count: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randrange(50))) for _ in range(count)]


@pytest.fixture(scope="module")
def byte_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_chunks_encode_like_the_whole_text(byte_file):
    library, encoder = Tokenizer.from_file(byte_file), ChunkEncoder(ByteBpe(byte_file))
    draw = random.Random(1)
    for text in [*odd_texts(1500), "x" * 5000, " " * 5000, LONG]:
        ids = library.encode(text, add_special_tokens=False).ids
        anywhere = sorted({draw.randrange(len(text) + 1) for _ in range(4)} - {0, len(text)})
        for cuts in ([0, *anywhere, len(text)], chunk_cuts(text)):
            assert array("I", encoder.encode(text, cuts)).tolist() == ids


def test_cuts_follow_the_text():
    draw = random.Random(2)
    passage = "".join(draw.choices("abcdefgh ", k=20_000))
    inside = {i for i in chunk_cuts(passage) if 16 <= i < len(passage)}
    moved = {i - 5 for i in chunk_cuts("12345" + passage)}
    assert len(inside) > 5 and inside <= moved


def test_encoded_corpus_round_trip(odd_docs, byte_file):
    encoded = encode_corpus(odd_docs, byte_file)
    assert by_text(odd_docs, encoded, "decoded") == by_text(
        odd_docs, odd_docs.fillna({"text": ""}), "text"
    )
    assert by_text(odd_docs, encoded, "n_tokens")[1] == [0]
    assert encode_corpus(odd_docs.limit(0), byte_file).count() == 0


def test_counts_match_the_library(word_file):
    library = Tokenizer.from_file(word_file)
    counter, narrow = TokenCounter(word_file), TokenCounter(word_file, chunk=40, overlap=4)
    for text in [*odd_texts(1500), LONG]:
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert counter.count([text]) == [expected]
        assert narrow.count_huge(text) == expected


def test_counting_odd_documents(odd_docs, word_file):
    counted = count_tokens(odd_docs, word_file)
    found = by_text(odd_docs, counted, "n_tokens")
    assert found[1] == found[2] == found[3] == [0]
    assert by_text(odd_docs, counted, "n_bytes")[4] == [len(LONG)]
    assert count_tokens(odd_docs.limit(0), word_file).count() == 0


def check_packing(rows, capacity):
    taken: dict = {}
    for row in rows:
        taken.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in taken.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(taken)


def test_pieces_and_sequences(odd_docs, byte_file):
    pieces = token_pieces(odd_docs, byte_file, capacity=64, end_id=7)
    rows = pieces.collect()
    library = Tokenizer.from_file(byte_file)
    expected = Counter()
    for row in odd_docs.collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 7]
        first = len(ids) % 64 or 64
        edges = [0, *range(first, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:])):
            expected[row.doc_id, piece, a, b - a, array("I", ids[a:b]).tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in rows) == expected
    packed = pack(pieces.drop("ids"), ["doc_id", "piece", "start"], 64).collect()
    assert len(packed) == len(rows)
    check_packing(packed, 64)
    assert pack(pieces.limit(0), ["doc_id"], 64).count() == 0


def test_exact_complements_fill_sequences():
    assert PackingPlan({60: 5, 40: 5}, 100).sequences == 5
    assert PackingPlan({50: 10}, 100).sequences == 5
    assert PackingPlan({30: 4, 20: 4, 50: 4}, 100).sequences == 4
    assert PackingPlan({25: 8}, 100).sequences == 2
    assert PackingPlan({100: 3, 99: 2}, 100).sequences == 5


def test_random_lengths_pack_tightly(spark, monkeypatch):
    monkeypatch.setattr("caseflow.llm.packing._GROUP_ROWS", 100)
    draw = random.Random(4)
    lengths = [min(256, int(draw.lognormvariate(4, 1)) + 1) for _ in range(5000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "i long, length long")
    rows = pack(pieces, ["i"], 256).collect()
    assert sorted(r.i for r in rows) == list(range(5000))
    assert check_packing(rows, 256) <= sum(lengths) / 256 * 1.01 + 1
