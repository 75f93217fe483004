"""Counting the tokens of documents of any length.

A huge text is encoded in overlapping chunks with offsets.  Two neighbouring
chunks are spliced at a word start inside their overlap where both have a token
start: such tokenizers drop white space and never join words, so the tokens on
either side are those of the whole text.  If an overlap has no such place, it is
widened.  In shorter texts, each word is encoded once per task and its count
remembered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from caseflow.llm.batches import small_batches, texts_of

HUGE_TEXT = 50_000  # characters
_CHUNK = 8_192
_OVERLAP = 256
_REMEMBERED_WORDS = 1_000_000
# White space to Python, but ordinary characters to tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class TokenCounter:
    """Counts the tokens of texts under a word-level BPE tokenizer file, special tokens not added."""

    def __init__(self, path: str, chunk: int = _CHUNK, overlap: int = _OVERLAP):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._tokenizer.encode(" \n ", add_special_tokens=False).ids:
            raise ValueError(f"{path} has tokens for white space, so its words can't be told apart")
        self._chunk, self._overlap = chunk, overlap
        self._words: dict[str, int] = {}

    def _token_starts(self, text: str, begin: int, end: int) -> np.ndarray:
        encoded = self._tokenizer.encode(text[begin:end], add_special_tokens=False)
        return np.array([start for start, _ in encoded.offsets], np.int64) + begin

    def count_huge(self, text: str) -> int:
        """Tokens of a text encoded in overlapping chunks."""
        total = agreed = 0
        end = min(self._chunk, len(text))
        starts = self._token_starts(text, 0, end)
        overlap = self._overlap
        while end < len(text):
            begin = max(agreed, end - overlap)
            next_end = min(len(text), begin + self._chunk + overlap)
            following = self._token_starts(text, begin, next_end)
            common = np.intersect1d(starts[starts > begin], following)
            place = next((p for p in common[::-1].tolist() if text[p - 1] in " \n\t\r"), None)
            if place is not None:
                total += int(np.count_nonzero((starts >= agreed) & (starts < place)))
                agreed, end, starts, overlap = place, next_end, following, self._overlap
            elif begin > agreed:
                overlap *= 2
            else:  # no word ends between the last agreed place and the chunk's end
                end = min(len(text), agreed + 2 * (end - agreed))
                starts = self._token_starts(text, agreed, end)
        return total + int(np.count_nonzero(starts >= agreed))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        known = self._words
        whole = [len(t) > HUGE_TEXT or any(c in t for c in _SEPARATORS) for t in texts]
        words = [[] if huge else text.split() for text, huge in zip(texts, whole)]
        new = list(set().union(*words).difference(known))
        if len(known) + len(new) > _REMEMBERED_WORDS:
            known.clear()
            new = list(set().union(*words))
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update(zip(new, map(len, encoded)))
        return [
            self.count_huge(text) if huge else sum(map(known.__getitem__, own))
            for text, own, huge in zip(texts, words, whole)
        ]


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """The counter for a tokenizer file, loaded once per Python process."""
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row per document.

    ``tokenizer`` is the path of a tokenizer file that every machine can read.
    A null text counts as empty: no bytes and no tokens.  Repeated rows stay
    repeated, and other columns are left out.
    """

    def count(batches) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in small_batches(batches):
            texts = texts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array(counter.count(texts), pa.int64()),
                ],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long"
    )
