"""Encoding a corpus to token ids, with text that documents share encoded once.

Each text is cut where a rolling hash over its last characters has a fixed
pattern.  Such cuts depend on nearby text alone, so copies of a passage fall
into the same chunks wherever they stand.  Documents of neighbouring tasks are
sent on by their smallest chunk hash, which brings copies together, and each
task encodes a chunk once.  The text around a join of two chunks is then encoded again, from
the last to the first place where both sides are known to agree with an
encoding of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caseflow.llm.batches import small_batches, texts_of
from caseflow.llm.byte_bpe import ByteBpe, byte_bpe

_MEAN_CHUNK = 1024  # characters; a power of two
_WINDOW_DOUBLINGS = 4  # the hash covers the last 16 characters
# Copies of a text meet if they come from the same so many tasks of the first pass.
_TASKS_TOGETHER = 8
_REMEMBERED_CHARACTERS = 32_000_000
# A space between two other characters: tokens never reach across its start.
_AGREED = re.compile(r"(?<=\S) (?=\S)")


def chunk_cuts(text: str) -> list[int]:
    """Positions, in characters, where a text is cut; its start and end are included."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolling = codes * np.uint32(0x9E3779B1)
    factor, width = 0x85EBCA6B, 1
    for _ in range(_WINDOW_DOUBLINGS):
        longer = rolling.copy()
        longer[width:] += rolling[:-width] * np.uint32(factor)
        rolling, factor, width = longer, factor * factor % 2**32, 2 * width
    hits = np.flatnonzero(rolling >> np.uint32(32 - _MEAN_CHUNK.bit_length() + 1) == 0) + 1
    return [0, *(int(i) for i in hits if i < len(text)), len(text)]


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers chunks, up to a number of characters."""

    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._chunks: dict[str, tuple[str, bytes | None, str]] = {}
        self._held = 0

    def _chunk(self, chunk: str) -> tuple[str, bytes | None, str]:
        """Text before the first agreed place, ids up to the last one, and the text after it."""
        if (found := self._chunks.get(chunk)) is None:
            first = _AGREED.search(chunk)
            last = chunk.rfind(" ")
            while first and not _AGREED.match(chunk, last):
                last = chunk.rfind(" ", 0, last)
            if first:
                inner = self._bpe.encode(chunk[first.start() : last])
                found = chunk[: first.start()], inner, chunk[last:]
            else:
                found = chunk, None, ""
            if self._held > _REMEMBERED_CHARACTERS:
                self._chunks.clear()
                self._held = 0
            self._chunks[chunk] = found
            self._held += len(chunk)
        return found

    def encode(self, text: str, cuts: list[int]) -> bytes:
        """Ids of a text, equal to those of encoding it in one piece."""
        ids: list[bytes] = []
        joint: list[str] = []  # text since the last agreed place
        for start, end in zip(cuts, cuts[1:]):
            head, inner, tail = self._chunk(text[start:end])
            joint.append(head)
            if inner is not None:
                ids += self._bpe.encode_piece("".join(joint)), inner
                joint = [tail]
        ids.append(self._bpe.encode_piece("".join(joint)))
        return b"".join(ids)


def encode_corpus(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every whole text and the text they decode to.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every
    machine can read.  Returns one row per document: its id, ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.  A null
    text counts as empty, an empty text has no tokens, repeated rows stay
    repeated, and other columns are left out.
    """

    def place(batches) -> Iterator[pa.RecordBatch]:
        # Copies meet if they come from neighbouring tasks, so no task gets all of a frequent text.
        neighbours = TaskContext.get().partitionId() // _TASKS_TOGETHER
        for batch in small_batches(batches):
            texts = texts_of(batch)
            cuts = [chunk_cuts(text) for text in texts]
            places = []
            for text, at in zip(texts, cuts):
                chunks = (text[a:b].encode("utf-8", "replace") for a, b in zip(at, at[1:]))
                smallest = min(map(xxhash.xxh64_intdigest, chunks)) >> 1
                places.append(smallest ^ neighbours)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(places, pa.int64())],
                names=["id", "text", "place"],
            )

    def encode(batches) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        encoder = ChunkEncoder(bpe)
        for batch in small_batches(batches):
            ids = [encoder.encode(text, chunk_cuts(text)) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([bpe.decode(x) for x in ids], pa.string()),
                ],
                names=[id_column, "n_tokens", "ids", "decoded"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    placed = docs.select(id_column, text_column).mapInArrow(
        place, f"id {id_type}, text string, place long"
    )
    return (
        placed.repartition("place")
        .select("id", "text")
        .mapInArrow(
            encode, f"`{id_column}` {id_type}, n_tokens long, ids binary, decoded string"
        )
    )
