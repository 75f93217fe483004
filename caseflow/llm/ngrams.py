"""Hashed character n-grams of whole texts, the input of the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_OTHER = bytes(b for b in range(128) if not chr(b).isalpha())
_TO_SPACES = bytes.maketrans(_OTHER, b" " * len(_OTHER))


def ngram_buckets(text: str, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """For each size, the bucket of every n-gram of a text.

    Texts are lower-cased, ASCII characters that aren't letters count as
    spaces, and n-grams are taken over UTF-8 bytes, so word starts and ends are
    part of them.
    """
    letters = np.frombuffer(b" " + text.lower().encode().translate(_TO_SPACES) + b" ", np.uint8)
    codes = letters.astype(np.uint32) + np.uint32(1)
    mixed = codes
    for size in range(2, sizes.stop):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ codes[size - 1 :]
        if size >= sizes.start and len(mixed):
            yield (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def ngram_counts(text: str, sizes: range, bits: int) -> np.ndarray:
    """How many n-grams of a text fall into each bucket."""
    counts = np.zeros(1 << bits, np.int64)
    for buckets in ngram_buckets(text, sizes, bits):
        counts += np.bincount(buckets, minlength=1 << bits)
    return counts
