"""Byte-level BPE encoding with the vocabulary of a tokenizer file.

The file is the JSON of the tokenizers library.  Its merges are listed in the
order of their token ids, so the ids double as merge ranks and tiktoken
produces the same tokens several times faster.  Text is split at single spaces
between other characters, where a token always ends, and the ids of frequent
words are remembered.
"""

from __future__ import annotations

import functools
import json
from array import array

import tiktoken

# How the byte-level pre-tokenizer splits text; tokens never cross these pieces.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED_WORDS = 600_000  # the first ones met, among which are all frequent ones
_REMEMBERED_LENGTH = 64


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes as the tokenizers library does, without added begin or end tokens.

    Ids are handled as bytes of little-endian unsigned 32-bit integers.
    Special tokens spelled out in a text become their ids, as in the library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if (
            spec["model"]["type"] != "BPE"
            or spec["normalizer"]
            or split.get("type") != "ByteLevel"
            or split["add_prefix_space"]
            or not split.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = list(special)
        symbols = _byte_of_symbol()
        ranks = {
            bytes(symbols[s] for s in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special
        )
        self._bytes_of = {i: token for token, i in ranks.items()}
        self._bytes_of |= {i: token.encode() for token, i in special.items()}
        self._words: dict[str, bytes] = {}

    def encode_piece(self, text: str) -> bytes:
        """Ids of a text, without the memory of words."""
        if any(token in text for token in self._special):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text.

        Words are taken from memory.  A text where white space is not single
        spaces between words has pieces that depend on what follows them, and
        is encoded as a whole.
        """
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self.encode_piece(text)
        known = self._words
        ids = list(map(known.get, rest))
        if None in ids:
            for i, found in enumerate(ids):
                if found is None:
                    word = rest[i]
                    if not word or word[0].isspace() or word[-1].isspace():
                        return self.encode_piece(text)
                    ids[i] = self.encode_piece(" " + word)
                    if len(known) < _REMEMBERED_WORDS and len(word) <= _REMEMBERED_LENGTH:
                        known[word] = ids[i]
        return self.encode_piece(first) + b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self._bytes_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once per Python process."""
    return ByteBpe(path)
