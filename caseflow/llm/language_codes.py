"""Telling the language of texts with error-correcting output codes.

Each language has a codeword of +1 and -1.  For every bit, a classifier over
character n-grams tells the languages with +1 from those with -1.  A text gets
the language whose codeword has the least loss against the classifiers' votes,
where bits that tell languages apart well weigh more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.batches import small_batches, texts_of
from caseflow.llm.ngrams import ngram_counts

#: At most about this many labelled texts of each language are used for training.
MAX_TEXTS_PER_LANGUAGE = 20_000
UNDETERMINED = "und"
_SIZES = range(2, 5)
_BITS = 14
_STEEPNESS = 8.0
#: A best language scoring less than this shares the text with another one.
CLEAR_SCORE = 0.6


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; every split of few languages, random ones of many."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        bits = splits >> np.arange(languages)[:, None] & 1
    else:
        width = 12 * math.ceil(math.log2(languages))
        bits = np.random.default_rng(11).permuted(
            np.tile(np.arange(languages)[:, None] % 2, (1, width)), axis=0
        )
    return np.where(bits, 1.0, -1.0)


class LanguageModel(NamedTuple):
    """Languages, their codewords, and per bit the n-gram weights and the bit's own weight."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The language of a text and its probability among those learnt."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        counts = ngram_counts(text, _SIZES, _BITS)
        votes = counts @ self.weights / counts.sum()
        losses = np.logaddexp(0, -_STEEPNESS * self.codes * votes) @ self.reliability
        scores = np.exp(losses.min() - losses)
        best = int(scores.argmax())
        return self.languages[best], float(1 / scores.sum())


def fit(counts: dict[str, np.ndarray]) -> LanguageModel:
    """A model from how often the n-grams of each bucket occur in each language."""
    languages = sorted(counts)
    codes = codewords(len(languages))
    shares = np.array([counts[x] + 0.5 for x in languages]).reshape(len(languages), 1 << _BITS)
    shares /= shares.sum(1, keepdims=True)
    weights = np.zeros((1 << _BITS, codes.shape[1]))
    for bit, code in enumerate(codes.T):
        weights[:, bit] = np.log(shares[code > 0].mean(0) / shares[code < 0].mean(0))
    # How clearly a bit's classifier votes on the language that it tells least well.
    clearest = (codes * (shares @ weights)).min(0, initial=np.inf) if len(languages) else np.ones(0)
    return LanguageModel(languages, codes, weights, np.maximum(clearest, 0.05))


def train_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_texts: int = MAX_TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """A model of the languages that mark ``docs``; texts without a language are ignored.

    A language with more than about ``max_texts`` texts is sampled by a hash of
    the id; of rarer ones, all texts are used.  The n-grams are counted per
    language in Spark.
    """
    marked = docs.where(F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("_id"),
        F.col(language_column).cast("string").alias("_language"),
        F.col(text_column).alias("_text"),
    )
    sizes = marked.groupBy("_language").agg(F.count("*").alias("_size"))
    chance = F.pmod(F.xxhash64("_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000

    def count(batches) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for language, text in zip(batch.column(0).to_pylist(), texts_of(batch)):
                found = ngram_counts(text, _SIZES, _BITS)
                totals[language] = totals.get(language, 0) + found
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([language] * len(used), pa.string()),
                    pa.array(used, pa.int64()),
                    pa.array(total[used], pa.int64()),
                ],
                names=["language", "bucket", "n"],
            )

    rows = (
        marked.join(F.broadcast(sizes), "_language")
        .where(chance * F.col("_size") < max_texts)
        .select("_language", "_text")
        .mapInArrow(count, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts: dict[str, np.ndarray] = {}
    for language, bucket, n in rows:
        counts.setdefault(language, np.zeros(1 << _BITS))[bucket] = n
    return fit(counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``lang_pred``, ``score`` and ``ambiguous`` of every whole text, one row per document.

    Texts that are null or have no letter are ``und`` with score 0.  A text is
    ambiguous where its best language scores below ``CLEAR_SCORE``.  Repeated
    rows stay repeated, and other columns are left out.
    """

    def identify(batches) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [model.predict(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([language for language, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                    pa.array([0 < score < CLEAR_SCORE for _, score in found], pa.bool_()),
                ],
                names=[id_column, "lang_pred", "score", "ambiguous"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        identify, f"`{id_column}` {id_type}, lang_pred string, score double, ambiguous boolean"
    )


def keep_clear_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """The documents, all columns as they are, whose text is clearly in one learnt language.

    Texts that ``identify_languages`` calls ``und`` or ambiguous are left out.
    A model without languages can't judge, so all documents stay.
    """
    if not model.languages:
        return docs
    at = docs.columns.index(text_column)

    def keep(batches) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [model.predict(text)[1] for text in texts_of(batch, at)]
            yield batch.filter(pa.array([score >= CLEAR_SCORE for score in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
