"""Scoring texts for toxicity with averaged subword embeddings.

A text is the bag of its character n-grams.  Their embeddings are averaged and
a linear softmax tells toxic from clean; embeddings and softmax are trained
together.  A misspelt insult shares most n-grams with the known one, so it
scores alike.  As both steps are linear, a trained model comes down to one
number per n-gram bucket, and scoring a text to a sum of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.batches import small_batches, texts_of
from caseflow.llm.ngrams import ngram_buckets, ngram_counts

#: At most about this many labelled texts of each class are used for training.
MAX_TEXTS_PER_CLASS = 2_500
#: And at most this many bytes of n-gram counts of each class, which matters for very long texts.
MAX_BYTES_PER_CLASS = 128 << 20
_SIZES = range(4, 6)
_BITS = 16
_DIMENSIONS = 4
_GAIN = 256.0  # averages over long texts are tiny; this brings them near one
_NEUTRAL = 1_000  # n-grams of no weight added to each text, so that a few words don't decide
_EPOCHS = 8
_BATCH = 64
_RATE = 0.02


class ToxicityModel(NamedTuple):
    """``weights``: what an n-gram of each bucket adds to the log-odds; ``bias``: those of no n-gram."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        total, count = 0.0, 0
        for buckets in ngram_buckets(text, _SIZES, _BITS):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            count += len(buckets)
        odds = self.bias + _GAIN * total / (count + _NEUTRAL)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Train on bags of (bucket, count); ``prior`` is the share of toxic texts outside the sample.

    The same bags in the same order give the same model.  With one class only,
    every text scores that class's share.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), float(np.log(prior / (1 - prior))))
    random = np.random.default_rng(7)
    size = 1 << _BITS
    parameters = [
        random.normal(0, 0.01, (size, _DIMENSIONS)).astype(np.float32),  # embeddings
        random.normal(0, 1, (_DIMENSIONS, 2)).astype(np.float32),  # softmax
        np.zeros(2, np.float32),
    ]
    means = [np.zeros_like(p) for p in parameters]
    squares = [np.zeros_like(p) for p in parameters]
    labels = np.eye(2, dtype=np.float32)[toxic]
    class_weight = (0.5 / labels.mean(0))[toxic][:, None].astype(np.float32)
    step = 0
    for epoch in range(_EPOCHS):
        rate = _RATE * (1 - epoch / _EPOCHS)
        order = random.permutation(len(bags))
        for start in range(0, len(order), _BATCH):
            chosen = order[start : start + _BATCH]
            used = np.unique(np.concatenate([bags[i][0] for i in chosen]))
            x = np.zeros((len(chosen), len(used)), np.float32)
            for row, i in enumerate(chosen):
                buckets, counts = bags[i]
                x[row, np.searchsorted(used, buckets)] = counts * (_GAIN / (counts.sum() + _NEUTRAL))
            embeddings, softmax, bias = parameters
            averaged = x @ embeddings[used]
            odds = averaged @ softmax + bias
            odds -= odds.max(1, keepdims=True)
            error = np.exp(odds) / np.exp(odds).sum(1, keepdims=True) - labels[chosen]
            error *= class_weight[chosen] / len(chosen)
            gradients = [x.T @ (error @ softmax.T), averaged.T @ error, error.sum(0)]
            step += 1
            for k, (rows, gradient) in enumerate(zip((used, slice(None), slice(None)), gradients)):
                means[k][rows] = 0.9 * means[k][rows] + 0.1 * gradient
                squares[k][rows] = 0.99 * squares[k][rows] + 0.01 * gradient**2
                mean = means[k][rows] / (1 - 0.9**step)
                square = squares[k][rows] / (1 - 0.99**step)
                parameters[k][rows] -= rate * mean / (np.sqrt(square) + 1e-6)
    embeddings, softmax, bias = parameters
    toward_toxic = softmax[:, 1] - softmax[:, 0]
    odds = float(bias[1] - bias[0]) + float(np.log(prior / (1 - prior)))
    return ToxicityModel((embeddings @ toward_toxic).astype(np.float32), odds)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_texts: int = MAX_TEXTS_PER_CLASS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
) -> ToxicityModel:
    """A model learnt from the texts whose ids ``labels`` marks 1 (toxic) or 0.

    A class with more than about ``max_texts`` labelled texts is sampled by a
    hash of the id, and texts leave the sample in the order of that hash until
    their n-gram counts take at most ``max_bytes``, so what the driver receives
    is bounded.  Null labels are ignored, and an id labelled both ways is toxic.
    Without any labels, every text scores alike.
    """
    known = (
        labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_toxic"))
        .where(F.col("_toxic").isin(0, 1) & F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.max("_toxic").alias("_toxic"))
    )
    counts = {row[0]: row[1] for row in known.groupBy("_toxic").count().collect()}
    drawn = F.pmod(F.xxhash64("_id", F.lit("toxicity sample")), F.lit(1_000_000))
    share = F.when(F.col("_toxic") == 1, max_texts / counts.get(1, 1)).otherwise(
        max_texts / counts.get(0, 1)
    )
    # About two times ``max_texts`` ids at most, so this side of the join is small at any scale.
    sample = F.broadcast(
        known.withColumn("_drawn", drawn).where(F.col("_drawn") / 1_000_000 < share)
    )

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            bags = [ngram_counts(text, _SIZES, _BITS) for text in texts_of(batch, 3)]
            used = [np.flatnonzero(bag) for bag in bags]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    batch.column(2),
                    pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary()),
                    pa.array(
                        [bag[u].astype(np.float32).tobytes() for bag, u in zip(bags, used)],
                        pa.binary(),
                    ),
                ],
                names=["id", "toxic", "drawn", "buckets", "counts"],
            )

    id_type = known.schema["_id"].dataType.simpleString()
    bags = (
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
        .join(sample, "_id")
        .select("_id", "_toxic", "_drawn", "_text")
        .mapInArrow(count, f"id {id_type}, toxic int, drawn long, buckets binary, counts binary")
    )
    size = F.octet_length("buckets") + F.octet_length("counts")
    so_far = F.sum(size).over(Window.partitionBy("toxic").orderBy("drawn"))
    rows = bags.withColumn("so_far", so_far).where(F.col("so_far") <= max_bytes).collect()
    rows = sorted((r for r in rows if r.counts), key=lambda r: (r.id, r.buckets, r.counts))
    bags = [(np.frombuffer(r.buckets, np.uint16), np.frombuffer(r.counts, np.float32)) for r in rows]
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit(bags, np.array([r.toxic for r in rows], np.int64), prior)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``score``, from 0 to 1, of every whole text, one row per document.

    Null and empty texts get the score of no evidence.  Repeated rows stay
    repeated, and other columns are left out.
    """

    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [model.score(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], names=[id_column, "score"]
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        score, f"`{id_column}` {id_type}, score double"
    )
