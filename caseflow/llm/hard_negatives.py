"""Hard negatives: for each anchor and positive, the best-scoring vectors of other labels.

Scores are inner products of whole numbers.  Anchors meet all vectors in blocks,
and each block passes on only the best of them, so no list of all pairs is ever
written.  A secondary sort then does the mining: candidates are dealt out by
anchor and sorted by (anchor, descending score, id), and each anchor is read as
a stream.  A positive opens a window of scores below its own, and the negatives
that follow fall into the windows still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from caseflow.llm.tables import written

_BLOCK_ANCHORS = 2_048
_BLOCK_VECTORS = 8_192
_SLICE = 64  # anchors compared at once within a block
_CANDIDATES = "anchor long, negative boolean, id long, score long"
_TRIPLETS = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)
_LIMITS = np.iinfo(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits become the nearest long."""
    largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (anchors, vectors)]
    if largest[0] * largest[1] * anchors.shape[1] < 2**53:
        return (anchors.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    exact = anchors.astype(object) @ vectors.T.astype(object)
    return np.clip(exact, _LIMITS.min, _LIMITS.max).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the first ``wanted`` fitting items, highest score first, ties by smaller id."""
    places = np.flatnonzero(fits)
    if len(places) > wanted:
        least = np.partition(scores[places], -wanted)[-wanted]
        places = places[scores[places] >= least]
    return places[np.lexsort([ids[places], -scores[places]])][:wanted]


def _window(score: int, low: int, high: int) -> tuple[int, int]:
    """The least and the greatest negative score within ``low`` to ``high`` percent of a positive's."""
    return -(-low * score // 100), high * score // 100


def _blocks(anchors: DataFrame, vectors: DataFrame, on: list[str], counts: list[int]) -> GroupedData:
    """Each of the blocks of anchors with each of the blocks of vectors, as one group."""
    place = lambda i: F.pmod(F.xxhash64("id"), F.lit(counts[i]))
    long = lambda n: F.lit(n).cast("long")
    every = lambda i: F.explode(F.sequence(long(0), long(counts[i] - 1)))
    none = F.lit(None).cast("array<long>").alias("positives")
    columns = list(dict.fromkeys([*on, "id", "label", "vector"]))
    positives = F.col("positives") if "positives" in anchors.columns else none
    left = anchors.select(
        *columns, positives, place(0).alias("row"), every(1).alias("column"), F.lit(True).alias("is_anchor")
    )
    right = vectors.select(
        *columns, none, every(0).alias("row"), place(1).alias("column"), F.lit(False).alias("is_anchor")
    )
    return left.unionByName(right).groupBy(*on, "row", "column")


def _candidates(best):
    """Compare the anchors of a group with its vectors and pass on what ``best`` picks."""

    def compare(table: pa.Table) -> pa.Table:
        is_anchor = table.column("is_anchor").to_numpy()
        anchors, vectors = table.filter(pa.array(is_anchor)), table.filter(pa.array(~is_anchor))
        found = []
        if len(anchors) and len(vectors):
            ids, labels = vectors.column("id").to_numpy(), vectors.column("label").to_numpy()
            left, right = _matrix(anchors.column("vector")), _matrix(vectors.column("vector"))
            own = list(zip(*(anchors.column(c).to_pylist() for c in ("id", "label", "positives"))))
            for start in range(0, len(own), _SLICE):
                scores = _products(left[start : start + _SLICE], right)
                for (anchor, label, positives), row in zip(own[start : start + _SLICE], scores):
                    others = ids != anchor
                    places = best(row, ids, others & (labels == label), others & (labels != label), positives)
                    found.append((np.full(len(places), anchor), ids[places], row[places]))
        anchor, other, score = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table(
            {"anchor": anchor, "negative": np.zeros(len(anchor), bool), "id": other, "score": score}
        )

    return compare


def _mine(negatives: int, low: int, high: int):
    """Read sorted candidates and emit the negatives of each window."""

    def mine(batches) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            rows = []
            for anchor, negative, other, score in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([other, score, *_window(score, low, high), 0])
                    continue
                for window in windows:
                    positive, own_score, least, greatest, n = window
                    if n < negatives and least <= score <= greatest:
                        window[4] += 1
                        rows.append((anchor, positive, n + 1, other, own_score, score))
            types = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
            names = [field.split()[0] for field in _TRIPLETS.split(", ")]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return mine


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the first negatives that score clearly below the positive.

    ``is_anchor`` says which rows are anchors.  Components are multiplied by
    ``scale`` and rounded down, and a pair's score is the inner product of the
    whole numbers; higher scores come first, ties by smaller id.  An anchor's
    positives are its first ``positives`` other rows of the same label, and for
    each of them its negatives are the first ``negatives`` rows of other labels
    that score ``low_percent`` to ``high_percent`` of the positive's score.

    Rows with a null id, label or vector, or a null or non-finite component take
    no part, and vectors only meet those of their own dimension.  Rows that
    share the anchor's id are never its partners; other repeated rows each
    count, and a repeated anchor is mined once, with one of its labels and
    vectors.  Other columns are left out.  An empty table gives an empty one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))
    usable = written(
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.xxhash64(label_column).alias("label"),
            F.when(F.col(label_column).isNotNull(), F.col(vector_column)).cast("array<double>").alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
        .withColumns({"vector": whole, "size": F.size("vector")}),
        "scored-vectors",
    )
    anchors = (
        usable.where("is_anchor")
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "size")).alias("row"))
        .select("id", "row.*")
    )

    def best_positives(scores, ids, same, different, _):
        return _first(scores, ids, same, positives)

    def best_negatives(scores, ids, same, different, own):
        windows = [_window(score, low_percent, high_percent) for score in set(own)]
        found = [
            _first(scores, ids, different & (scores >= least) & (scores <= greatest), negatives)
            for least, greatest in windows
        ]
        return np.unique(np.concatenate(found))

    counts = [1 + anchors.count() // _BLOCK_ANCHORS, 1 + usable.count() // _BLOCK_VECTORS]
    of_label = _blocks(anchors, usable, ["size", "label"], counts)
    best_first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = written(
        of_label.applyInArrow(_candidates(best_positives), _CANDIDATES)
        .withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= positives)
        .drop("place"),
        "positives",
    )
    scores = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    others = (
        _blocks(anchors.join(scores, "id"), usable, ["size"], counts)
        .applyInArrow(_candidates(best_negatives), _CANDIDATES)
        .withColumn("negative", F.lit(True))
    )
    return (
        chosen.unionByName(others)
        .repartition("anchor")
        .sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
        .mapInArrow(_mine(negatives, low_percent, high_percent), _TRIPLETS)
    )
