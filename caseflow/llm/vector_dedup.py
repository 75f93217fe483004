"""Linking all near-equal vectors by an exact metric range join.

Unit vectors with a cosine of at least ``t`` lie at most ``sqrt(2 - 2t)`` apart.
Pivots split the vectors of a label into cells, each vector at home in the cell
of its nearest pivot.  By the triangle inequality, a vector can only have
partners at home in another cell if it is no more than that distance from the
border of the two; it is then copied there.  So each cell, and each pair of
blocks in a large cell, is compared by itself.  Equal vectors travel as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.llm.components import group_heads, smallest_ids
from caseflow.llm.tables import written

_CELL_VECTORS = 4_000  # there is a pivot for about so many vectors of the largest label
_MAX_PIVOTS = 1_000  # beyond them, cells have more blocks
_SAMPLE = 1_000  # so many vectors tell how many copies some pivots cause
_BLOCK_VECTORS = 1_500
_SLACK = 1e-6  # for rounding in distances, so no partner at a border is missed


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(-1, keepdims=True)  # squares of huge numbers overflow
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors, the cell each is at home in, and which cells are within ``reach``."""
    near = vectors @ pivots.T
    home = near.argmax(1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-24))[home]
    to_border = (near.max(1, keepdims=True) - near) / between
    return home, to_border <= reach + _SLACK


def _fewest_copies(sample: np.ndarray, pivots: np.ndarray, in_label: int, reach: float) -> np.ndarray:
    """The first 1, 2, 4, ... pivots with which the fewest copies of vectors are written."""

    def copies(count: int) -> float:
        visits = _cells(sample, pivots[:count], reach)[1].sum(1).mean()
        blocks = 1 + visits * in_label / count // _BLOCK_VECTORS
        return (1 + visits) * blocks

    counts = [2**i for i in range(len(pivots).bit_length())]
    return pivots[: min(counts, key=copies)]


def _pivots(distinct: DataFrame, reach: float) -> dict[int, np.ndarray]:
    """For each dimension, some unit vectors that lie among the data; any would do."""
    largest = distinct.groupBy("size", "label").count().groupBy("size")
    counts = largest.agg(F.max("count"), F.sum("count")).collect()
    pivots = {}
    for size, in_label, total in counts:
        wanted = 1 + min(in_label // _CELL_VECTORS, _MAX_PIVOTS - 1)
        sampled = wanted + _SAMPLE
        picked = F.pmod(F.xxhash64("node"), F.lit(max(1, total // (4 * sampled)))) == 0
        rows = distinct.where((F.col("size") == size) & picked).orderBy("node").limit(sampled)
        found = [row.vector for row in rows.collect()]
        sample = _unit(np.array(found)) if found else np.eye(size)[:1]
        pivots[size] = _fewest_copies(sample, sample[:wanted], in_label, reach)
    return pivots


def _in_cells(distinct: DataFrame, reach: float) -> DataFrame:
    """Each vector at home in one cell, and as a visitor in those within ``reach``."""
    pivots = _pivots(distinct, reach)
    schema = StructType(list(distinct.schema)).add("cell", "long").add("home", "boolean")

    def place(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            for size in set(sizes.tolist()):
                members = batch.take(pa.array(np.flatnonzero(sizes == size)))
                home, visits = _cells(_unit(_matrix(members.column("vector"))), pivots[size], reach)
                row, cell = np.nonzero(visits)
                copies = members.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*copies.columns, pa.array(cell), pa.array(cell == home[row])],
                    names=schema.names,
                )

    return distinct.mapInArrow(place, schema)


def _compare(min_cosine: float):
    """Compare the vectors at home in a block with all vectors of another block of the cell."""

    def compare(table: pa.Table) -> pa.Table:
        side = table.column("is_row").to_numpy()
        rows, columns = table.filter(pa.array(side)), table.filter(pa.array(~side))
        nodes, others = rows.column("node").to_numpy(), columns.column("node").to_numpy()
        if len(nodes) and len(others):
            cosines = _unit(_matrix(rows.column("vector"))) @ _unit(_matrix(columns.column("vector"))).T
            linked = (cosines >= min_cosine) | (nodes[:, None] == others)
            n_links = linked @ columns.column("copies").to_numpy()
        else:
            linked, n_links = np.zeros((len(nodes), len(others)), bool), np.zeros(len(nodes), np.int64)
        row_heads, column_heads = group_heads(linked)
        everyone = np.concatenate([nodes, others])
        return pa.table(
            {
                "node": everyone,
                "head": everyone[np.concatenate([row_heads, column_heads])],
                "n": np.concatenate([n_links, np.zeros(len(others), np.int64)]),
            }
        )

    return compare


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``min_cosine``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is its own).  Vectors that are null, empty or zero,
    hold null or non-finite numbers, or have no label link with nothing, nor do
    vectors of different dimensions.  Cosines are computed in double precision.
    Repeated rows link with each other; other columns are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (
        F.col("label").isNotNull()
        & F.forall("vector", finite)
        & F.exists("vector", lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    distinct = written(
        rows.where("node IS NOT NULL")
        .groupBy("node", "label", "vector")
        .agg(F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")),
        "distinct-vectors",
    )
    placed = written(_in_cells(distinct, (2 - 2 * min_cosine) ** 0.5), "vector-cells")
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(cell).agg((1 + F.floor(F.count("*") / _BLOCK_VECTORS)).alias("blocks"))
    in_blocks = placed.join(blocks, cell).withColumn("own", F.pmod("node", "blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    shared = [*cell, "node", "copies", "vector"]
    as_rows = in_blocks.where("home").select(
        *shared, F.col("own").alias("block"), all_blocks.alias("other"), F.lit(True).alias("is_row")
    )
    as_columns = in_blocks.select(
        *shared, all_blocks.alias("block"), F.col("own").alias("other"), F.lit(False).alias("is_row")
    )
    pairs = as_rows.unionByName(as_columns)
    found = written(
        pairs.groupBy(*cell, "block", "other").applyInArrow(
            _compare(min_cosine), "node long, head long, n long"
        ),
        "vector-links",
    )
    n_links = found.groupBy("node").agg((F.sum("n") - 1).alias("n_links"))
    grouped = smallest_ids(
        rows.select("id", "node"), found.select(F.col("node").alias("a"), F.col("head").alias("b"))
    )
    return grouped.join(n_links, "node", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.col("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
