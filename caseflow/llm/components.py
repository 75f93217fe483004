"""Connected components of a graph of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import written


def _are_stars(links: DataFrame) -> bool:
    """Whether no node of ``links`` (a, b), b smaller, has a smaller neighbour beside another one."""
    ends = F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller")),
    )
    nodes = links.select(F.inline(ends)).groupBy("node")
    between = nodes.agg(F.sum("smaller").alias("smaller"), F.count("*").alias("neighbours"))
    return between.where("smaller > 0 AND neighbours > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each round points the neighbours of every node to the smallest of them,
    first the larger neighbours and then the smaller ones, which halves long
    chains and never makes more links than there were.  Each round's links are
    a written table.  It ends once every node is linked to the smallest of its
    component and to no other.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = written(links.where("a != b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (
            both.where("b > a")
            .join(smallest, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        )
        pointed = larger.distinct()
        least = pointed.groupBy("a").agg(F.min("b").alias("m"))
        smaller = pointed.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"),
        )
        links = written(smaller.distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def smallest_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``members`` (id, node and others), the smallest id in its component.

    ``component`` tells components apart whose smallest ids are equal.  Several
    members may share a node.  One whose node is null has its own id and no
    component.
    """
    components = connected_components(links)
    found = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = (
        found.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("_smallest"))
    )
    return found.join(smallest, "component", "left").select(
        *members.columns, "component", F.coalesce("_smallest", "id").alias("component_id")
    )


def group_heads(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links between two lists of items, one number per connected group.

    Returns the numbers of the row items and of the column items; items without
    links have a number of their own.
    """
    rows, columns = linked.shape
    row_group = np.arange(rows, dtype=np.int32)
    column_group = np.arange(rows, rows + columns, dtype=np.int32)
    unlinked = np.int32(rows + columns)
    while True:
        new_rows = np.where(linked, column_group[None, :], unlinked).min(1, initial=unlinked)
        new_rows = np.minimum(row_group, new_rows)
        new_columns = np.where(linked, new_rows[:, None], unlinked).min(0, initial=unlinked)
        new_columns = np.minimum(column_group, new_columns)
        if (new_rows == row_group).all() and (new_columns == column_group).all():
            return row_group, column_group
        row_group, column_group = new_rows, new_columns
