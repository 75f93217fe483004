"""Linking near-duplicate texts by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a text's sketch holds its smallest
values.  Texts that share one of the very smallest meet in an inverted list,
where their sketches estimate how much they share.  What seems alike forms
coarse groups, and in those the full shingle sets are compared.  Texts with
equal sets count as one, lists and groups yield one link per text at most, and
long lists and large groups are compared block by block, so a task holds a
bounded number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.batches import runs, small_batches, texts_of
from caseflow.llm.components import connected_components, group_heads, smallest_ids
from caseflow.llm.tables import written

SKETCH_SIZE = 48
# Texts meet in the lists of this many smallest values.  Two texts that share 80 % of their
# shingles have none of them in common once in 0.2**-12 = 240 million pairs.
_LISTED = 12
# Members of a longer list must also share one of the next values.
_LONG_LIST = 256
_NEXT_VALUES = 4
# Sketches of texts that share 80 % estimate less than this once in ten million pairs.
_MIN_ESTIMATE = 0.5
_BLOCK_SKETCHES = 20_000
_BLOCK_TEXTS = 1_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BYTE_CODES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_NONE = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


class Shingler:
    """Hashes the shingles of some ``words`` in whole texts."""

    def __init__(self, words: int):
        self.words = words
        self._up = self._down = np.ones(1, np.uint64)

    def _word_hashes(self, text: str) -> np.ndarray:
        """A word's hash is a polynomial of its bytes, read off sums over the whole text."""
        letters = np.frombuffer(text.encode().translate(_LOWER), np.uint8)
        if len(letters) >= len(self._up):
            size = 2 * len(letters) + 1
            self._up, self._down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = (letters != 32) & ((letters < 9) | (letters > 13))
        starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[letters] * self._up[: len(letters)], out=sums[1:])
        return _mix((sums[ends] - sums[starts]) * self._down[starts])

    def shingles(self, text: str) -> np.ndarray:
        """Sorted hashes of a text's distinct shingles.

        A-Z count as a-z, and words are what space, tab, line ends and form
        feeds separate.  A text of fewer words is one shingle; one without
        words has none.
        """
        words = self._word_hashes(text)
        if not len(words):
            return words
        size = min(self.words, len(words))
        hashes = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            hashes = _mix(hashes * np.uint64(_BASE) + words[i : i + len(hashes)])
        return np.unique(hashes)


def set_hash(shingles: np.ndarray) -> int | None:
    """One number for a whole set, null for an empty one."""
    if not len(shingles):
        return None
    return int(_mix(_mix(shingles + np.uint64(1)).sum(keepdims=True)).view(np.int64)[0])


def alike_by_sketch(sketches: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all texts whose sketches estimate enough in common, one per text at most.

    ``sketches`` has a text's smallest values in each row, padded with
    ``_NONE``.  The estimate looks at the values up to the smaller of two
    sketches' last ones, all of which both texts' sketches would hold.
    """
    count = len(sketches)
    last = np.where(sketches[:, -1] == _NONE, _NONE - np.uint64(1), sketches[:, -1])
    group, open_ = np.arange(count), np.ones(count, bool)
    links = []
    center = 0
    while True:
        open_[center] = False
        others = np.flatnonzero(open_ & (group != group[center]))
        if len(others):
            own, theirs = sketches[center], sketches[others]
            common = (own[np.minimum(np.searchsorted(own, theirs), own.size - 1)] == theirs) & (
                theirs != _NONE
            )
            common = common.sum(1)
            until = np.minimum(last[others], last[center])
            both = (theirs <= until[:, None]).sum(1) + np.searchsorted(own, until, "right")
            for other in others[common >= _MIN_ESTIMATE * (both - common)].tolist():
                if group[other] != group[center]:
                    group[group == group[other]] = group[center]
                    links.append((center, other))
        left = np.flatnonzero(open_)
        if not len(left) or (group[left] == group[left[0]]).all():
            return links
        # Most texts of a list tend to be in one group; those outside it are looked at next.
        outside = left[group[left] != np.bincount(group[left]).argmax()]
        center = int(outside[0])


def alike_in_full(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of some sets share at least ``percent`` of their union, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    mask = shared[column]
    owner, column = owner[mask], place[column[mask]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None] - common
    return 100 * common.astype(np.float64) >= percent * union.astype(np.float64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document (id, text, text_hash): its set's size, hash and sketch, and the values it is listed under."""

    def sketch(batches) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in small_batches(batches):
            sets = [shingler.shingles(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_hash(s) for s in sets], pa.int64()),
                    pa.array([s[:_LISTED].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([s[:SKETCH_SIZE].tobytes() for s in sets], pa.binary()),
                ],
                names=["id", "text_hash", "n_shingles", "node", "listed", "sketch"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        sketch,
        f"id {id_type}, text_hash long, n_shingles long, node long, listed array<long>, sketch binary",
    )


def _sizes(members: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """The number of members per group, and of the blocks it needs."""
    sizes = members.groupBy(*keys).agg(F.count("*").alias("size"))
    return sizes.withColumn("blocks", 1 + F.floor(F.col("size") / block_size))


def _in_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Each member once per pair of its own block with a block of its group.

    ``first`` and ``second`` are the numbers of the two.  Any two members of a
    group meet in some pair.
    """
    own = F.pmod("node", "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    sized = members.join(_sizes(members, ["group"], block_size).where("size > 1"), "group")
    return sized.select("group", "node", own.alias("own"), other.alias("other")).select(
        "group", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "node"
    )


def _between_parts(members: DataFrame, block_size: int) -> DataFrame:
    """Members of groups in several ``part``s, so that those of different parts meet.

    A large part has blocks of its own, which meet those of other parts but not each
    other.  Small parts share blocks.
    """
    parts = _sizes(members, ["group", "part"], block_size)
    is_large = F.col("size") >= block_size
    small = F.sum(F.when(~is_large, F.col("size")).otherwise(0)).alias("small")
    several = parts.groupBy("group").agg(F.count("*").alias("parts"), small).where("parts > 1")
    shared = F.pmod(F.xxhash64("part"), 1 + F.floor(F.col("small") / block_size))
    placed = (
        members.join(parts.join(several, "group"), ["group", "part"])
        .withColumn("block", F.when(is_large, F.pmod("node", "blocks")).otherwise(shared))
        .select("group", "node", F.when(is_large, F.col("part")).alias("large"), "block")
    )
    block = F.struct("large", "block")
    blocks = placed.select("group", block.alias("one")).distinct()
    others = blocks.withColumnRenamed("one", "two")
    same_part = F.coalesce(F.col("one.large") == F.col("two.large"), F.lit(False))
    pairs = blocks.join(others, "group").where((F.col("one") <= F.col("two")) & ~same_part)
    sides = pairs.select(
        "group",
        F.xxhash64("one", "two").alias("first"),
        F.explode(F.array_distinct(F.array("one", "two"))).alias("own"),
    )
    same_block = (F.col("own.block") == F.col("block")) & F.col("own.large").eqNullSafe(F.col("large"))
    return sides.join(placed, (sides["group"] == placed["group"]) & same_block).select(
        sides["group"], "first", F.lit(0).cast("long").alias("second"), "node"
    )


def _links_within(members: DataFrame, data_of, block_size: int, link) -> DataFrame:
    """Links (a, b) that join all members of each group that ``link`` finds alike.

    ``members`` has ``group`` and ``node``, and ``data_of`` gives what is compared as
    ``data``, for all nodes or for those of a table.
    Groups of up to ``block_size`` are compared at once.  In larger ones, members
    are first linked within blocks, and then one of each linked part with the
    others.  Only where several parts are left do their members meet, so the
    copies of a group that hangs together grow with its size alone.
    """
    keys = ["group", "first", "second"]

    def compared(placed: DataFrame, data: DataFrame) -> DataFrame:
        dealt = placed.join(data, "node").select(*keys, "node", "data").repartition(*keys)
        # In order of nodes, a group's links mostly lead to its smallest, where components end up.
        return dealt.sortWithinPartitions(*keys, "node").mapInArrow(link, "a long, b long")

    sizes = _sizes(members, ["group"], block_size).where("size > 1")
    own = F.pmod("node", "blocks").alias("first")
    zero = F.lit(0).cast("long").alias("second")
    own_blocks = members.join(sizes, "group").select("group", own, zero, "node")
    links = written(compared(own_blocks, data_of()), "block-links")
    large = written(
        members.join(sizes.where("blocks > 1").select("group"), "group").select("group", "node"), "large-groups"
    )
    if large.isEmpty():
        return links
    for meet in (_in_block_pairs, _between_parts):
        parts = connected_components(links.join(large.select(F.col("node").alias("a")).distinct(), "a"))
        in_parts = large.join(parts, "node", "left").select(
            "group", "node", F.coalesce("component", "node").alias("part")
        )
        if meet is _in_block_pairs:
            in_parts = in_parts.groupBy("group", "part").agg(F.min("node").alias("node"))
        met = written(meet(in_parts, block_size), "block-pairs")
        if not met.isEmpty():
            data = data_of(met.select("node").distinct())
            links = written(links.unionByName(compared(met, data)), "block-links")
    return links


def _coarse_links(sketches: DataFrame) -> DataFrame:
    """Links between nodes that join all texts with much in common by their sketches."""
    texts = (
        sketches.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.any_value("listed").alias("listed"), F.any_value("sketch").alias("sketch"))
    )
    listed = texts.select("node", "listed", F.posexplode("listed").alias("at", "value")).select(
        "node", "value", F.slice("listed", F.col("at") + 2, F.lit(_NEXT_VALUES)).alias("following")
    )
    lengths = listed.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    lists = F.when(F.col("length") <= _LONG_LIST, F.array("value")).otherwise(
        F.transform("following", lambda x: F.xxhash64("value", x))
    )
    members = written(
        listed.join(lengths, "value").select(F.explode(lists).alias("group"), "node"), "lists"
    )

    def link(batches) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, keys=3):
            if run.num_rows > 1:
                nodes = run.column("node").to_numpy()
                sketches = np.full((len(nodes), SKETCH_SIZE), _NONE)
                for row, values in enumerate(run.column("data").to_pylist()):
                    sketches[row, : len(values) // 8] = np.frombuffer(values, np.uint64)
                if links := np.array(alike_by_sketch(sketches), np.int64).reshape(-1, 2).T.tolist():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[side]) for side in links], names=["a", "b"]
                    )

    def sketches_of(nodes: DataFrame | None = None) -> DataFrame:
        wanted = texts if nodes is None else texts.join(nodes, "node", "left_semi")
        return wanted.select("node", F.col("sketch").alias("data"))

    return _links_within(members, sketches_of, _BLOCK_SKETCHES, link)


def _exact_links(docs: DataFrame, sketches: DataFrame, coarse: DataFrame, words: int, percent: int):
    """Links that join all texts of coarse groups whose full sets are similar enough."""
    holders = sketches.join(coarse, "node").groupBy("node").agg(F.min("id").alias("holder"))
    def full_sets(batches) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in small_batches(batches):
            sets = [shingler.shingles(text) for text in texts_of(batch)]
            # Where an id is repeated, another text may have come along.
            right = [set_hash(s) == n for s, n in zip(sets, batch.column(0).to_pylist())]
            whole = pa.array([s.tobytes() for s in sets], pa.binary())
            yield batch.set_column(1, "data", whole).filter(pa.array(right, pa.bool_()))

    def sets_of(nodes: DataFrame | None = None) -> DataFrame:
        wanted = holders if nodes is None else holders.join(nodes, "node", "left_semi")
        found = docs.join(wanted, docs["id"].eqNullSafe(wanted["holder"])).select("node", "text")
        return found.mapInArrow(full_sets, "node long, data binary")

    def compare(batches) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, keys=3):
            nodes = run.column("node").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in run.column("data").to_pylist()]
            heads, _ = group_heads(alike_in_full(sets, percent))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[heads])], names=["a", "b"]
            )

    members = coarse.select(F.col("component").alias("group"), "node")
    return _links_within(members, sets_of, _BLOCK_TEXTS, compare)


def _grouped(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Per document its id, ``text_hash``, ``n_shingles``, ``component`` and ``component_id``."""
    if percent < 80:
        raise ValueError("sketches find texts that share at least 80 percent")
    docs = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    sketches = written(_sketches(docs, words), "sketches")
    coarse = written(connected_components(_coarse_links(sketches)), "coarse-groups")
    links = _exact_links(docs, sketches, coarse, words, percent)
    return smallest_ids(sketches.select("id", "text_hash", "node", "n_shingles"), links)


def link_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups of whole texts that share at least ``percent`` of their word shingles.

    Returns one row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own).
    Null texts and texts without words have no shingles and link with nothing.
    Repeated rows stay repeated, rows without an id are kept if their group has
    no id at all, and other columns are left out.  ``percent`` must be 80 or
    more, which the sketches are made for.
    """
    return _grouped(docs, words, percent, id_column, text_column).select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id.

    Ids may repeat or be missing: one text of each group stays, and of rows
    that agree in id and text, one.
    """
    grouped = _grouped(docs, 5, 80, id_column, text_column)
    # Texts without words have no component; each of them is a group.
    alone = F.when(F.col("component").isNull(), F.col("text_hash"))
    kept = (
        grouped.where(F.col("id").eqNullSafe(F.col("component_id")))
        .groupBy("component", alone, F.col("id").alias("_kept"))
        .agg(F.min("text_hash").alias("_kept_hash"))
        .select("_kept", "_kept_hash")
    )
    same = F.col(id_column).eqNullSafe(F.col("_kept")) & (F.col("_text_hash") == F.col("_kept_hash"))
    return (
        docs.withColumn("_text_hash", F.xxhash64(text_column))
        .join(kept, same, "left_semi")
        .dropDuplicates([id_column, "_text_hash"])
        .select(docs.columns)
    )
