"""Near-duplicate vectors by a forest of random-projection trees.

Every tree halves the vectors level by level along random directions, at medians taken from
a bounded sample; vectors close to a cut go to both sides. Vectors are compared exactly, in
double precision, with those that share a leaf in any tree, and linked vectors are united.
Links are then counted by comparing all vectors of a united class. Leaves and classes too
large for one task are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import materialise
from silverline.llm.components import connected_components

SAMPLE = 20_000   # vectors that the cuts are placed on
LEAF = 400        # vectors that a leaf holds on average
BLOCK = 2_000     # vectors that a task compares with as many others
TREES = 8
SPILL = 0.02      # distance from a cut within which a vector goes to both sides


@dataclass(frozen=True)
class Forest:
    """Directions by tree and level, and by tree the cuts in heap order (root first)."""

    directions: np.ndarray
    cuts: np.ndarray
    spill: float

    def leaves(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each tree: its number, row numbers and the leaf of each (rows can repeat)."""
        for tree, directions in enumerate(self.directions):
            along = vectors @ directions.T
            rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level in range(len(directions)):
                past = along[rows, level] - self.cuts[tree, nodes]
                left, right = past < self.spill, past >= -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
            yield tree, rows, nodes


def plant_forest(sample: np.ndarray, total: int, trees: int = TREES, leaf: int = LEAF,
                 spill: float = SPILL, seed: int = 0) -> Forest:
    """Place the cuts of ``trees`` trees for ``total`` unit vectors that resemble ``sample``.

    A node that too few sampled vectors reach is cut at its tree's median for the level.
    """
    draw = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / leaf))))
    directions = draw.standard_normal((trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts = np.zeros((trees, 2 ** depth - 1))
    for tree in range(trees):
        along, node = sample @ directions[tree].T, np.zeros(len(sample), np.int64)
        for level in range(depth):
            first = 2 ** level - 1
            cuts[tree, first:2 * first + 1] = np.median(along[:, level])
            order = np.argsort(node, kind="stable")
            ends = np.flatnonzero(np.diff(node[order])) + 1
            for members in np.split(order, ends):
                if len(members) >= 8:
                    cuts[tree, node[members[0]]] = np.median(along[members, level])
            node = 2 * node + 1 + (along[:, level] >= cuts[tree, node])
    return Forest(directions, cuts, spill)


def in_blocks(rows: DataFrame, group: str, block: int = BLOCK) -> DataFrame:
    """Deal each group's rows to pairs of blocks, so that any two rows of it meet in one.

    Adds ``pair`` (numbers the pair), ``side`` (0 or 1, for its two blocks; a block paired
    with itself has only side 0) and keeps a group of up to ``block`` rows in one piece.
    """
    large = materialise(rows.groupBy(group).count().where(F.col("count") > block), "large-groups") \
        .select(group, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    cut = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("vector_id"), F.col("blocks")).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumns({
        "pair": F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"),
        "side": (F.col("own") > F.col("other")).cast("int")}).drop("blocks", "own", "other")


def _sides(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]:
    vectors, ids = np.stack(block["vector"].to_numpy()), block["vector_id"].to_numpy()
    side = block["side"].to_numpy() == 1
    if side.any():
        return vectors[~side], ids[~side], vectors[side], ids[side], False
    return vectors, ids, vectors, ids, True


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95, trees: int = TREES,
                    leaf: int = LEAF, spill: float = SPILL, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when a tree brings them together and their cosine is at least
    ``threshold``; ``component_id`` is the smallest id reachable over links. Vectors that
    are null, zero, of another length than most, or hold null or non-finite components link
    with nothing. Rows that share an id are told apart and counted one by one; rows with a
    null id link but name no component unless all of theirs are null. Extra columns are
    ignored.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(finite, F.col("embedding")).alias("embedding"))
    sizes = rows.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sound = rows.where(F.size("embedding") == common["size"])
    # Equal vectors always link, so one of them stands for all.
    distinct = materialise(
        sound.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("vector_id", F.monotonically_increasing_id()), "vectors")
    vectors = distinct.select("vector_id", F.col("embedding").cast("array<double>").alias("vector"), "copies")
    total = distinct.count()
    share = min(1.0, SAMPLE / total)
    chosen = F.pmod(F.xxhash64("vector_id"), F.lit(1_000_000)) < share * 1_000_000
    sampled = np.array(vectors.where(chosen).select("vector").toPandas()["vector"].to_list()) \
        .reshape(-1, common["size"])
    forest = spark.sparkContext.broadcast(plant_forest(_unit(sampled), total, trees, leaf, spill))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            unit, ids = _unit(np.stack(batch["vector"].to_numpy())), batch["vector_id"].to_numpy()
            for tree, members, nodes in forest.value.leaves(unit):
                yield pd.DataFrame({"leaf": nodes * trees + tree, "vector_id": ids[members],
                                    "vector": list(unit[members])})

    def links(leaf_block: pd.DataFrame) -> pd.DataFrame:
        a, a_ids, b, b_ids, same = _sides(leaf_block)
        member, root = _united(a @ b.T >= threshold, same)
        ids = a_ids if same else np.concatenate([a_ids, b_ids])
        return pd.DataFrame({"a": ids[member], "b": ids[root]})

    dealt = vectors.mapInPandas(deal, "leaf long, vector_id long, vector array<double>")
    found = in_blocks(dealt, "leaf", block).groupBy("leaf", "pair").applyInPandas(links, "a long, b long")
    united = materialise(connected_components(found.distinct()), "components")

    def count(class_block: pd.DataFrame) -> pd.DataFrame:
        a, a_ids, b, b_ids, same = _sides(class_block.assign(vector=list(_unit(np.stack(class_block["vector"])))))
        copies = class_block["copies"].to_numpy()
        side = class_block["side"].to_numpy() == 1
        near = (a @ b.T >= threshold).astype(np.float64)
        if same:
            np.fill_diagonal(near, 0)
            return pd.DataFrame({"vector_id": a_ids, "others": (near @ copies).astype(np.int64)})
        return pd.DataFrame({"vector_id": np.concatenate([a_ids, b_ids]), "others": np.concatenate(
            [near @ copies[side], copies[~side] @ near]).astype(np.int64)})

    members = vectors.join(united.withColumnRenamed("node", "vector_id"), "vector_id")
    counted = in_blocks(members, "component", block) \
        .groupBy("component", "pair").applyInPandas(count, "vector_id long, others long") \
        .groupBy("vector_id").agg(F.sum("others").alias("others"))
    classes = distinct.join(united.withColumnRenamed("node", "vector_id"), "vector_id", "left") \
        .withColumn("component", F.coalesce("component", "vector_id"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = classes.join(smallest, "component").join(counted, "vector_id", "left") \
        .select("embedding", "component_id",
                (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(materialise(known, "classes"), "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length one; divided by the largest component first, so squares can't overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _united(near: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Members and smallest members of the classes that a block's links unite.

    ``near`` says which rows link with which columns. Columns are numbered after the rows,
    unless both are the ``same`` vectors.
    """
    height = near.shape[0]
    rows = np.flatnonzero(near.sum(1) > same)
    columns = np.flatnonzero(near.sum(0) > same)
    if not len(rows):
        return rows, rows
    near = near[np.ix_(rows, columns)]
    first = 0 if same else height
    by_row, by_column = rows.copy(), columns + first
    highest = height + first + len(columns) + int(columns[-1])
    while True:
        to_row = np.minimum(by_row, np.where(near, by_column, highest).min(1))
        to_column = np.minimum(by_column, np.where(near, to_row[:, None], highest).min(0))
        if same:
            to_row = to_column
        if np.array_equal(to_row, by_row) and np.array_equal(to_column, by_column):
            break
        by_row, by_column = to_row, to_column
    members = rows if same else np.concatenate([rows, columns + first])
    roots = by_row if same else np.concatenate([by_row, by_column])
    return members[members != roots], roots[members != roots]
