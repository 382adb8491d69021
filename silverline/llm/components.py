"""Connected components of an edge table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import materialise


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("other").alias("root")) \
        .select("node", F.least("node", "root").alias("root"))


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    pairs = links.select("node", F.col("root").alias("other")) \
        .union(links.select("root", "node"))
    return pairs.join(_smallest(pairs), "node").where("other > node") \
        .select(F.col("other").alias("node"), "root").distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    pairs = links.select("node", F.col("root").alias("other"))
    roots = _smallest(pairs)
    moved = pairs.join(roots, "node").where("other > root").select(F.col("other").alias("node"), "root")
    return moved.union(roots).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every linked node.

    ``edges`` has two columns of longs; self-links and repeated links do no harm. Rounds
    alternate between hooking all neighbours of a node and hooking only its smaller ones
    to the smallest, until every component is a star (a number of rounds that grows with
    the logarithm of its size). Each round is written to the shared folder.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")) \
        .where("node <> root").distinct()
    links = materialise(links, "links")
    before = _signature(links)
    while True:
        links = materialise(_hook_smaller(_hook_larger(links)), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("root").alias("component")) \
        .union(links.select("root", "root").distinct())
