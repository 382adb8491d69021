"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints that differ in few bits are found without comparing all of them. The upper
nodes of the index are masked patterns: with the 64 bits in eight bytes, two fingerprints
at most ``k`` bits apart agree on all but some ``k`` bytes, so they meet under one of the
C(8, k) masks. Below such a node, fingerprints stand in Gray order, where neighbours share
most bits, under a binary tree whose nodes keep the bits their members share. Two branches
are compared only while the shared bits in which they differ number at most ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from silverline.llm.common import checked_broadcast, materialise
from silverline.llm.components import connected_components
from silverline.llm.memory import tidy

_AT_ONCE = 65_536  # shingles whose bits are counted together


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over runs of ``shingle`` words, A-Z lower-cased, repeats included.

    Words are separated by ASCII white space. A text of fewer words is one run; without any
    word, or for null, the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[at:] for at in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        part = hashes[at:at + _AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the order of the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(groups: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of one group whose fingerprints differ in at most ``bits`` bits.

    Rows must be sorted by group, and by Gray rank within it.
    """
    levels = [(prints, ~prints, groups, groups)]  # bits all members have set, or unset; group range
    while len(levels[-1][0]) > 1:
        ones, zeros, low, high = levels[-1]
        if len(ones) % 2:
            ones, zeros, low, high = (np.append(x, x[-1]) for x in (ones, zeros, low, high))
        levels.append((ones[::2] & ones[1::2], zeros[::2] & zeros[1::2], low[::2], high[1::2]))
    a = b = np.zeros(min(1, len(prints)), np.int64)
    for ones, zeros, low, high in reversed(levels[:-1]):
        same = a == b
        a, b = (np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a[~same] + 1]),
                np.concatenate([2 * b, 2 * b + 1, 2 * b + 1, 2 * b[~same]]))
        there = b < len(ones)
        a, b = a[there], b[there]
        apart = (ones[a] & zeros[b]) | (zeros[a] & ones[b])
        near = (high[a] >= low[b]) & (np.bitwise_count(apart) <= bits)
        a, b = a[near], b[near]
    pairs = (a < b) & (groups[a] == groups[b])
    return a[pairs], b[pairs]


def _masks(bits: int) -> list[int]:
    """Masks that keep all but ``bits`` of the eight bytes."""
    return [(1 << 64) - 1 - sum(0xFF << 8 * byte for byte in free)
            for free in combinations(range(8), bits)]


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """All pairs of distinct fingerprints (signed longs in ``fingerprint``) up to ``bits`` apart.

    A mask leaves ``8 * bits`` bits free, which bounds the fingerprints that can meet under
    one pattern, however many documents share them.
    """
    if not 0 < bits < 8:
        raise ValueError("bits must be between 1 and 7")
    masks = _masks(bits)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    upper = F.explode(F.array(*(
        F.struct(F.lit(number).alias("mask"), F.col("fingerprint").bitwiseAND(mask).alias("pattern"))
        for number, mask in enumerate(signed))))
    nodes = prints.select("fingerprint", upper.alias("node")).select("node.*", "fingerprint")
    nodes = nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    keep = np.array(masks, np.uint64)

    @tidy
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in chain_end(batches):
            if batch is None:
                mask, found = rest
                whole = len(mask)
            else:
                mask = np.concatenate([rest[0], batch["mask"].to_numpy().astype(np.int64)])
                found = np.concatenate([rest[1], batch["fingerprint"].to_numpy().view(np.uint64)])
                if not len(mask):
                    continue
                last = (mask == mask[-1]) & (found & keep[mask] == found[-1] & keep[mask[-1]])
                whole = len(mask) - int(last.sum())  # the last node may go on in the next batch
            rest = (mask[whole:], found[whole:])
            mask, found = mask[:whole], found[:whole]
            if len(mask) < 2:
                continue
            pattern = found & keep[mask]
            new = np.append(True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1]))
            group = np.cumsum(new)
            shared = np.bincount(group)[group] > 1
            group, found = group[shared], found[shared]
            order = np.lexsort((gray_rank(found), group))
            group, found = group[order], found[order]
            a, b = close_pairs(group, found, bits)
            yield pd.DataFrame({"a": found[a].view(np.int64), "b": found[b].view(np.int64)})

    return nodes.mapInPandas(link, "a long, b long").distinct()


def chain_end(batches: Iterator) -> Iterator:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Null and empty texts have fingerprint zero and link like any other. Rows with a null id
    keep it and still link others; a component without any id has a null one. Repeated
    rows stay, and extra columns are ignored.
    """
    prints, classes = _classes(docs, shingle, bits)
    return prints.join(classes, "fingerprint") \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest id.

    All columns stay. Rows without an id only stay if no near-duplicate has one. Repeated rows of
    a kept id come once for each text they have.
    """
    # Rows without an id get a number beyond all ids, the same for equal texts.
    number = F.coalesce("doc_id", (1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2))
    numbered = docs.withColumn("__number", number)
    prints, classes = _classes(numbered.select(F.col("__number").alias("doc_id"), "text"), shingle, bits)
    ids = materialise(prints.join(classes, "fingerprint").groupBy(F.col("doc_id").alias("__number")).agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"),
        F.count(F.lit(1)).alias("rows")).where("not first or rows > 1"), "dropped")
    kept = numbered.join(checked_broadcast(ids.where("not first").select("__number")), "__number", "left_anti")
    repeated = checked_broadcast(ids.where("first").select("__number"))
    return kept.join(repeated, "__number", "left_anti").unionByName(
        kept.join(repeated, "__number", "left_semi").dropDuplicates(["__number", "text"])).select(docs.columns)


def _classes(docs: DataFrame, shingle: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Each document's fingerprint, and each fingerprint's smallest linked id."""
    @tidy
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = np.fromiter((simhash(text.as_py(), shingle) for text in texts), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    prints = materialise(docs.select("doc_id", "text").mapInArrow(
        hashes, "doc_id long, fingerprint long"), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(first, bits))
    known = first.join(components, first.fingerprint == components.node, "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints, materialise(known.join(smallest, "component").select("fingerprint", "component_id"), "classes")
