"""Reproducible shuffled shards: a keyed permutation of row numbers.

A Feistel network permutes the numbers of a power-of-four range; walking its cycles until a
number falls below the row count makes it a permutation of exactly the rows. The permuted
number alone gives a row's shard and slot, so any row's place can be computed, and any
slot's row found, without storing the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import number_rows

ROUNDS = 6


def _scramble(half: np.ndarray, key: int) -> np.ndarray:
    x = half + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    step = 0x9E3779B97F4A7C15
    return [((seed + 1) * step + number * 0xD1B54A32D192ED03) % 2**64 for number in range(ROUNDS)]


def _once(numbers: np.ndarray, half_bits: int, keys: list[int], back: bool) -> np.ndarray:
    bits, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    left, right = numbers >> bits, numbers & mask
    for key in reversed(keys) if back else keys:
        if back:
            left, right = right ^ (_scramble(left, key) & mask), left
        else:
            left, right = right, left ^ (_scramble(right, key) & mask)
    return left << bits | right


def permute(numbers: np.ndarray, total: int, seed: int, back: bool = False) -> np.ndarray:
    """Permute row numbers in [0, total); ``back`` undoes it."""
    half_bits = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    keys = _keys(seed)
    out = _once(numbers.astype(np.uint64), half_bits, keys, back)
    outside = np.flatnonzero(out >= np.uint64(total))
    while len(outside):
        out[outside] = _once(out[outside], half_bits, keys, back)
        outside = outside[out[outside] >= np.uint64(total)]
    return out.astype(np.int64)


def assign_shards(df: DataFrame, key: str, shards: int, seed: int = 0,
                  ties: list[str] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``: the row's place in a seeded shuffle over ``shards``.

    Rows are numbered in the order of ``key`` and ``ties`` (nulls first), so the same rows
    get the same places whatever files they come from; rows equal in all of these are
    interchangeable. Shard sizes differ by at most one and slots run from 0 without gaps.
    ``df`` should be narrow and must not have columns called ``shard`` or ``slot``.
    """
    numbered, total = number_rows(df, key, "__number", ties or [])

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    placed = numbered.withColumn("__place", place("__number"))
    return placed.withColumn("shard", (F.col("__place") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("long")) \
        .drop("__number", "__place")


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Place every document in one of ``shards`` shuffled shards of equal row count.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, null as none, plus 8), the text's
    CRC-32 (of no bytes for null), ``shard`` and ``slot``. Null and repeated ids are placed
    like any other row; extra columns are ignored.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + 8).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    return assign_shards(rows, "doc_id", shards, seed, ["text_crc32", "size"])
