"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Global sort (range shuffle). Ascending puts nulls first, descending nulls last."""
    return df.orderBy(*order)


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps only its own best ``k``
    rows, so only ``k`` rows per task ever move.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows of every group, numbered 1..k without gaps.

    Uses ``row_number() <= k``, which Spark plans with a ``WindowGroupLimit`` before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= k)
