"""Frequent items in one bounded-memory pass, by Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, support: float, tolerance: float) -> DataFrame:
    """Items of an integer ``column`` with at least ``support`` of all non-null rows.

    Returns ``item``, ``estimate`` (never below the exact count and at most ``tolerance`` x
    total above it) and ``total``. Every item at or above ``support`` is returned, and none
    below ``support - tolerance``.
    """
    # The sketch errs by at most 3.5 / (4 / 3 x tracked) of all rows.
    tracked = math.ceil(4 / tolerance)
    most = min(tracked, math.ceil(1 / max(support - tolerance, 1 / tracked)))
    values = df.select(F.col(column).cast("long").alias("item")).where(F.col("item").isNotNull())
    found = values.agg(F.count(F.lit(1)).alias("total"),
                       F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"))
    return found.select("total", F.inline("top").alias("item", "estimate")) \
        .where(F.col("estimate") >= support * F.col("total")) \
        .select("item", F.col("estimate").cast("double").alias("estimate"), "total")
