"""Approximate reports: bounded-memory estimates that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators.sketches import frequent_items


def approx_product_reach(silver_events: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null users per product (0 when there are none).

    A sketch has up to ``2 ** log_buckets`` buckets and grows with the users it has seen,
    so rarely seen products stay small.
    """
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets))
    return silver_events.groupBy("product_id").agg(users.cast("double").alias("reach"))


def approx_daily_amount_quantiles(silver_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact count and approximate 50th/90th/99th percentile of finite amounts.

    ``percentile_approx`` returns values present in the data, with a rank error of at
    most ``n / accuracy``.
    """
    finite = silver_orders.where(F.col("order_date").isNotNull() & F.col("amount").isNotNull()
                                 & ~F.isnan("amount") & (F.abs("amount") != float("inf")))
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_day = finite.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return per_day.select("order_date", "n", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_products(silver_events: DataFrame, support: float = 0.01,
                          tolerance: float = 0.001) -> DataFrame:
    """Products with at least ``support`` of all views, by a one-pass frequent-items sketch."""
    views = silver_events.where((F.col("action") == "view_item") & F.col("product_id").isNotNull())
    found = frequent_items(views, "product_id", support, tolerance)
    return found.select(F.col("item").cast("int").alias("product_id"),
                        F.col("estimate").alias("views_estimate"),
                        (F.col("estimate") / F.col("total")).alias("share"))
