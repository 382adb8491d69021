"""Expose a lake's tables to SQL users as temporary views.

After ``register_lake_views(spark, lake)`` analysts can query the layers with
``spark.sql("SELECT ... FROM gold_daily_sales ...")``; only tables that exist are
registered, and the bronze event log is read through its commit log.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from silverline.functions.json import EVENT_SCHEMA_DDL
from silverline.layout import Lake, join_path
from silverline.sources.layers import LayerMissing, read_landed, read_layer


def register_lake_views(spark: SparkSession, lake: Lake) -> list[str]:
    """Create or replace one temporary view per existing lake table; return their names."""
    tables = {
        "bronze_orders": lambda: read_layer(spark, join_path(lake.bronze("orders"), "*.parquet")),
        "bronze_events": lambda: read_landed(spark, lake.bronze("events_stream"), EVENT_SCHEMA_DDL),
        "silver_orders": lambda: read_layer(spark, lake.silver("orders")),
        "silver_events": lambda: read_layer(spark, lake.silver("events")),
        "gold_daily_sales": lambda: read_layer(spark, lake.gold("daily_sales")),
        "gold_product_engagement": lambda: read_layer(spark, lake.gold("product_engagement")),
    }
    registered = []
    for name, load in tables.items():
        try:
            load().createOrReplaceTempView(name)
        except LayerMissing:
            continue
        registered.append(name)
    return registered
