"""Incremental maintenance of silver events and gold daily sales.

* ``merge_new_events``: insert-only merge by ``event_id``. Ids already in silver are
  left untouched (rows, files and ``_processed_at``); each new id is inserted once.
  Only the new rows are appended, so existing files are never rewritten and merging
  the same batch twice inserts nothing the second time.
* ``insert_new_events``: the same merge into a table bucketed by ``event_id``, whose
  history is joined without being shuffled.
* ``upsert_daily_sales``: recompute only the days touched by new orders and replace
  all of those days' (order_date, status) rows in gold, deleting groups that vanished.
  Silver and gold are partitioned by day, so other days are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import fs
from silverline.plans import events, orders
from silverline.session import apply_lake_settings, shared_scratch_dir
from silverline.sinks.bucketed import BucketedTable
from silverline.sinks.daily import DailyTable
from silverline.sinks.files import write_counted
from silverline.sinks.warehouse import Warehouse
from silverline.sources.layers import LayerMissing, read_layer


def without_known_ids(candidates: DataFrame, existing_silver: DataFrame) -> DataFrame:
    """The candidates whose id ``existing_silver`` lacks; null counts as one id.

    Null is looked up apart from the join, which thereby compares plain ids and can use
    the way both sides are partitioned.
    """
    known = existing_silver.select(F.col("event_id").alias("_known"))
    fresh = candidates.join(known, F.col("event_id") == F.col("_known"), "left_anti")
    if not known.where("_known is null").isEmpty():
        fresh = fresh.where("event_id is not null")
    return fresh.select(*existing_silver.columns)


def merge_new_events(spark: SparkSession, silver_path: str, new_bronze: DataFrame,
                     at: dt.datetime | None = None) -> int:
    """Append the events whose ids are not yet in silver; return how many were inserted.

    A table that a stream writes is refused: its readers follow the stream's commit log
    and would never see the appended files.
    """
    apply_lake_settings(spark)
    if fs.exists(spark, f"{silver_path}/_spark_metadata"):
        raise ValueError(f"{silver_path} is written by a stream; merge into a table of its own")
    try:
        existing = read_layer(spark, silver_path)
    except LayerMissing:
        return write_counted(events.clean_events(new_bronze, at=at), silver_path)
    fresh = without_known_ids(events.clean_events(new_bronze, at=at), existing)
    # The anti join reads silver; checkpoint so the append never races its own input.
    shared_scratch_dir(spark)
    staged = fresh.checkpoint()
    staged.write.mode("append").parquet(silver_path)
    return staged.count()


def insert_new_events(spark: SparkSession, silver: BucketedTable, new_bronze: DataFrame,
                      at: dt.datetime | None = None) -> int:
    """Add the events whose ids ``silver`` lacks; return how many were inserted.

    Only the new batch is shuffled, to the buckets of the table. Of the history only the
    ids are read.
    """
    apply_lake_settings(spark)
    fresh = silver.spread(events.clean_events(new_bronze, at=at))
    if silver.exists(spark):
        fresh = without_known_ids(fresh, silver.read(spark))
    # Written apart first, so that the append doesn't read the table it adds to.
    shared_scratch_dir(spark)
    staged = fresh.checkpoint()
    silver.append(staged)
    return staged.count()


def touched_days(new_silver: DataFrame) -> list[dt.date | None]:
    """The order days (null included) of newly arrived silver rows: at most the calendar's."""
    return [row[0] for row in new_silver.select("order_date").distinct().collect()]


def upsert_daily_sales(spark: SparkSession, gold: DailyTable, silver: DailyTable,
                       days: list[dt.date | None], warehouse: Warehouse | None = None,
                       table: str = "gold_daily_sales") -> None:
    """Recompute the given days of gold/daily_sales from silver, and replace the warehouse copy."""
    shared_scratch_dir(spark)
    gold.replace_days(orders.daily_sales(silver.read(spark, days)).checkpoint(), days)
    if warehouse is not None:
        warehouse.publish(daily_sales_table(spark, gold), table)


def daily_sales_table(spark: SparkSession, gold: DailyTable) -> DataFrame:
    """Gold daily sales as stored by day, with the columns in their usual order."""
    return gold.read(spark).select("order_date", "status", "total_revenue", "total_orders")
