"""Single pipeline steps run over the input tables, one operator each.

Useful for checking one rule in isolation on real data: each function applies one
operator (parse, derive, filter, dedup, group, count, sort, encode, land, read) to
the tables exactly as the full jobs do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import decode_event, encode_json, lenient_double
from silverline.functions.calendar import local_micros
from silverline.functions.json import EVENT_SCHEMA_DDL
from silverline.layout import join_path
from silverline.operators import (
    count_by_value,
    deduplicate,
    derive,
    flatten,
    keep_positive,
    stamp,
    summarize,
)
from silverline.plans import events, orders, tables
from silverline.plans.ingest import snapshot_table
from silverline.plans.jobs import bronze_events_frame, scratch_lake, silver_orders_frame
from silverline.plans.lake_jobs import AVAILABLE_NOW
from silverline.sinks.files import write_counted, write_layer
from silverline.sources.layers import read_landed, read_layer
from silverline.streaming.bronze import StreamTarget, land_events, run_to_end


def derived_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source order with ``order_date`` as a date and ``amount`` as a double."""
    return derive(tables.orders(spark, tables_dir), {
        "order_date": F.col("order_date").cast("date"),
        "amount": lenient_double(F.col("amount")),
    })


def positive_amount_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source orders whose parsed amount is greater than zero (NaN included)."""
    return keep_positive(derived_orders(spark, tables_dir), "amount")


def order_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source order's id, its order time and the calendar day of that time."""
    src = tables.orders(spark, tables_dir)
    return src.select("order_id", "order_date", F.col("order_date").cast("date").alias("order_day"))


def parsed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct amount text with the double it parses to (null when it does not)."""
    src = tables.orders(spark, tables_dir).select("amount").distinct()
    return src.select(F.col("amount").alias("amount_text"),
                      lenient_double(F.col("amount")).alias("amount"))


def orders_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One source row per order_id (null ids count as one), the smallest copy kept."""
    return deduplicate(tables.orders(spark, tables_dir), ["order_id"])


def stamped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source orders stamped with one processing instant for the whole run."""
    at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return stamp(tables.orders(spark, tables_dir), at=at)


def revenue_by_day_and_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and non-null count grouped by two keys over silver orders."""
    return summarize(silver_orders_frame(spark, tables_dir), ["order_date", "status"], {
        "total_revenue": F.sum("amount"), "total_orders": F.count("order_id")})


def action_counts_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count column per listed action value, per product, over bronze events."""
    return summarize(bronze_events_frame(spark, tables_dir), ["product_id"],
                     count_by_value("action", events.ENGAGEMENT_ACTIONS))


def sorted_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily sales in presentation order: day ascending (nulls first), then status."""
    return orders.daily_sales(silver_orders_frame(spark, tables_dir)).orderBy(
        F.col("order_date").asc_nulls_first(), F.col("status").asc_nulls_first())


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into the event struct and flattened to columns."""
    records = tables.records(spark, tables_dir)
    return flatten(records.select(decode_event(F.col("value")).alias("event")), "event")


def reencoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze events encoded as JSON messages and decoded again (an exact round trip)."""
    bronze = bronze_events_frame(spark, tables_dir)
    messages = bronze.select(encode_json(*bronze.columns).alias("value"))
    return flatten(messages.select(decode_event(F.col("value")).alias("event")), "event")


def snapshot_glob_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the orders table into bronze, then read the layer by its ``*.parquet`` glob."""
    lake = scratch_lake(spark, "glob_scan")
    snapshot_table(spark, tables.source_database(tables_dir), tables.ORDERS_TABLE,
                   lake.bronze_root(), "retail/orders/")
    return read_layer(spark, join_path(lake.bronze("orders"), "*.parquet"))


def silver_overwritten_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite silver orders twice; the table holds only the second write."""
    lake = scratch_lake(spark, "overwrite")
    for _ in range(2):
        write_layer(orders.clean_orders(tables.orders(spark, tables_dir)), lake.silver("orders"))
    return read_layer(spark, lake.silver("orders"))


def landed_events_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into bronze, then batch-read only what the sink committed."""
    lake = scratch_lake(spark, "landed_scan")
    target = StreamTarget.in_lake(lake, "bronze", "events_stream")
    run_to_end(land_events(spark, tables.topic(tables_dir), target, AVAILABLE_NOW))
    return read_landed(spark, target.sink, EVENT_SCHEMA_DDL)


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot both shop tables into bronze and report the rows each write observed."""
    lake = scratch_lake(spark, "row_counts")
    database = tables.source_database(tables_dir)
    counts = [(name, snapshot_table(spark, database, name, lake.bronze_root(), f"retail/{name}/"))
              for name in (tables.ORDERS_TABLE, tables.USERS_TABLE)]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def microsecond_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and event times written to a layer and read back, with their microseconds."""
    lake = scratch_lake(spark, "micros")
    write_counted(tables.orders(spark, tables_dir).select("order_id", "order_date"),
                  lake.bronze("order_times"))
    write_counted(bronze_events_frame(spark, tables_dir).select("event_id", "timestamp"),
                  lake.bronze("event_times"))
    order_times = read_layer(spark, lake.bronze("order_times"))
    event_times = read_layer(spark, lake.bronze("event_times"))
    orders_part = order_times.select(F.lit("order").alias("source"),
                                     F.col("order_id").cast("string").alias("id"),
                                     local_micros(F.col("order_date")).alias("micros"))
    events_part = event_times.select(F.lit("event").alias("source"), F.col("event_id").alias("id"),
                                     F.unix_micros("timestamp").alias("micros"))
    return orders_part.unionByName(events_part)
