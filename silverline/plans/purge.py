"""Removing the data of deleted accounts from every layer.

Bronze is purged first: order snapshots are replaced, and the event log gets a new version
without the accounts' rows, so that its stream can go on. Silver, gold and the warehouse are then
rebuilt from it. Orders and events of unknown users stay, as do rows without a user.

Files that a purge replaces are no longer read but still there. Where they must go at once,
remove them once no reader uses them: the log's older versions and the stream files that
``LogState.covered`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import fs
from silverline.functions.json import EVENT_SCHEMA_DDL
from silverline.layout import Lake, join_path
from silverline.plans.refresh import refresh
from silverline.session import shared_scratch_dir
from silverline.sinks.compaction import rewrite_log
from silverline.sinks.files import write_counted
from silverline.sinks.warehouse import Warehouse
from silverline.sources.layers import read_landed, read_layer


def deleted_accounts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """``user_id`` of every account that the current snapshot no longer has."""
    return previous.select("user_id").distinct().join(current.select("user_id"), "user_id", "left_anti")


def _of_accounts(rows: DataFrame, accounts: DataFrame, name: str) -> DataFrame:
    """How many rows each account has. Rows are added up by user before they are joined."""
    return rows.groupBy(F.col("user_id").cast("long").alias("user_id")).agg(F.count(F.lit(1)).alias(name)) \
        .join(accounts, "user_id", "left_semi")


def _without(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    return rows.join(accounts.select(F.col("user_id").alias("_deleted")), F.col("user_id") == F.col("_deleted"), "left_anti")


def purge_accounts(spark: SparkSession, lake: Lake, accounts: DataFrame, receipts: str,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Remove the accounts' rows from all layers; one row per account with what was removed.

    ``accounts`` has distinct ids in ``user_id``. The receipt is written to ``receipts``, a new
    folder outside the layers, before anything is removed. A second purge removes nothing.
    """
    shared_scratch_dir(spark)
    log, folder = lake.bronze("events_stream"), lake.bronze("orders")
    snapshots = [join_path(folder, name) for name in fs.list_names(spark, folder) if name.endswith(".parquet")]
    orders = read_layer(spark, join_path(folder, "*.parquet"))
    events = read_landed(spark, log, EVENT_SCHEMA_DDL)
    accounts = accounts.select("user_id").checkpoint()
    counted = accounts.join(_of_accounts(orders, accounts, "order_rows"), "user_id", "left") \
        .join(_of_accounts(events, accounts, "event_rows"), "user_id", "left")
    counted.select("user_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("order_rows", "event_rows"))) \
        .write.mode("errorifexists").parquet(receipts)
    receipt = read_layer(spark, receipts)
    removed = receipt.agg(F.sum("order_rows").alias("orders"), F.sum("event_rows").alias("events")).first()
    if removed["orders"]:
        for snapshot in snapshots:
            # A folder can't be overwritten while it is read.
            write_counted(_without(read_layer(spark, snapshot), accounts).checkpoint(), snapshot)
    if removed["events"]:
        rewrite_log(spark, log, EVENT_SCHEMA_DDL, change=lambda rows: _without(rows, accounts))
    refresh(spark, lake, warehouse)
    return receipt
