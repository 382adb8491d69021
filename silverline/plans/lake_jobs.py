"""Runnable ingest, refresh, publish and streaming jobs over a folder of input tables.

Each job writes under a fresh lake root in the shared scratch folder and returns what
it wrote, read back the way a downstream reader would read it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.layout import Lake, join_path
from silverline.plans import events, orders, tables
from silverline.plans.history import SnapshotHistory
from silverline.plans.ingest import ingest, snapshot_table
from silverline.plans.jobs import (
    bronze_events_frame,
    scratch_lake,
    silver_events_frame,
    silver_orders_frame,
)
from silverline.plans.purge import deleted_accounts, purge_accounts
from silverline.plans.refresh import DAILY_SALES_TABLE, ENGAGEMENT_TABLE, refresh
from silverline.sinks.files import write_counted, write_layer
from silverline.sinks.topic import TopicFolder
from silverline.sinks.warehouse import CatalogWarehouse
from silverline.sources.configs import config_validation
from silverline.sources.database import even_slicing
from silverline.sources.layers import read_landed, read_layer
from silverline.functions.json import EVENT_SCHEMA_DDL
from silverline.streaming.bronze import StreamTarget, land_events, run_to_end
from silverline.streaming.conversions import stream_checkouts_with_views
from silverline.streaming.gold import (
    read_changelog,
    stream_late_event_report,
    stream_product_engagement,
    stream_window_counts,
)
from silverline.streaming.silver import stream_events_with_accounts, stream_silver_events

log = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}


def cores(spark: SparkSession) -> int:
    """State partitions for stateful streams: one per core the application has."""
    return spark.sparkContext.defaultParallelism


def lake_warehouse(lake: Lake) -> CatalogWarehouse:
    """A catalog warehouse whose tables live under the lake's warehouse folder."""
    database = "wh_" + "".join(ch if ch.isalnum() else "_" for ch in lake.root.rsplit("/", 1)[-1])
    return CatalogWarehouse(database=database, location=lake.warehouse())


# ---------------------------------------------------------------- configs and snapshots


def config_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the config folder; warn about empty files and report invalid ones."""
    report = config_validation(tables.configs(spark, tables_dir)).cache()
    for row in report.where(F.col("status").isin("empty", "invalid")).collect():
        log.warning("config %s is %s", row.file_name, row.status)
    return report


def config_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot every table of every database source into bronze; one count per table."""
    lake = scratch_lake(spark, "config_ingest")
    database = tables.source_database(tables_dir)
    return ingest(spark, tables.configs(spark, tables_dir), lambda _conn: database,
                  lake.bronze_root()).drop("connection_id")


def bronze_snapshot_job(spark: SparkSession, tables_dir: str,
                        table: str = tables.ORDERS_TABLE) -> DataFrame:
    """Replace bronze/retail/orders/<table>.parquet with the whole table (run twice)."""
    lake = scratch_lake(spark, "bronze_snapshot")
    database = tables.source_database(tables_dir)
    for _ in range(2):
        rows = snapshot_table(spark, database, table, lake.bronze_root(), "retail/orders/")
        log.info("extracted %d rows from %s", rows, table)
    return read_layer(spark, join_path(lake.bronze_root(), "retail/orders", f"{table}.parquet"))


def partitioned_table_snapshot_job(spark: SparkSession, tables_dir: str,
                                   slices: int = 8) -> DataFrame:
    """Snapshot the orders table in parallel order_id slices; equal to a whole read.

    The slices span the ids that the table has now. Null ids, and rows that arrive
    meanwhile with ids beyond them, land in the first or last slice.
    """
    lake = scratch_lake(spark, "partitioned_snapshot")
    database = tables.source_database(tables_dir)
    slicing = even_slicing(database.read(spark, tables.ORDERS_TABLE), "order_id", slices)
    snapshot_table(spark, database, tables.ORDERS_TABLE, lake.bronze_root(), "retail/orders/",
                   slicing)
    return read_layer(spark, join_path(lake.bronze_root(), "retail/orders",
                                       f"{tables.ORDERS_TABLE}.parquet"))


# ---------------------------------------------------------------- refresh and publish


def stage_bronze(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    """Bronze as the ingest jobs leave it: the orders snapshot and the decoded event log."""
    snapshot_table(spark, tables.source_database(tables_dir), tables.ORDERS_TABLE,
                   lake.bronze_root(), "retail/orders/")
    write_layer(bronze_events_frame(spark, tables_dir), lake.bronze("events_stream"))


def medallion_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest bronze, then rebuild silver and gold and publish gold to the warehouse."""
    lake = scratch_lake(spark, "medallion_refresh")
    stage_bronze(spark, tables_dir, lake)
    return refresh(spark, lake, lake_warehouse(lake))


def silver_events_undeclared_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver events that also carry the message fields that the event schema doesn't declare."""
    lake = scratch_lake(spark, "undeclared_fields")
    write_layer(events.decode_records(tables.records(spark, tables_dir), others="other_fields"),
                lake.bronze("events_stream"))
    write_counted(events.clean_events(read_layer(spark, lake.bronze("events_stream"))), lake.silver("events"))
    return read_layer(spark, lake.silver("events"))


def account_history_job(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """The history of all accounts after the snapshots of two days."""
    history = SnapshotHistory(scratch_lake(spark, "account_history").silver("account_history"), ("user_id",))
    accounts = tables.users(spark, tables_dir)
    history.merge(tables.previous_users(spark, tables_dir), day - dt.timedelta(days=1))
    history.merge(accounts, day)
    return history.read(spark, accounts.schema)


def deleted_account_purge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all layers, then remove the accounts that are gone since the day before."""
    lake = scratch_lake(spark, "account_purge")
    snapshot_table(spark, tables.source_database(tables_dir), tables.ORDERS_TABLE, lake.bronze_root(), "retail/orders/")
    run_to_end(land_events(spark, tables.topic(tables_dir), StreamTarget.in_lake(lake, "bronze", "events_stream"), AVAILABLE_NOW))
    refresh(spark, lake, lake_warehouse(lake))
    gone = deleted_accounts(tables.previous_users(spark, tables_dir), tables.users(spark, tables_dir))
    return purge_accounts(spark, lake, gone, join_path(lake.root, "_receipts", "purge"), lake_warehouse(lake))


def warehouse_publish_daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold daily sales twice (the table is replaced, never appended); read it back."""
    lake = scratch_lake(spark, "publish_daily_sales")
    warehouse = lake_warehouse(lake)
    gold_path = lake.gold("daily_sales")
    write_counted(orders.daily_sales(silver_orders_frame(spark, tables_dir)), gold_path)
    for _ in range(2):
        warehouse.publish(read_layer(spark, gold_path), DAILY_SALES_TABLE)
    return warehouse.read(spark, DAILY_SALES_TABLE)


def warehouse_publish_product_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold product engagement twice; read the warehouse table back."""
    lake = scratch_lake(spark, "publish_engagement")
    warehouse = lake_warehouse(lake)
    gold_path = lake.gold("product_engagement")
    write_counted(events.product_engagement(silver_events_frame(spark, tables_dir)), gold_path)
    for _ in range(2):
        warehouse.publish(read_layer(spark, gold_path), ENGAGEMENT_TABLE)
    return warehouse.read(spark, ENGAGEMENT_TABLE)


def events_topic_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the bronze event log as one JSON message per row; return the messages."""
    lake = scratch_lake(spark, "events_topic_publish")
    write_layer(bronze_events_frame(spark, tables_dir), lake.bronze("events_stream"))
    target = TopicFolder(lake.topic("web_events_replay"), "web_events_replay")
    target.publish(read_layer(spark, lake.bronze("events_stream")))
    return read_layer(spark, target.path).select("key", "value")


# ---------------------------------------------------------------- streams


def stream_to_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every retained record into the bronze event log; read back committed files."""
    lake = scratch_lake(spark, "stream_to_bronze")
    target = StreamTarget.in_lake(lake, "bronze", "events_stream")
    run_to_end(land_events(spark, tables.topic(tables_dir), target, AVAILABLE_NOW))
    return read_landed(spark, target.sink, EVENT_SCHEMA_DDL)


def stream_silver_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep silver events from the topic as a stream; read back the appended rows."""
    lake = scratch_lake(spark, "stream_silver_events")
    target = StreamTarget.in_lake(lake, "silver", "events")
    run_to_end(stream_silver_events(spark, tables.topic(tables_dir), target, AVAILABLE_NOW,
                                    state_partitions=cores(spark)))
    return read_landed(spark, target.sink)


def stream_events_with_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every event with its account's data to silver; stop and start the stream once."""
    lake = scratch_lake(spark, "events_with_accounts")
    target = StreamTarget.in_lake(lake, "silver", "events_with_accounts")
    accounts = tables.users(spark, tables_dir).select("user_id", "email", "signup_date")
    for _ in range(2):
        run_to_end(stream_events_with_accounts(spark, tables.topic(tables_dir), accounts, target, AVAILABLE_NOW))
    return read_landed(spark, target.sink)


def stream_checkouts_with_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match checkouts to the views of the week before; stop and start the stream once."""
    lake = scratch_lake(spark, "checkouts_with_views")
    target = StreamTarget.in_lake(lake, "gold", "checkouts_with_views")
    for _ in range(2):
        run_to_end(stream_checkouts_with_views(spark, tables.topic(tables_dir), target, AVAILABLE_NOW,
                                               state_partitions=cores(spark)))
    return read_landed(spark, target.sink)


def stream_product_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain product engagement from the topic; the latest counts per product."""
    lake = scratch_lake(spark, "stream_product_engagement")
    target = StreamTarget.in_lake(lake, "gold", "product_engagement")
    run_to_end(stream_product_engagement(spark, tables.topic(tables_dir), target, AVAILABLE_NOW,
                                         state_partitions=cores(spark)))
    return read_changelog(spark, target.sink, ["product_id"])


def stream_windowed_action_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time window counts per action from the topic, late records included."""
    lake = scratch_lake(spark, "stream_window_counts")
    target = StreamTarget.in_lake(lake, "gold", "hourly_action_windows")
    run_to_end(stream_window_counts(spark, tables.topic(tables_dir), target,
                                    trigger=AVAILABLE_NOW, state_partitions=cores(spark)))
    return read_changelog(spark, target.sink, ["window_start", "action"]).select(
        "window_start", "window_end", "action", "events")


def stream_late_event_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lateness report maintained from the topic as a stream; latest row per day."""
    lake = scratch_lake(spark, "stream_late_events")
    target = StreamTarget.in_lake(lake, "gold", "late_events")
    run_to_end(stream_late_event_report(spark, tables.topic(tables_dir), target, AVAILABLE_NOW,
                                        state_partitions=cores(spark)))
    return read_changelog(spark, target.sink, ["event_date"])
