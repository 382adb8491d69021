"""The medallion refresh: bronze -> silver -> gold -> warehouse for orders and events.

Each layer is built from the layer just written and read back, so silver, gold and
the warehouse always agree on which copies survived. Orders are required: a missing
bronze orders snapshot fails the run. The events branch is skipped, and its earlier
outputs are left in place, only when the bronze event log is missing or empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.layout import Lake, join_path
from silverline.plans import events, orders
from silverline.session import apply_lake_settings
from silverline.sinks.files import write_counted
from silverline.sinks.warehouse import Warehouse
from silverline.sources.layers import LayerMissing, read_landed, read_layer
from silverline.functions.json import EVENT_SCHEMA_DDL

REPORT_DDL = "layer string, table_name string, rows bigint, status string"

DAILY_SALES_TABLE = "gold_daily_sales"
ENGAGEMENT_TABLE = "gold_product_engagement"


@dataclass(frozen=True)
class RefreshPaths:
    bronze_orders: str
    bronze_events: str
    silver_orders: str
    silver_events: str
    gold_daily_sales: str
    gold_engagement: str

    @classmethod
    def for_lake(cls, lake: Lake) -> "RefreshPaths":
        return cls(
            bronze_orders=join_path(lake.bronze("orders"), "*.parquet"),
            bronze_events=lake.bronze("events_stream"),
            silver_orders=lake.silver("orders"),
            silver_events=lake.silver("events"),
            gold_daily_sales=lake.gold("daily_sales"),
            gold_engagement=lake.gold("product_engagement"),
        )


def _publish(warehouse: Warehouse | None, gold: DataFrame, table: str, rows: int, report: list):
    if warehouse is None:
        return
    warehouse.publish(gold, table)
    report.append(("warehouse", table, rows, "written"))


def refresh(spark: SparkSession, lake: Lake, warehouse: Warehouse | None = None,
            preview_rows: int = 5, paths: RefreshPaths | None = None) -> DataFrame:
    """Rebuild silver and gold (and publish gold); return one report row per table.

    ``paths`` says where the tables lie, if not in their usual places in ``lake``.
    """
    apply_lake_settings(spark)
    paths = paths or RefreshPaths.for_lake(lake)
    report: list[tuple] = []

    bronze_orders = read_layer(spark, paths.bronze_orders)
    rows = write_counted(orders.clean_orders(bronze_orders), paths.silver_orders)
    report.append(("silver", "orders", rows, "written"))
    silver_orders = read_layer(spark, paths.silver_orders)
    daily = orders.daily_sales(silver_orders).orderBy(F.col("order_date").asc_nulls_first())
    gold_rows = write_counted(daily, paths.gold_daily_sales)
    report.append(("gold", "daily_sales", gold_rows, "written"))
    gold_daily = read_layer(spark, paths.gold_daily_sales)
    gold_daily.orderBy(F.col("order_date").asc_nulls_first(), "status").show(preview_rows)

    event_tables = [("silver", "events"), ("gold", "product_engagement")]
    if warehouse is not None:
        event_tables.append(("warehouse", ENGAGEMENT_TABLE))
    try:
        bronze_events = read_landed(spark, paths.bronze_events, EVENT_SCHEMA_DDL)
        has_events = not bronze_events.isEmpty()
    except LayerMissing:
        has_events = False

    _publish(warehouse, gold_daily, DAILY_SALES_TABLE, gold_rows, report)

    if not has_events:
        report.extend((layer, table, None, "skipped") for layer, table in event_tables)
        return spark.createDataFrame(report, REPORT_DDL)

    rows = write_counted(events.clean_events(bronze_events), paths.silver_events)
    report.append(("silver", "events", rows, "written"))
    silver_events = read_layer(spark, paths.silver_events)
    engagement = events.product_engagement(silver_events).orderBy(F.col("views").desc())
    gold_rows = write_counted(engagement, paths.gold_engagement)
    report.append(("gold", "product_engagement", gold_rows, "written"))
    gold_engagement = read_layer(spark, paths.gold_engagement)
    events.top_products(gold_engagement, preview_rows).show(preview_rows)
    _publish(warehouse, gold_engagement, ENGAGEMENT_TABLE, gold_rows, report)
    return spark.createDataFrame(report, REPORT_DDL)
