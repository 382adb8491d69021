"""The whole lakehouse flow: configs -> bronze snapshots, topic -> bronze log, refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from silverline.layout import Lake
from silverline.plans import events, orders, tables
from silverline.plans.ingest import ingest
from silverline.plans.refresh import refresh
from silverline.streaming import StreamTarget, land_events
from silverline.streaming.bronze import run_to_end
from silverline.views import register_lake_views


def test_configs_stream_and_refresh_agree_with_direct_computation(spark, tables_dir, scratch_dir):
    lake = Lake(scratch_dir)
    database = tables.source_database(tables_dir)
    report = ingest(spark, tables.configs(spark, tables_dir), lambda _conn: database,
                    lake.bronze_root())
    assert report.where("table_name = 'shop_orders' AND status = 'ok'").count() >= 1
    run_to_end(land_events(spark, tables.topic(tables_dir),
                           StreamTarget.in_lake(lake, "bronze", "events_stream"),
                           {"availableNow": True}))
    written = {(r.layer, r.table_name): (r.rows, r.status) for r in refresh(spark, lake).collect()}

    direct_silver_orders = orders.clean_orders(tables.orders(spark, tables_dir))
    direct_silver_events = events.clean_events(events.decode_records(tables.records(spark, tables_dir)))
    assert written[("silver", "orders")] == (direct_silver_orders.count(), "written")
    assert written[("silver", "events")] == (direct_silver_events.count(), "written")
    assert written[("gold", "daily_sales")][0] == orders.daily_sales(direct_silver_orders).count()

    register_lake_views(spark, lake)
    gold_views = spark.sql("SELECT sum(views) AS v FROM gold_product_engagement").first().v
    silver_views = direct_silver_events.where(F.col("action") == "view_item").count()
    assert gold_views == silver_views
