"""Runnable retail jobs: each takes a session and the folder of input tables.

Jobs that own a lake table write it (overwriting the previous version) under a fresh
lake root in the shared scratch folder, then return the table as read back, so what
is returned is exactly what downstream readers see. Report jobs return a DataFrame
and write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.layout import Lake
from silverline.plans import attribution, baskets, customers, estimates, events, messages, orders, tables
from silverline.session import apply_lake_settings, new_run_root
from silverline.sinks.files import write_counted, write_layer
from silverline.sources.layers import read_layer


def scratch_lake(spark: SparkSession, purpose: str) -> Lake:
    apply_lake_settings(spark)
    return Lake(new_run_root(spark, purpose))


# ---------------------------------------------------------------- shared inputs


def silver_orders_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders computed from the source table (not written)."""
    return orders.clean_orders(tables.orders(spark, tables_dir))


def bronze_events_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze event log decoded in one batch from all retained records."""
    return events.decode_records(tables.records(spark, tables_dir))


def silver_events_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver events computed from the retained records (not written)."""
    return events.clean_events(bronze_events_frame(spark, tables_dir))


def engagement_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.product_engagement(silver_events_frame(spark, tables_dir))


# ---------------------------------------------------------------- layer jobs


def silver_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite silver/orders from the orders snapshot; return it as written."""
    lake = scratch_lake(spark, "silver_orders")
    write_counted(silver_orders_frame(spark, tables_dir), lake.silver("orders"))
    return read_layer(spark, lake.silver("orders"))


def gold_daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite silver/orders and gold/daily_sales (built from the written silver)."""
    lake = scratch_lake(spark, "gold_daily_sales")
    write_counted(silver_orders_frame(spark, tables_dir), lake.silver("orders"))
    silver = read_layer(spark, lake.silver("orders"))
    gold = orders.daily_sales(silver).orderBy(F.col("order_date").asc_nulls_first())
    write_counted(gold, lake.gold("daily_sales"))
    return read_layer(spark, lake.gold("daily_sales"))


def silver_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite silver/events from the bronze event log; return it as written."""
    lake = scratch_lake(spark, "silver_events")
    write_counted(bronze_events_frame(spark, tables_dir), lake.bronze("events_stream"))
    bronze = read_layer(spark, lake.bronze("events_stream"))
    write_counted(events.clean_events(bronze), lake.silver("events"))
    return read_layer(spark, lake.silver("events"))


def gold_product_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite silver/events and gold/product_engagement (from the written silver)."""
    lake = scratch_lake(spark, "gold_product_engagement")
    write_counted(silver_events_frame(spark, tables_dir), lake.silver("events"))
    silver = read_layer(spark, lake.silver("events"))
    gold = events.product_engagement(silver).orderBy(F.col("views").desc())
    write_counted(gold, lake.gold("product_engagement"))
    return read_layer(spark, lake.gold("product_engagement"))


def bronze_events_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the bronze event log with one batch decode of every retained record."""
    lake = scratch_lake(spark, "bronze_events_backfill")
    write_layer(bronze_events_frame(spark, tables_dir), lake.bronze("events_stream"))
    return read_layer(spark, lake.bronze("events_stream"))


def silver_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite silver/users from the accounts snapshot; return it as written."""
    lake = scratch_lake(spark, "silver_users")
    write_counted(customers.clean_users(tables.users(spark, tables_dir)), lake.silver("users"))
    return read_layer(spark, lake.silver("users"))


def orders_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows dropped on the way to silver next to silver/orders."""
    lake = scratch_lake(spark, "orders_quarantine")
    bronze = tables.orders(spark, tables_dir)
    write_counted(orders.clean_orders(bronze), lake.silver("orders"))
    write_counted(orders.orders_quarantine(bronze), lake.quarantine("silver", "orders"))
    return read_layer(spark, lake.quarantine("silver", "orders"))


def malformed_message_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write undecodable payloads beside the bronze event log."""
    lake = scratch_lake(spark, "malformed_messages")
    write_counted(messages.malformed_messages(tables.records(spark, tables_dir)),
                  lake.quarantine("bronze", "events_stream"))
    return read_layer(spark, lake.quarantine("bronze", "events_stream"))


# ---------------------------------------------------------------- order reports


def daily_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.daily_product_revenue(silver_orders_frame(spark, tables_dir))


def monthly_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.monthly_sales_rollup(silver_orders_frame(spark, tables_dir))


def monthly_top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.monthly_top_products(silver_orders_frame(spark, tables_dir))


def new_vs_returning_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.new_vs_returning_buyers(silver_orders_frame(spark, tables_dir))


def product_repurchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.product_repurchase_intervals(silver_orders_frame(spark, tables_dir))


def orders_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_quality_report(tables.orders(spark, tables_dir),
                                        tables.users(spark, tables_dir))


def approx_daily_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_daily_amount_quantiles(silver_orders_frame(spark, tables_dir))


# ---------------------------------------------------------------- event reports


def top_products_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.top_products(engagement_frame(spark, tables_dir), 5)


def product_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.product_conversion_rates(engagement_frame(spark, tables_dir))


def daily_product_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.daily_product_engagement(silver_events_frame(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.daily_active_users(silver_events_frame(spark, tables_dir))


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.hourly_action_counts(silver_events_frame(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.cart_abandonment(silver_events_frame(spark, tables_dir))


def ordered_funnel_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.ordered_funnel(silver_events_frame(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.user_sessions(silver_events_frame(spark, tables_dir))


def account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that differ between the previous snapshot and the current one."""
    return customers.snapshot_changes(tables.previous_users(spark, tables_dir), tables.users(spark, tables_dir))


def approx_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_product_reach(silver_events_frame(spark, tables_dir))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.heavy_hitter_products(silver_events_frame(spark, tables_dir))


# ---------------------------------------------------------------- topic audits


def event_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.duplicate_events(tables.records(spark, tables_dir))


def message_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.field_drift(tables.records(spark, tables_dir))


def message_field_type_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.field_type_errors(tables.records(spark, tables_dir))


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.partition_offsets(tables.records(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.late_events(tables.records(spark, tables_dir))


def approx_distinct_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.approx_distinct_event_ids(tables.records(spark, tables_dir))


# ---------------------------------------------------------------- cross-table reports


def user_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.user_order_summary(silver_orders_frame(spark, tables_dir),
                                        tables.users(spark, tables_dir))


def signup_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.signup_cohort_revenue(silver_orders_frame(spark, tables_dir),
                                           tables.users(spark, tables_dir))


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.orphan_orders(silver_orders_frame(spark, tables_dir),
                                   tables.users(spark, tables_dir))


def orphan_event_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.orphan_event_users(silver_events_frame(spark, tables_dir),
                                        tables.users(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.user_activity_summary(silver_events_frame(spark, tables_dir),
                                           silver_orders_frame(spark, tables_dir))


def orders_events_product_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.orders_events_by_product(silver_orders_frame(spark, tables_dir),
                                              silver_events_frame(spark, tables_dir))


def signups_by_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.signups_by_email_domain(tables.users(spark, tables_dir))


def view_to_order_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.view_to_order_conversion(silver_events_frame(spark, tables_dir),
                                              silver_orders_frame(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(tables.orders(spark, tables_dir))


def last_view_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.last_view_before_order(tables.orders(spark, tables_dir), bronze_events_frame(spark, tables_dir))
