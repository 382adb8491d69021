"""Every job with a fixed result against its DuckDB reference SQL, on two table sets."""

from __future__ import annotations

import pytest

from silverline.plans import jobs, lake_jobs, steps
from silverline.plans.sql import oracle_queries
from tests.compare import duckdb_result, mismatches

JOBS = {
    "gold_daily_sales": jobs.gold_daily_sales_job,
    "gold_product_engagement": jobs.gold_product_engagement_job,
    "bronze_events_backfill": jobs.bronze_events_backfill_job,
    "orders_quarantine": jobs.orders_quarantine_job,
    "malformed_message_quarantine": jobs.malformed_message_quarantine_job,
    "daily_product_revenue": jobs.daily_product_revenue,
    "monthly_sales_rollup": jobs.monthly_sales_rollup,
    "monthly_top_products_by_revenue": jobs.monthly_top_products_by_revenue,
    "new_vs_returning_buyers_daily": jobs.new_vs_returning_buyers_daily,
    "orders_data_quality_report": jobs.orders_data_quality_report,
    "product_conversion_rates": jobs.product_conversion_rates,
    "daily_product_engagement": jobs.daily_product_engagement,
    "daily_active_users": jobs.daily_active_users,
    "hourly_action_counts": jobs.hourly_action_counts,
    "cart_abandonment": jobs.cart_abandonment,
    "ordered_funnel_by_product": jobs.ordered_funnel_by_product,
    "user_sessions": jobs.user_sessions,
    "event_duplicate_report": jobs.event_duplicate_report,
    "message_field_drift": jobs.message_field_drift,
    "message_field_type_errors": jobs.message_field_type_errors,
    "partition_offset_audit": jobs.partition_offset_audit,
    "late_event_report": jobs.late_event_report,
    "user_order_summary": jobs.user_order_summary,
    "signup_cohort_revenue": jobs.signup_cohort_revenue,
    "orphan_orders": jobs.orphan_orders,
    "orphan_event_users": jobs.orphan_event_users,
    "user_activity_summary": jobs.user_activity_summary,
    "orders_events_product_merge": jobs.orders_events_product_merge,
    "bronze_users_snapshot_diff": jobs.account_changes,
    "signups_by_email_domain": jobs.signups_by_email_domain,
    "bronze_snapshot": lake_jobs.bronze_snapshot_job,
    "partitioned_table_snapshot": lake_jobs.partitioned_table_snapshot_job,
    "warehouse_publish_daily_sales": lake_jobs.warehouse_publish_daily_sales_job,
    "warehouse_publish_product_engagement": lake_jobs.warehouse_publish_product_engagement_job,
    "stream_to_bronze": lake_jobs.stream_to_bronze_job,
    "stream_windowed_action_counts": lake_jobs.stream_windowed_action_counts_job,
    "parquet_glob_scan": steps.snapshot_glob_read,
    "stream_landed_scan": steps.landed_events_scan,
    "stream_append_sink": lake_jobs.stream_to_bronze_job,
    "derive_columns": steps.derived_orders,
    "flatten_struct": steps.decoded_messages,
    "filter_positive": steps.positive_amount_orders,
    "timestamp_micros": steps.microsecond_times,
    "dedup_by_key": steps.orders_deduplicated,
    "group_sum_count": steps.revenue_by_day_and_status,
    "conditional_counts": steps.action_counts_by_product,
    "ingest_row_counts": steps.snapshot_row_counts,
    "sorted_gold": steps.sorted_daily_sales,
    "to_day": steps.order_days,
    "lenient_cast": steps.parsed_amounts,
    "json_decode": steps.decoded_messages,
    "json_roundtrip": steps.reencoded_events,
    "view_to_order_conversion": jobs.view_to_order_conversion,
    "stream_late_event_report": lake_jobs.stream_late_event_report_job,
    "medallion_refresh": lake_jobs.medallion_refresh_job,
    "product_repurchase_intervals": jobs.product_repurchase_intervals,
    "products_bought_together": jobs.products_bought_together,
    "last_view_before_order": jobs.last_view_before_order,
    "account_history": lake_jobs.account_history_job,
    "deleted_account_purge": lake_jobs.deleted_account_purge_job,
    "stream_events_with_accounts": lake_jobs.stream_events_with_accounts_job,
    "stream_checkouts_with_views": lake_jobs.stream_checkouts_with_views_job,
}

ORACLES = oracle_queries()
CHECKED = sorted(set(JOBS) & set(ORACLES))


def test_every_library_oracle_is_checked():
    staged_elsewhere = {"stream_restart_resume", "bronze_events_compaction",
                        "gold_daily_sales_incremental_upsert", "stream_resume"}
    assert set(ORACLES) - set(JOBS) <= staged_elsewhere


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, data_root, name, table_set):
    tables_dir = f"{data_root}/{table_set}"
    got = JOBS[name](spark, tables_dir)
    assert mismatches(got, duckdb_result(tables_dir, ORACLES[name])) == []


def test_sorted_gold_is_in_presentation_order(spark, tables_dir):
    rows = steps.sorted_daily_sales(spark, tables_dir).collect()
    keys = [((r.order_date is not None, r.order_date), (r.status is not None, r.status or ""))
            for r in rows]
    assert keys == sorted(keys)


UNSTAMPED = {"silver_orders": jobs.silver_orders_job, "silver_events": jobs.silver_events_job,
             "parquet_overwrite": steps.silver_overwritten_twice,
             "processed_at": steps.stamped_orders,
             "silver_users": jobs.silver_users_job}


def test_top_five_are_the_most_viewed(spark, tables_dir):
    top = jobs.top_products_by_views(spark, tables_dir).collect()
    gold = sorted((r.views for r in jobs.engagement_frame(spark, tables_dir).collect()), reverse=True)
    assert [r.views for r in top] == gold[:5]


ZONE_SENSITIVE = ["gold_daily_sales", "hourly_action_counts", "late_event_report", "timestamp_micros",
                  "user_sessions", "signup_cohort_revenue", "stream_windowed_action_counts"]
