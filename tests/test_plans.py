"""Physical plan shape: pruned scans, no Python on the data path, partial aggregation."""

from __future__ import annotations

from silverline.plans import events, jobs, orders, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_daily_sales_runs_in_the_jvm_and_prunes_columns(spark, tables_dir):
    plan = _plan(orders.daily_sales(jobs.silver_orders_frame(spark, tables_dir)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_sum" in plan


def test_engagement_reads_only_the_value_column(spark, tables_dir):
    plan = _plan(events.product_engagement(jobs.silver_events_frame(spark, tables_dir)))
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan and all("offset" not in line and "topic" not in line for line in scan)


def test_daily_active_users_scan_is_narrow(spark, tables_dir):
    plan = _plan(events.daily_active_users(jobs.silver_events_frame(spark, tables_dir)))
    assert "ReadSchema: struct<value:binary>" in plan


def test_report_on_users_reads_only_email(spark, tables_dir):
    from silverline.plans.customers import signups_by_email_domain

    plan = _plan(signups_by_email_domain(tables.users(spark, tables_dir)))
    assert "ReadSchema: struct<email:string>" in plan


def test_top_products_uses_take_ordered(spark, tables_dir):
    plan = _plan(events.top_products(jobs.engagement_frame(spark, tables_dir), 5))
    assert "TakeOrderedAndProject" in plan


def test_monthly_top_k_limits_rows_before_the_shuffle(spark, tables_dir):
    plan = _plan(orders.monthly_top_products(jobs.silver_orders_frame(spark, tables_dir)))
    assert "WindowGroupLimit" in plan


def test_lake_views_answer_sql(spark, tables_dir, scratch_dir):
    from silverline.layout import Lake
    from silverline.plans import lake_jobs
    from silverline.plans.refresh import refresh
    from silverline.views import register_lake_views

    lake = Lake(scratch_dir)
    lake_jobs.stage_bronze(spark, tables_dir, lake)
    refresh(spark, lake)
    names = register_lake_views(spark, lake)
    assert set(names) == {"bronze_orders", "bronze_events", "silver_orders", "silver_events",
                          "gold_daily_sales", "gold_product_engagement"}
    total = spark.sql("SELECT sum(total_orders) AS n FROM gold_daily_sales").first().n
    assert total == spark.sql("SELECT count(order_id) AS n FROM silver_orders").first().n


def test_each_payload_is_parsed_with_the_full_schema_once(spark, tables_dir):
    import re

    plan = _plan(jobs.bronze_events_frame(spark, tables_dir))
    schemas = set(re.findall(r"from_json\(((?:StructField\([^)]*\), )+)", plan))
    # One distinct parse: all five fields together, never a pruned single-field parse.
    assert len(schemas) == 1
    assert next(iter(schemas)).count("StructField(") == 5


def test_configs_are_parsed_once(spark, tables_dir):
    from silverline.sources.configs import parsed_configs

    loaded = parsed_configs(tables.configs(spark, tables_dir)).where("status = 'loaded'")
    assert _plan(loaded.select("domain", "tables")).count("ArrowEvalPython") == 1


def test_conditions_on_event_fields_do_not_parse_again(spark, tables_dir):
    decoded = events.decode_records(tables.records(spark, tables_dir))
    timed = decoded.where("timestamp is not null and user_id is not null")
    # One parse finds out whether the message is an object, the other one reads its fields.
    assert _plan(timed).count("from_json(") == 2


def test_undeclared_fields_do_not_check_messages_again(spark, tables_dir):
    decoded = events.decode_records(tables.records(spark, tables_dir), others="other_fields")
    # Checking that a message is one JSON value reads it as a list.
    assert _plan(decoded).count("from_json(ArrayType") == 1
