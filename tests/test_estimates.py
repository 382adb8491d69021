"""Approximate reports against exact answers computed with Spark."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import Window

from silverline.plans import estimates, jobs, messages, tables


def test_reach_within_five_percent(spark, tables_dir):
    silver = jobs.silver_events_frame(spark, tables_dir)
    approx = estimates.approx_product_reach(silver)
    exact = silver.groupBy("product_id").agg(F.count_distinct("user_id").alias("exact"))
    joined = approx.join(exact, approx["product_id"].eqNullSafe(exact["product_id"]))
    for row in joined.collect():
        assert abs(row.reach - row.exact) <= 0.05 * row.exact
        assert (row.reach == 0) == (row.exact == 0)


def test_distinct_ids_within_two_percent(spark, tables_dir):
    approx = messages.approx_distinct_event_ids(tables.records(spark, tables_dir))
    decoded = jobs.bronze_events_frame(spark, tables_dir).where("event_id is not null and timestamp is not null")
    exact = decoded.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count_distinct("event_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, "event_date").collect()
    assert len(joined) == exact.count() == approx.count()
    for row in joined:
        assert row.messages == row.n
        assert abs(row.distinct_ids - row.exact) <= 0.02 * row.exact


def test_quantiles_rank_within_one_percent(spark, tables_dir):
    silver = jobs.silver_orders_frame(spark, tables_dir)
    approx = estimates.approx_daily_amount_quantiles(silver)
    finite = silver.where("order_date is not null and amount is not null and not isnan(amount) "
                          "and abs(amount) != double('inf')")
    ranked = finite.withColumn("r", F.row_number().over(Window.partitionBy("order_date").orderBy("amount")))
    for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        check = ranked.join(approx.select("order_date", "n", col), "order_date").where(
            F.col("amount") == F.col(col)).groupBy("order_date", "n").agg(
            F.min("r").alias("lo"), F.max("r").alias("hi"))
        assert check.count() == approx.count()
        for row in check.collect():
            slack = 0.01 * row.n + 1
            assert row.lo - slack <= q * row.n <= row.hi + slack


def test_heavy_hitters_on_real_views(spark, tables_dir):
    silver = jobs.silver_events_frame(spark, tables_dir)
    views = silver.where((F.col("action") == "view_item") & F.col("product_id").isNotNull())
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    found = {r.product_id: r for r in estimates.heavy_hitter_products(silver).collect()}
    for product, count in exact.items():
        if count >= 0.01 * total:
            assert product in found
        if count < 0.009 * total:
            assert product not in found
    for product, row in found.items():
        assert abs(row.views_estimate - exact[product]) <= 0.001 * total
        assert abs(row.share - row.views_estimate / total) < 1e-12
