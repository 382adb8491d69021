"""Orders: silver cleaning, daily sales and the finer sales reports built on silver.

Silver rules, in order:

1. Keep one row per ``order_id`` (all null ids count as one id). The survivor is the
   smallest row (nulls first) when copies differ, and only it goes on.
2. ``order_date`` becomes its calendar date (a zone-less timestamp, so no shift).
3. ``amount`` text becomes a double by ``lenient_double``.
4. Keep ``amount > 0``. This runs after the dedup on purpose: when the surviving copy
   is invalid the order disappears even if another copy was valid. NaN stays.
5. Stamp ``_processed_at``, one instant for the whole run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import lenient_double, month_start
from silverline.operators import deduplicate, keep_positive, stamp, summarize, top_k_per_group
from silverline.operators.dedup import survivors_with_copies

ORDER_COLUMNS = ["order_id", "user_id", "product_id", "amount", "status", "order_date"]

# Order statuses counted as valid by the data-quality report.
KNOWN_STATUSES = ("completed", "failed")


def typed_orders(df: DataFrame) -> DataFrame:
    """Steps 2 and 3 of the silver rules, on any frame with the bronze columns."""
    return df.withColumns({
        "order_date": F.col("order_date").cast("date"),
        "amount": lenient_double(F.col("amount")),
    })


def clean_orders(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Bronze orders -> silver orders (see module docstring).

    Columns that the rules don't know follow the known ones unchanged.
    """
    further = [name for name in bronze.columns if name not in ORDER_COLUMNS]
    survivors = deduplicate(bronze.select(*ORDER_COLUMNS, *further), ["order_id"])
    return stamp(keep_positive(typed_orders(survivors), "amount"), at=at)


def daily_sales(silver: DataFrame) -> DataFrame:
    """Revenue and order count per (order_date, status); nulls are groups.

    ``total_orders`` counts non-null ids, so the one null-id row adds revenue only.
    Status is taken as stored; failed orders are not filtered out.
    """
    return summarize(silver, ["order_date", "status"], {
        "total_revenue": F.sum("amount"),
        "total_orders": F.count("order_id"),
    })


def daily_product_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and order count per (order_date, product_id, status)."""
    return summarize(silver, ["order_date", "product_id", "status"], {
        "revenue": F.sum("amount"),
        "orders": F.count("order_id"),
    })


def monthly_sales_rollup(silver: DataFrame) -> DataFrame:
    """Monthly revenue and orders by status, with month subtotals and a grand total.

    Silver is first reduced to one row per (month, status); the rollup then runs over
    that small result instead of expanding every order row three times.
    """
    per_status = summarize(silver.withColumn("month", month_start(F.col("order_date"))),
                           ["month", "status"],
                           {"total_revenue": F.sum("amount"), "total_orders": F.count("order_id")})
    rolled = (per_status.rollup("month", "status")
              .agg(F.sum("total_revenue").alias("total_revenue"),
                   F.sum("total_orders").cast("bigint").alias("total_orders"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "month_status")
             .when(F.col("_gid") == 1, "month").otherwise("all"))
    return rolled.select(level.alias("level"), "month", "status", "total_revenue", "total_orders")


def monthly_top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest completed revenue per month.

    Ranked by revenue descending (NaN above every number), then product_id, numbered
    without gaps.
    """
    completed = silver.where((F.col("status") == "completed") & F.col("order_date").isNotNull()
                             & F.col("product_id").isNotNull())
    per_product = summarize(completed.withColumn("month", month_start(F.col("order_date"))),
                            ["month", "product_id"],
                            {"revenue": F.sum("amount"), "orders": F.count("order_id")})
    ranked = top_k_per_group(per_product, ["month"], k,
                             [F.col("revenue").desc(), F.col("product_id").asc()])
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "product_id",
                         "revenue", "orders")


def new_vs_returning_buyers(silver: DataFrame) -> DataFrame:
    """Per day, distinct completed-order buyers split into first-time and returning."""
    days = (silver.where((F.col("status") == "completed") & F.col("user_id").isNotNull()
                         & F.col("order_date").isNotNull())
            .select("user_id", "order_date").distinct())
    first_day = days.groupBy("user_id").agg(F.min("order_date").alias("first_day"))
    flagged = days.join(first_day, "user_id")
    out = flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("order_date") == F.col("first_day")).alias("new_buyers"))
    return out.select("order_date", "buyers", "new_buyers",
                      (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"))


def product_repurchase_intervals(silver: DataFrame) -> DataFrame:
    """Per product: buyers who placed completed orders for it on two or more distinct
    days, and the mean number of days between their consecutive order days.

    The mean gap between consecutive distinct days is (last - first) / (days - 1), so
    each (buyer, product) pair needs only a first day, a last day and a day count, all
    mergeable in the map-side partial aggregate; no per-buyer ordering is needed.
    """
    completed = silver.where((F.col("status") == "completed") & F.col("user_id").isNotNull()
                             & F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    pairs = completed.groupBy("user_id", "product_id").agg(
        F.count_distinct("order_date").alias("days"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"))
    repeat = pairs.where(F.col("days") >= 2).withColumn(
        "gap", F.datediff("last_day", "first_day") / (F.col("days") - 1))
    return repeat.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("repeat_buyers"),
        F.avg("gap").alias("mean_gap_days"))


COPIES = 10_000  # copies of a row that one task writes out at a time


def orders_quarantine(bronze: DataFrame) -> DataFrame:
    """Every bronze row that does not reach silver, unchanged, with why it was dropped.

    Uses the same survivor rule as ``clean_orders``: all copies of an id other than the
    survivor are 'duplicate'; a survivor dropped by the amount filter is
    'amount_null', 'amount_unparsable' or 'amount_not_positive'.
    """
    rows = survivors_with_copies(bronze.select(*ORDER_COLUMNS), ["order_id"])
    parsed = lenient_double(F.col("amount"))
    survivor_reason = (F.when(F.col("amount").isNull(), "amount_null")
                       .when(parsed.isNull(), "amount_unparsable")
                       .when(~(parsed > 0), "amount_not_positive"))
    duplicates = F.when(F.col("_is_survivor"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    # Copies are written out in two steps, so that the many copies of one row are dealt to many
    # tasks, and no array is longer than ``COPIES``.
    many = rows.where(duplicates > COPIES).select(
        *ORDER_COLUMNS, duplicates.alias("_left"), F.explode(F.sequence(F.lit(0), duplicates - 1, F.lit(COPIES))).alias("_from"))
    parts = rows.where(duplicates.between(1, COPIES)).select(*ORDER_COLUMNS, duplicates.alias("_n")).union(
        many.repartition("_from").select(*ORDER_COLUMNS, F.least(F.col("_left") - F.col("_from"), F.lit(COPIES)).alias("_n")))
    dup_rows = (parts.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
                .select(*ORDER_COLUMNS, F.lit("duplicate").alias("reason")))
    dropped = (rows.where(F.col("_is_survivor"))
               .withColumn("reason", survivor_reason)
               .where(F.col("reason").isNotNull())
               .select(*ORDER_COLUMNS, "reason"))
    return dup_rows.unionByName(dropped)


def orders_quality_report(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """One row per dirt metric of a source orders snapshot (see ``QUALITY_METRICS``).

    Three independent aggregates (row-level counts, per-id counts, and the anti-join
    against known users) each produce their metrics in long form; no row is joined
    to more than one partner.
    """
    parsed = lenient_double(F.col("amount"))
    row_metrics = bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("amount").isNull()).alias("amount_null"),
        F.count_if(F.col("amount").isNotNull() & parsed.isNull()).alias("amount_unparsable"),
        F.count_if(~F.isnan(parsed) & (parsed <= 0)).alias("amount_not_positive"),
        F.count_if(F.isnan(parsed) | (F.abs(parsed) == float("inf"))).alias("amount_not_finite"),
        F.count_if(F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES))
        .alias("status_other"),
        F.count_if(F.col("order_date").isNull()).alias("order_date_null"),
        F.count_if(F.col("user_id").isNull()).alias("user_null"),
    )
    distinct_rows = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copy_metrics = distinct_rows.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("exact_copy_rows"))
    per_id = (distinct_rows.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("_variants")))
    id_metrics = per_id.agg(F.count(F.lit(1)).alias("distinct_order_ids"),
                            F.count_if(F.col("_variants") > 1).alias("conflicting_ids"))
    unknown = bronze.where(F.col("user_id").isNotNull()).join(
        users.select("user_id"), "user_id", "left_anti")
    user_metrics = unknown.agg(F.count(F.lit(1)).alias("user_missing"))
    parts = [_long_form(m) for m in (row_metrics, copy_metrics, id_metrics, user_metrics)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _long_form(wide: DataFrame) -> DataFrame:
    """A one-row frame of named counts as (metric, value) rows."""
    pairs = ", ".join(f"'{name}', cast(`{name}` as bigint)" for name in wide.columns)
    return wide.select(F.expr(f"stack({len(wide.columns)}, {pairs}) as (metric, value)"))


# The metrics reported by ``orders_quality_report``, in report order.
QUALITY_METRICS = (
    "rows", "distinct_order_ids", "null_order_id", "exact_copy_rows", "conflicting_ids",
    "amount_null", "amount_unparsable", "amount_not_positive", "amount_not_finite",
    "status_other", "order_date_null", "user_missing", "user_null",
)
