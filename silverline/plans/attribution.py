"""What buyers had looked at before they ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def _local_micros(local: str) -> Column:
    """Microseconds of a zone-less time, read as UTC."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{local}`)")


def last_view_before_order(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every completed order with its buyer's last product view at or before it.

    Orders are told apart by id, buyer, product and time; of views at the same instant the
    smallest product counts. Orders and views are not paired but stand in one sequence, in which
    each order looks back to the last view. Sequences are as long as a buyer's day; what a buyer
    had seen before that day comes from one row a day, so a busy buyer is spread over many tasks.
    """
    placed = orders.where("status = 'completed' and user_id is not null and order_date is not null") \
        .select("order_id", "user_id", "product_id", "order_date").distinct() \
        .select(F.col("user_id").cast("long").alias("user_id"), _local_micros("order_date").alias("time"),
                F.struct("order_id", "product_id", "order_date").alias("order"), F.lit(None).cast("int").alias("viewed"))
    views = events.where("action = 'view_item' and user_id is not null and product_id is not null and timestamp is not null") \
        .groupBy(F.col("user_id").cast("long").alias("user_id"), F.unix_micros("timestamp").alias("time")) \
        .agg(F.min("product_id").alias("viewed")) \
        .select("user_id", "time", F.lit(None).cast(placed.schema["order"].dataType).alias("order"), "viewed")
    steps = placed.unionByName(views).withColumn("day", F.floor(F.col("time") / DAY))
    view = F.when(F.col("viewed").isNotNull(), F.struct("time", "viewed"))
    # At the same instant, the view comes first.
    in_day = Window.partitionBy("user_id", "day").orderBy("time", F.col("order").isNotNull())
    looked = steps.withColumn("view", F.last(view, ignorenulls=True).over(in_day)).where("order is not null")
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = steps.groupBy("user_id", "day").agg(F.max(view).alias("last"), F.count("order").alias("orders")) \
        .withColumn("earlier", F.last("last", ignorenulls=True).over(before)).where("orders > 0")
    last = F.coalesce("view", "earlier")
    return looked.join(earlier.select("user_id", "day", "earlier"), ["user_id", "day"]).select(
        "order.order_id", "user_id", "order.product_id", F.col("order.order_date").alias("ordered_at"),
        last["viewed"].alias("viewed_product_id"), F.timestamp_micros(last["time"]).alias("viewed_at"))
