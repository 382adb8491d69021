"""Checkouts matched, live, to earlier views of the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.plans.events import EVENT_COLUMNS, decode_records
from silverline.session import apply_lake_settings
from silverline.streaming.bronze import StreamTarget, start


def checkouts_with_views(events: DataFrame, within: str = "7 days", lateness: str = "30 days") -> DataFrame:
    """Each checkout with every view of its product by its user up to ``within`` earlier.

    ``events`` is a stream (or a table, which gives the same pairs). Equal rows count once. Events
    whose time lies more than ``lateness`` behind the latest one seen may be passed over; events
    that nothing in time can match any more are forgotten.
    """
    usable = events.select(*EVENT_COLUMNS).where(
        "event_id is not null and user_id is not null and product_id is not null and timestamp is not null")
    if events.isStreaming:
        usable = usable.withWatermark("timestamp", lateness)
    usable = usable.where("action in ('view_item', 'checkout')").dropDuplicates(EVENT_COLUMNS)
    views = usable.where("action = 'view_item'").select(
        F.col("event_id").alias("view_id"), F.col("user_id").alias("_user"), F.col("product_id").alias("_product"),
        F.col("timestamp").alias("viewed_at"))
    checkouts = usable.where("action = 'checkout'").select(
        F.col("event_id").alias("checkout_id"), "user_id", "product_id", F.col("timestamp").alias("checkout_at"))
    return checkouts.join(views, F.expr(
        f"user_id = _user and product_id = _product and viewed_at <= checkout_at and viewed_at >= checkout_at - interval {within}")) \
        .select("checkout_id", "view_id", "user_id", "product_id", "checkout_at", "viewed_at")


def stream_checkouts_with_views(spark: SparkSession, topic, target: StreamTarget, trigger: dict | None = None,
                                name: str = "checkouts_with_views", state_partitions: int | None = None) -> StreamingQuery:
    """Append pairs of checkout and view as they are found."""
    apply_lake_settings(spark)
    return start(checkouts_with_views(decode_records(topic.read_stream(spark))), target, trigger, name,
                 partitions=state_partitions)
