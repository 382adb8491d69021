"""Streaming aggregates: product engagement and event-time window counts.

Updated aggregates are emitted each micro-batch (update mode) into a changelog: batch
``n`` writes the rows it changed to ``<sink>/batch_id=n``, overwriting that folder if
the batch is replayed after a failure, so replays are idempotent. The current table
is the latest version of every key (``latest_by_key``), a single grouped aggregate
over the changelog.

Watermarked window counts instead use append mode: a window is written once, when
the watermark (latest event time seen minus the allowed lateness) passes its end.
Records older than the watermark are dropped; each micro-batch filters its input by
the watermark that was current when the batch before it started, so a record is
certain to be dropped only once that older watermark has passed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.layout import join_path
from silverline.operators import count_by_value
from silverline.plans.events import ENGAGEMENT_ACTIONS, decode_records
from silverline.session import apply_lake_settings
from silverline.sources.layers import read_layer
from silverline.streaming.bronze import StreamTarget, state_partitions
from silverline.streaming.silver import silver_event_stream

BATCH_COLUMN = "batch_id"


def _changelog_writer(sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(sink, f"{BATCH_COLUMN}={batch_id}"))
    return write_batch


def start_changelog(df: DataFrame, target: StreamTarget, trigger: dict | None,
                    name: str, partitions: int | None = None) -> StreamingQuery:
    target.check_pairing(df.sparkSession)
    writer = (df.writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", target.checkpoint)
              .foreachBatch(_changelog_writer(target.sink)))
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


def latest_by_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key in a changelog with a ``batch_id`` column."""
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[f"_v.{c}" for c in values])


def read_changelog(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    return latest_by_key(read_layer(spark, sink), keys)


def stream_product_engagement(spark: SparkSession, topic, target: StreamTarget,
                              trigger: dict | None = None, name: str = "product_engagement",
                              state_partitions: int | None = None) -> StreamingQuery:
    """Per-product engagement over first-seen events, updated every batch."""
    apply_lake_settings(spark)
    counts = (silver_event_stream(spark, topic).groupBy("product_id")
              .agg(*[c.alias(n) for n, c in count_by_value("action", ENGAGEMENT_ACTIONS).items()]))
    return start_changelog(counts, target, trigger, name, state_partitions)


def _timed_events(spark: SparkSession, topic) -> DataFrame:
    decoded = decode_records(topic.read_stream(spark))
    return decoded.where(F.col("timestamp").isNotNull())


def _window_counts(events: DataFrame, width: str) -> DataFrame:
    grouped = events.groupBy(F.window("timestamp", width).alias("w"), "action").agg(
        F.count(F.lit(1)).alias("events"))
    return grouped.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "action", "events")


def stream_window_counts(spark: SparkSession, topic, target: StreamTarget,
                         width: str = "1 hour", trigger: dict | None = None,
                         name: str = "window_counts",
                         state_partitions: int | None = None) -> StreamingQuery:
    """Tumbling event-time window counts per action; late records still update their window."""
    apply_lake_settings(spark)
    return start_changelog(_window_counts(_timed_events(spark, topic), width), target, trigger,
                           name, state_partitions)


def stream_watermarked_window_counts(spark: SparkSession, topic, target: StreamTarget,
                                     width: str = "1 hour", lateness: str = "2 hours",
                                     trigger: dict | None = None,
                                     name: str = "watermarked_window_counts",
                                     state_partitions: int | None = None) -> StreamingQuery:
    """Window counts finalised once the watermark (max event time - lateness) passes them."""
    from silverline.streaming.bronze import start

    apply_lake_settings(spark)
    events = _timed_events(spark, topic).withWatermark("timestamp", lateness)
    return start(_window_counts(events, width), target, trigger, name, output_mode="append",
                 partitions=state_partitions)


def stream_late_event_report(spark: SparkSession, topic, target: StreamTarget,
                             trigger: dict | None = None, name: str = "late_events",
                             state_partitions: int | None = None) -> StreamingQuery:
    """Per UTC event day: records, records that arrived on a later day, and the largest
    delay, updated every batch so lateness is watched as it happens."""
    from silverline.functions import decode_event, utc_date

    apply_lake_settings(spark)
    records = topic.read_stream(spark)
    timed = (records.select(F.col("timestamp").alias("arrival"),
                            decode_event(F.col("value"))["timestamp"].alias("event_time"))
             .where(F.col("event_time").isNotNull()))
    event_date = utc_date(F.col("event_time"))
    delay = (F.unix_micros(F.col("arrival")) - F.unix_micros(F.col("event_time"))) / F.lit(1e6)
    report = timed.groupBy(event_date.alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(utc_date(F.col("arrival")) > event_date).alias("arrived_later"),
        F.max(delay).alias("max_delay_seconds"))
    return start_changelog(report, target, trigger, name, state_partitions)
