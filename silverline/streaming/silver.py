"""Silver tables kept current from the topic.

``stream_silver_events`` deduplicates by event id across batches.

The first record of an id wins and every later copy is dropped, in whatever batch it
arrives; all null ids count as one id. The set of seen ids lives in the streaming
state store inside the checkpoint (RocksDB is recommended for large id sets, see
``silverline.session.SCALE_SETTINGS``), so restarts keep deduplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.functions import decode_event, utc_date
from silverline.plans.events import EVENT_COLUMNS, decode_records
from silverline.session import apply_lake_settings
from silverline.streaming.bronze import StreamTarget, start


def silver_event_stream(spark: SparkSession, topic, redelivery_window: str | None = None):
    """First-seen events of ``topic`` as a stream.

    By default every id is remembered for the life of the query. With
    ``redelivery_window`` (for example ``"7 days"``) an id is remembered only until the
    broker clock has moved that far past its arrival, which bounds the state to the
    ids of one window; copies arriving later than that are kept as new rows.
    """
    records = topic.read_stream(spark)
    if redelivery_window is None:
        firsts = decode_records(records).select(*EVENT_COLUMNS).dropDuplicates(["event_id"])
    else:
        decoded = records.select(F.col("timestamp").alias("_arrival"),
                                 decode_event(F.col("value")).alias("e"))
        firsts = (decoded.select("_arrival", *[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS])
                  .withWatermark("_arrival", redelivery_window)
                  .dropDuplicatesWithinWatermark(["event_id"])
                  .drop("_arrival"))
    return firsts.withColumns({"event_date": utc_date(F.col("timestamp")),
                               "_processed_at": F.current_timestamp()})


def stream_silver_events(spark: SparkSession, topic, target: StreamTarget,
                         trigger: dict | None = None, name: str = "silver_events",
                         state_partitions: int | None = None,
                         redelivery_window: str | None = None) -> StreamingQuery:
    """Append one row per first-seen event id to silver events."""
    apply_lake_settings(spark)
    return start(silver_event_stream(spark, topic, redelivery_window), target, trigger, name,
                 partitions=state_partitions)


def stream_events_with_accounts(spark: SparkSession, topic, accounts: DataFrame, target: StreamTarget,
                                trigger: dict | None = None,
                                name: str = "events_with_accounts") -> StreamingQuery:
    """Append every message with the data of its user's account.

    ``accounts`` has one row per ``user_id``; its other columns are null for events without a
    known user. It is read again for every batch, so accounts changed in place show up in later
    events. The join keeps no state, and a batch's output is committed once, so a restart
    neither loses nor repeats a message.
    """
    apply_lake_settings(spark)
    known = accounts.withColumnRenamed("user_id", "_account")
    events = decode_records(topic.read_stream(spark))
    joined = events.join(known, events["user_id"].cast("long") == known["_account"], "left").drop("_account")
    return start(joined, target, trigger, name)
