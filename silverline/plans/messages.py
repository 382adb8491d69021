"""Audits of the raw topic: malformed payloads, schema drift, decode losses,
offsets, lateness and redeliveries. All read topic records in Kafka's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import decode_event, json_shape, utc_date
from silverline.functions.json import EVENT_FIELDS, is_json_object, message_text, parse_once

DECLARED_FIELDS = [name for name, _ in EVENT_FIELDS]


def _with_text(records: DataFrame) -> DataFrame:
    return records.withColumn("_text", message_text(F.col("value")))


def malformed_messages(records: DataFrame) -> DataFrame:
    """Every record whose payload is not one JSON object, with its position and why."""
    shaped = _with_text(records).withColumn("reason", json_shape(F.col("_text")))
    return (shaped.where(F.col("reason") != "object")
            .select("partition", "offset", "timestamp", F.col("_text").alias("raw"), "reason"))


def field_drift(records: DataFrame) -> DataFrame:
    """Top-level field names sent by producers that the event schema does not declare.

    A name repeated inside one object still counts that message once.
    """
    names = F.array_distinct(F.json_object_keys(F.col("_text")))
    keys = _with_text(records).where(is_json_object(F.col("_text"))).select("timestamp", F.explode(names).alias("field"))
    undeclared = keys.where(~F.col("field").isin(*DECLARED_FIELDS))
    return undeclared.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def field_type_errors(records: DataFrame) -> DataFrame:
    """Per declared field: records where a non-null value was decoded to null, and records
    where the field was missing or JSON null. Only records holding one JSON object count."""
    text = F.col("_text")
    objects = _with_text(records).where(is_json_object(text))
    raw_ddl = ", ".join(f"`{name}` string" for name in DECLARED_FIELDS)
    both = objects.select(parse_once(text, raw_ddl).alias("raw"),
                          decode_event(F.col("value")).alias("dec"))
    aggs = []
    for name in DECLARED_FIELDS:
        raw, dec = F.col(f"raw.{name}"), F.col(f"dec.{name}")
        aggs.append(F.count_if(raw.isNotNull() & dec.isNull()).alias(f"{name}__bad"))
        aggs.append(F.count_if(raw.isNull()).alias(f"{name}__missing"))
    wide = both.agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__bad`, `{n}__missing`" for n in DECLARED_FIELDS)
    return wide.select(F.expr(
        f"stack({len(DECLARED_FIELDS)}, {pairs}) as (field, bad_values, missing)"))


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): record count, offset range, unused offsets, arrival range."""
    out = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    gaps = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return out.select("topic", "partition", "messages", "first_offset", "last_offset",
                      gaps.alias("gaps"), "first_arrival", "last_arrival")


def late_events(records: DataFrame) -> DataFrame:
    """Per UTC event day: records, records that arrived on a later UTC day, max delay."""
    decoded = records.select(F.col("timestamp").alias("arrival"),
                             decode_event(F.col("value"))["timestamp"].alias("event_time"))
    timed = decoded.where(F.col("event_time").isNotNull())
    event_date = utc_date(F.col("event_time"))
    delay = (F.unix_micros(F.col("arrival")) - F.unix_micros(F.col("event_time"))) / F.lit(1e6)
    return timed.groupBy(event_date.alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(utc_date(F.col("arrival")) > event_date).alias("arrived_later"),
        F.max(delay).alias("max_delay_seconds"),
    )


def duplicate_events(records: DataFrame) -> DataFrame:
    """Event ids carried by two or more records: copies, distinct decoded variants and
    the arrival range. Identical variants are collapsed first, so a hot id stays cheap."""
    decoded = records.select(F.col("timestamp").alias("arrival"),
                             decode_event(F.col("value")).alias("e")).select("arrival", "e.*")
    with_id = decoded.where(F.col("event_id").isNotNull())
    variants = with_id.groupBy("event_id", "user_id", "product_id", "action", "timestamp").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("arrival").alias("_first"),
        F.max("arrival").alias("_last"))
    per_id = variants.groupBy("event_id").agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"),
        F.min("_first").alias("first_arrival"), F.max("_last").alias("last_arrival"))
    return per_id.where(F.col("copies") >= 2).select(
        "event_id", F.col("copies").cast("bigint").alias("copies"), "variants",
        "first_arrival", "last_arrival")


def approx_distinct_event_ids(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC event day: exact record count and an HLL++ estimate of distinct event ids."""
    decoded = records.select(decode_event(F.col("value")).alias("e")).select("e.*")
    kept = decoded.where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
    return kept.groupBy(utc_date(F.col("timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("event_id", rsd).cast("double").alias("distinct_ids"))
