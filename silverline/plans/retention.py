"""Events that expire while all-time counts stay right.

Expiring removes the events before a day from the bronze log and from silver. What stays of them
is a note of their ids and of how often each product was viewed, added and checked out. Gold adds
these totals to the counts of the events still there. The ids keep a redelivered copy of an
expired event from being counted again.

An event leaves bronze only after it has been counted, so one that lands during an expiry waits
for the next. The notes of one expiry count once their marker is written, which comes before
anything is removed; an expiry that broke off can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import fs
from silverline.functions import utc_date
from silverline.functions.json import EVENT_SCHEMA_DDL
from silverline.layout import Lake, join_path
from silverline.plans.events import ENGAGEMENT_ACTIONS, clean_events, product_engagement
from silverline.sinks.compaction import rewrite_log
from silverline.sinks.files import write_counted
from silverline.sources.layers import read_landed, read_layer
from silverline.versions import MARKERS

COUNTS = list(ENGAGEMENT_ACTIONS.values())
_IDS_DDL = "event_id string"
_TOTALS_DDL = "product_id int, " + ", ".join(f"{name} bigint" for name in COUNTS)


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose event id is not among ``ids``; null ids are equal to each other."""
    known = ids.select(F.col("event_id").alias("_known"))
    return rows.join(known, F.col("event_id").eqNullSafe(F.col("_known")), "left_anti")


@dataclass(frozen=True)
class ExpiringEvents:
    """The event tables of a lake whose old events expire."""

    log: str        # bronze, written by a stream
    silver: str
    gold: str       # all-time engagement by product
    expired: str    # notes of what has expired

    @classmethod
    def in_lake(cls, lake: Lake) -> "ExpiringEvents":
        return cls(lake.bronze("events_stream"), lake.silver("events"), lake.gold("product_engagement"),
                   lake.gold("expired_events"))

    def _noted(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        runs = fs.list_names(spark, join_path(self.expired, MARKERS))
        paths = [join_path(self.expired, run, part) for run in runs if not run.startswith(".")]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def refresh(self, spark: SparkSession) -> None:
        """Rebuild silver from the log, and gold from silver and what has expired."""
        events = clean_events(read_landed(spark, self.log, EVENT_SCHEMA_DDL))
        write_counted(_without(events, self._noted(spark, "ids", _IDS_DDL)), self.silver)
        parts = product_engagement(read_layer(spark, self.silver)).unionByName(self._noted(spark, "totals", _TOTALS_DDL))
        write_counted(parts.groupBy("product_id").agg(*(F.sum(name).alias(name) for name in COUNTS)), self.gold)

    def expire(self, spark: SparkSession, before: dt.date) -> int:
        """Remove the events of silver that happened before a day (UTC); how many there were.

        Events without a time never expire. A second call removes nothing.
        """
        silver = read_layer(spark, self.silver)
        old = _without(silver.where(F.col("event_date") < F.lit(before)), self._noted(spark, "ids", _IDS_DDL))
        count = 0
        if not old.isEmpty():
            run = uuid.uuid4().hex
            count = write_counted(old.select("event_id"), join_path(self.expired, run, "ids"))
            write_counted(product_engagement(old), join_path(self.expired, run, "totals"))
            fs.write_text(spark, join_path(self.expired, MARKERS, run), before.isoformat())

        counted = self._noted(spark, "ids", _IDS_DDL).unionByName(silver.select("event_id"))
        is_old: Column = F.coalesce(utc_date(F.col("timestamp")) < F.lit(before), F.lit(False))
        landed = read_landed(spark, self.log, EVENT_SCHEMA_DDL).where(is_old)
        removable = landed.join(counted.select(F.col("event_id").alias("_counted")),
                                F.col("event_id").eqNullSafe(F.col("_counted")), "left_semi")
        if not removable.isEmpty():
            # Only old rows are compared with the ids; the others are copied without a shuffle.
            rewrite_log(spark, self.log, EVENT_SCHEMA_DDL, change=lambda rows: rows.where(~is_old).unionByName(
                _without(rows.where(is_old), counted)))
        if count:
            self.refresh(spark)
        return count

    def engagement(self, spark: SparkSession) -> DataFrame:
        """All-time counts by product, with the number of events that silver still has."""
        kept = read_layer(spark, self.silver).groupBy(F.col("product_id").alias("_product")) \
            .agg(F.count(F.lit(1)).alias("kept"))
        return read_layer(spark, self.gold).join(kept, F.col("product_id").eqNullSafe(F.col("_product")), "left") \
            .select("product_id", *COUNTS, F.coalesce("kept", F.lit(0)).alias("kept_events"))
