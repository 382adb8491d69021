"""Active users over rolling periods, from small daily summaries that are kept.

A day's summary is a HyperLogLog sketch of the users seen on it: a few kilobytes, however many
they are. Sketches of the same users add nothing to each other, so new events are summed up on
their own and merged into the days they belong to, late ones included, and a period's users come
from merging its days. The estimates' standard error is 1.04 / sqrt(2 ** precision), which is
0.8% for 14; each is within 5% all but surely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import utc_date
from silverline.sinks.compaction import read_current
from silverline.versions import current_version, publish_version

SUMMARY_DDL = "event_date date, users binary"


@dataclass(frozen=True)
class DailyUsers:
    """The summaries at ``path``, one row per day."""

    path: str
    precision: int = 14

    def read(self, spark: SparkSession) -> DataFrame:
        if current_version(spark, self.path) is None:
            return spark.createDataFrame([], SUMMARY_DDL)
        return read_current(spark, self.path, SUMMARY_DDL)

    def add(self, events: DataFrame) -> None:
        """Merge the users of ``events`` into their days. Adding events again changes nothing."""
        new = events.where("user_id is not null and timestamp is not null") \
            .groupBy(utc_date(F.col("timestamp")).alias("event_date")) \
            .agg(F.hll_sketch_agg(F.col("user_id").cast("long"), self.precision).alias("users"))
        merged = self.read(events.sparkSession).unionByName(new).groupBy("event_date") \
            .agg(F.hll_union_agg("users").alias("users"))
        publish_version(merged, self.path, input_bytes=0, target_file_bytes=1)

    def report(self, spark: SparkSession, days: int = 28) -> DataFrame:
        """Users active on each day that has any, and on it or the days before (``days`` in all)."""
        daily = self.read(spark)
        ahead = daily.select(F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("event_date"), "users")
        period = ahead.groupBy("event_date").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias(f"active_users_{days}d"))
        return daily.select("event_date", F.hll_sketch_estimate("users").cast("double").alias("active_users")).join(period, "event_date")
