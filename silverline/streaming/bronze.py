"""Landing topic records in the bronze event log.

Records are decoded with the fixed event schema (permissively: a bad payload gives
an all-null row, nothing is dropped) and appended as Parquet files. The file sink's
``_spark_metadata`` log plus the checkpoint make each record land exactly once
across restarts; readers that read the folder see only committed files.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from silverline import fs
from silverline.layout import Lake
from silverline.plans.events import decode_records
from silverline.session import apply_lake_settings


class UnpairedSink(Exception):
    """A sink that already holds committed output has no checkpoint to resume from."""


@dataclass(frozen=True)
class StreamTarget:
    """A streaming sink and its checkpoint, always derived together."""

    sink: str
    checkpoint: str

    @classmethod
    def in_lake(cls, lake: Lake, layer: str, table: str) -> "StreamTarget":
        sink = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}[layer](table)
        return cls(sink=sink, checkpoint=lake.checkpoint(f"{layer}_{table}"))

    def check_pairing(self, spark: SparkSession) -> None:
        """Refuse to start when the sink has committed batches but the checkpoint is gone:
        a fresh checkpoint over an old sink would silently skip batch ids."""
        output = fs.list_names(spark, f"{self.sink}/_spark_metadata") or [
            name for name in fs.list_names(spark, self.sink) if not name.startswith(("_", "."))]
        if output and not fs.exists(spark, f"{self.checkpoint}/offsets"):
            raise UnpairedSink(f"sink {self.sink} has output but checkpoint "
                               f"{self.checkpoint} is missing")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Fix the number of state partitions of a stateful query started inside.

    A stateful query keeps the shuffle partition count of its first start for its
    whole life (it is stored in the checkpoint), so it is chosen here, about the
    number of executor cores, rather than inherited from batch-sized settings.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def start(df: DataFrame, target: StreamTarget, trigger: dict | None, name: str,
          output_mode: str = "append", fmt: str = "parquet",
          partitions: int | None = None) -> StreamingQuery:
    target.check_pairing(df.sparkSession)
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", target.checkpoint)
              .option("path", target.sink).queryName(name))
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


def land_events(spark: SparkSession, topic, target: StreamTarget,
                trigger: dict | None = None, name: str = "bronze_events") -> StreamingQuery:
    """Stream ``topic`` (a ``KafkaTopic`` or ``RetainedTopic``) into the bronze event log."""
    apply_lake_settings(spark)
    return start(decode_records(topic.read_stream(spark)), target, trigger, name)


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, however long that takes unless
    a timeout is given; raise if it failed."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
