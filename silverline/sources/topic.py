"""Event topics as batch or streaming DataFrames in Kafka's record shape.

* ``KafkaTopic``: a live topic (needs the Kafka connector on the classpath).
* ``RetainedTopic``: records already taken off a topic and kept as Parquet in the
  same record shape (``topic, partition, offset, timestamp, timestampType, key,
  value``), such as an archive of retained messages. As a stream it is a file
  source, so new files landing in the folder arrive as new micro-batches.

Both give identical columns, so decoding never depends on where records came from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

KAFKA_RECORD_DDL = ("topic string, partition int, offset bigint, timestamp timestamp, "
                    "timestampType int, key binary, value binary")


@dataclass(frozen=True)
class KafkaTopic:
    brokers: str
    topic: str
    extra: dict[str, str] = field(default_factory=dict)
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None

    def options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            # Splits large topic partitions so decoding is spread over more tasks.
            opts["minPartitions"] = str(self.min_partitions)
        opts.update(self.extra)
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        batch_opts = {k: v for k, v in self.options().items() if k != "maxOffsetsPerTrigger"}
        return spark.read.format("kafka").options(**batch_opts).load()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.options()).load()


@dataclass(frozen=True)
class RetainedTopic:
    """Parquet records in Kafka's shape at ``path``: a folder of files (optionally only
    those whose names match ``file_pattern``), or one Parquet file."""

    path: str
    file_pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None
    min_partitions: int | None = None

    def _location(self, spark: SparkSession) -> tuple[str, str]:
        from silverline import fs

        if fs.is_file(spark, self.path):
            # A file source lists folders, so a single file is read as its folder
            # filtered to that one name.
            parent, name = self.path.rstrip("/").rsplit("/", 1)
            return parent, name
        return self.path, self.file_pattern

    def _reader(self, spark: SparkSession, reader):
        folder, pattern = self._location(spark)
        reader = reader.schema(KAFKA_RECORD_DDL).option("pathGlobFilter", pattern)
        return reader.option("recursiveFileLookup", "true"), folder

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch read. Like Kafka's ``minPartitions``: if the files split into fewer scan
        tasks than ``min_partitions``, the raw records are spread round-robin first, so
        that the decode that follows runs on more cores. Nothing moves unless asked for."""
        reader, folder = self._reader(spark, spark.read)
        records = reader.parquet(folder)
        if self.min_partitions and records.rdd.getNumPartitions() < self.min_partitions:
            records = records.repartition(self.min_partitions)
        return records

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader, folder = self._reader(spark, spark.readStream)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(folder)
