"""Remove exact duplicates from documents that keep arriving.

Two streams do the work, and both go on from their checkpoints when they are started again. The
first notes every new document's digest and where its row lies (file and row number). The second
keeps a state by digest, on disk and for good: how many documents have it, and the largest id
among them with the place of its row. Copies are added up before they reach the state, so a text
that a third of all documents share is no burden to one task.

A digest alone proves nothing. Whatever shares one is read again from its place and compared
byte for byte; texts that only share a digest are told apart.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import fs
from silverline.layout import join_path
from silverline.llm.common import checked_broadcast, materialise
from silverline.streaming.bronze import StreamTarget, run_to_end, start
from silverline.streaming.gold import read_changelog, start_changelog

AVAILABLE_NOW = {"availableNow": True}
PLACE = ["file", "row"]
BROADCAST = 100_000        # digests or places that are broadcast at most; more are joined by a shuffle
# State in RocksDB. Only what changed is saved, and no room is set aside in advance, since a
# state has as many stores as a shuffle has partitions.
_STATE = "spark.sql.streaming.stateStore."
ON_DISK = {f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           f"{_STATE}rocksdb.changelogCheckpointing.enabled": "true",
           f"{_STATE}rocksdb.allowFAllocate": "false"}


def normalised(text: str | Column = "text") -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state on disk."""
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    for name, value in ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class ExactDuplicates:
    """Duplicates among the Parquet documents at ``source``, known so far.

    ``source`` is one file or a folder that files are added to; ``folder`` holds what is known
    between runs. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str, digest: Callable[[Column], Column] = sha256) -> None:
        self.spark, self.source, self.digest = spark, source.rstrip("/"), digest
        self.digests = StreamTarget(join_path(folder, "digests"), join_path(folder, "_checkpoints/digests"))
        self.groups = StreamTarget(join_path(folder, "groups"), join_path(folder, "_checkpoints/groups"))
        self.schema = spark.read.parquet(self.source).select("doc_id", "text").schema

    def update(self, files_per_batch: int | None = None) -> None:
        """Take in the documents that have arrived since the last call."""
        folder, pattern = self.source, "*"
        if fs.is_file(self.spark, self.source):  # a stream reads folders
            folder, pattern = self.source.rsplit("/", 1)
        reader = self.spark.readStream.schema(self.schema).option("pathGlobFilter", pattern)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        noted = reader.parquet(folder).select("doc_id", self.digest(normalised()).alias("digest"), *_place())
        run_to_end(start(noted, self.digests, AVAILABLE_NOW, "document_digests"))
        arrived = self.spark.readStream.schema(self._noted().schema).parquet(self.digests.sink)
        groups = arrived.groupBy("digest").agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("doc_id", *PLACE)).alias("kept"))
        with _state_on_disk(self.spark):
            run_to_end(start_changelog(groups, self.groups, AVAILABLE_NOW, "documents_by_digest",
                                       self.spark.sparkContext.defaultParallelism))

    def _noted(self) -> DataFrame:
        return self.spark.read.parquet(self.digests.sink)

    def documents(self) -> DataFrame:
        """Every document with its group of equal texts.

        Columns: ``doc_id``, ``keep_id`` (the largest id of the group, whose row stays),
        ``group_size``, ``kept`` and ``digest``. Exactly one row of a group is kept, also if ids
        are repeated or null (a null id counts as the smallest).
        """
        noted = self._noted()
        if noted.isEmpty():
            return self._described(noted.withColumns({"size": F.lit(0).cast("long"), "kept": F.struct("doc_id", *PLACE)}))
        groups = materialise(read_changelog(self.spark, self.groups.sink, ["digest"]), "groups")
        mixed = self._mixed_digests(noted, groups)
        if mixed.isEmpty():
            return self._described(noted.join(groups, "digest"))
        texts = self._texts_at(noted.join(mixed, "digest", "left_semi"))
        by_text = texts.groupBy("digest", "text").agg(
            F.count(F.lit(1)).alias("size"), F.max(F.struct("doc_id", *PLACE)).alias("kept"))
        return self._described(noted.join(mixed, "digest", "left_anti").join(groups, "digest")).unionByName(
            self._described(texts.join(materialise(by_text, "mixed-texts"), ["digest", "text"])))

    def _mixed_digests(self, noted: DataFrame, groups: DataFrame) -> DataFrame:
        """Digests that different texts share, from comparing all texts whose digest isn't their own."""
        hits = noted.join(checked_broadcast(groups.where("size > 1").select("digest"), BROADCAST), "digest", "left_semi")
        texts = self._texts_at(hits).groupBy("digest", "text").agg(F.count(F.lit(1)).alias("copies"))
        return materialise(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts"))
                           .where("texts > 1").select("digest"), "mixed-digests")

    def _texts_at(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the text that lies at their place."""
        texts = self.spark.read.schema(self.schema).parquet(self.source).select(normalised().alias("text"), *_place())
        return texts.join(checked_broadcast(rows, BROADCAST), PLACE)

    @staticmethod
    def _described(rows: DataFrame) -> DataFrame:
        return rows.select(
            "doc_id", F.col("kept.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
            ((F.col("kept.file") == F.col("file")) & (F.col("kept.row") == F.col("row"))).alias("kept"), "digest")
