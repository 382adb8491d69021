"""Tables bucketed by key, which joins on that key read without shuffling them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from silverline import fs
from silverline.layout import join_path
from silverline.session import apply_lake_settings
from silverline.sources.database import check_identifier


@dataclass(frozen=True)
class BucketedTable:
    """The table ``name`` of the session's catalog, in ``buckets`` buckets by ``key``.

    A join reads one bucket per task, so ``buckets`` should leave each at a few hundred
    megabytes of the joined columns once the history is full. The number can't change
    later: it is part of the data's folder under ``location``, so that a table opened with
    another number is missing instead of wrongly read.
    """

    name: str
    location: str
    key: str
    buckets: int

    @property
    def path(self) -> str:
        return join_path(self.location, f"by_{self.key}_{self.buckets}")

    def exists(self, spark: SparkSession) -> bool:
        return fs.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table; a session that doesn't know it yet is told of it first."""
        check_identifier(self.name)
        if not spark.catalog.tableExists(self.name):
            stored = spark.read.parquet(self.path).schema
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in stored)
            spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) "
                      f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        return spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows, one file per bucket; files that are there stay as they are."""
        spark = rows.sparkSession
        apply_lake_settings(spark)
        if self.exists(spark):
            self.read(spark)
        self.spread(rows).write.mode("append").format("parquet").bucketBy(self.buckets, self.key) \
            .option("path", self.path).saveAsTable(check_identifier(self.name))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Rows shuffled as the table is bucketed, ready to be joined with it."""
        return rows.repartition(self.buckets, self.key)
