"""Past versions of every row of a source table, kept from its daily snapshots.

A history has one row per version of a key: the values, the day of the first snapshot that
shows them (``valid_from``) and the day of the first later one that doesn't (``valid_to``, null
while current). Merging a snapshot writes one folder:

    <path>/day=2025-07-01/run=1/closed=false   every current row after that day
    <path>/day=2025-07-01/run=1/closed=true    rows that this day's snapshot ended
    <path>/_merged/2025-07-01.1                marker written once both are complete

So earlier days are never rewritten, readers see a merge as a whole or not at all, and a day
can be merged again, say after its snapshot was mended: the merge starts from the day before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from silverline import fs
from silverline.layout import join_path
from silverline.session import apply_lake_settings

PERIOD = ["valid_from", "valid_to"]


@dataclass(frozen=True)
class SnapshotHistory:
    """The history at ``path`` of a table whose rows are told apart by ``keys``."""

    path: str
    keys: tuple[str, ...]

    def merged_days(self, spark: SparkSession) -> dict[dt.date, int]:
        """Each merged day and its latest run."""
        runs: dict[dt.date, int] = {}
        for name in fs.list_names(spark, join_path(self.path, "_merged")):
            day, _, run = name.partition(".")
            if run.isdigit():
                runs[dt.date.fromisoformat(day)] = max(int(run), runs.get(dt.date.fromisoformat(day), 0))
        return runs

    def _folder(self, day: dt.date, run: int) -> str:
        return join_path(self.path, f"day={day}", f"run={run}")

    def _read(self, spark: SparkSession, runs: dict[dt.date, int], table: StructType) -> DataFrame:
        """Versions as they were after the latest of the given days."""
        schema = StructType([*table.fields, *(StructField(name, DateType()) for name in PERIOD), StructField("closed", BooleanType())])
        if not runs:
            return spark.createDataFrame([], schema)
        latest = max(runs)
        current = spark.read.schema(schema).parquet(self._folder(latest, runs[latest]))
        earlier = [self._folder(day, run) for day, run in runs.items() if day != latest]
        for folder in earlier:
            current = current.unionByName(spark.read.schema(schema).parquet(folder).where("closed"))
        return current

    def read(self, spark: SparkSession, table: StructType) -> DataFrame:
        """All versions; ``table`` is the schema of the snapshots."""
        return self._read(spark, self.merged_days(spark), table).drop("closed")

    def merge(self, snapshot: DataFrame, day: dt.date) -> None:
        """Take in the snapshot of ``day``, which has one row per key.

        Values are compared exactly, and nulls are equal. A snapshot older than the latest one
        merged is refused.
        """
        spark = snapshot.sparkSession
        apply_lake_settings(spark)
        runs = self.merged_days(spark)
        if runs and day < max(runs):
            raise ValueError(f"{day} is older than the latest merged snapshot, {max(runs)}")
        before = {merged: run for merged, run in runs.items() if merged < day}
        latest = {max(before): before[max(before)]} if before else {}
        current = self._read(spark, latest, snapshot.schema).where("not closed")
        run = runs.get(day, 0) + 1
        self._merged(current, snapshot, day).write.mode("overwrite").partitionBy("closed").parquet(self._folder(day, run))
        fs.write_text(spark, join_path(self.path, "_merged", f"{day}.{run}"), str(day))

    def _merged(self, current: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
        columns = snapshot.columns
        old = current.select(*(F.col(key).alias(f"old_{key}") for key in self.keys),
                             F.struct(*columns).alias("old"), F.col("valid_from").alias("since"))
        new = snapshot.select(*self.keys, F.struct(*columns).alias("new"))
        same_key = [F.col(f"old_{key}").eqNullSafe(F.col(key)) for key in self.keys]

        def version(values: str, since: Column, until: Column, there: Column) -> Column:
            return F.when(there, F.struct(F.col(values).alias("row"), since.alias("valid_from"), until.alias("valid_to")))

        never, today = F.lit(None).cast("date"), F.lit(day)
        unchanged = F.col("old").eqNullSafe(F.col("new"))
        versions = F.array_compact(F.array(
            version("old", F.col("since"), F.when(~unchanged, today), F.col("old").isNotNull()),
            version("new", today, never, F.col("new").isNotNull() & ~unchanged)))
        return old.join(new, same_key, "full_outer").select(F.explode(versions).alias("version")) \
            .select("version.row.*", "version.valid_from", "version.valid_to", F.col("version.valid_to").isNotNull().alias("closed"))
