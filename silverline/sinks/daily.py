"""Tables partitioned by day, of which single days are read and replaced.

Each day is a folder of its own, so a job that names its days lists, reads and writes only
those, however long the history is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline import fs
from silverline.layout import join_path
from silverline.session import apply_lake_settings
from silverline.sources.layers import read_layer

_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # folder value that Spark gives to null


def on_days(column: str, days: Collection[dt.date | None]) -> Column:
    """Whether a row's day is one of ``days``, of which null can be one."""
    known = F.coalesce(F.col(column).isin([day for day in days if day is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in days else known


@dataclass(frozen=True)
class DailyTable:
    """The table at ``path``, partitioned by its date column ``day``."""

    path: str
    day: str

    def write(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._save(rows, "static")

    def read(self, spark: SparkSession, days: Collection[dt.date | None] | None = None) -> DataFrame:
        """The table, or only the given days of it; the day is the last column."""
        table = read_layer(spark, self.path)
        table = table.withColumn(self.day, F.col(self.day).cast("date"))
        return table if days is None else table.where(on_days(self.day, days))

    def replace_days(self, rows: DataFrame, days: Collection[dt.date | None]) -> None:
        """Replace each of ``days`` by its rows in ``rows``; other days' files stay untouched.

        A day without rows becomes empty, and rows of other days are left out. ``rows`` is
        read twice, so it should be a written or checkpointed table, and must not depend on
        the files that are replaced.
        """
        chosen = rows.where(on_days(self.day, days))
        # One value per calendar day at most, so this stays small for any number of rows.
        filled = {row[0] for row in chosen.select(self.day).distinct().collect()}
        self._save(chosen, "dynamic")
        for day in set(days) - filled:
            folder = join_path(self.path, f"{self.day}={_NO_DAY if day is None else day.isoformat()}")
            if fs.exists(rows.sparkSession, folder):
                rows.drop(self.day).limit(0).write.mode("overwrite").parquet(folder)

    def _save(self, rows: DataFrame, overwrite: str) -> None:
        apply_lake_settings(rows.sparkSession)
        # Small days get one file each; adaptive execution splits large ones over tasks.
        rows.hint("rebalance", self.day).write.mode("overwrite") \
            .option("partitionOverwriteMode", overwrite).partitionBy(self.day).parquet(self.path)
