"""Compacting tables and logs of many small Parquet files into few large ones.

``compact`` rewrites any folder of Parquet files into a versioned table. ``rewrite_log`` does so
for a log that a stream appends to, which goes on during the rewrite and after it; it can also
change the log's rows, for example to remove some. See ``silverline.versions`` for how readers
find the latest version.

The number of files comes from the size of the input's files, and the rewrite uses
``coalesce``, which merges input partitions without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.layout import join_path
from silverline.session import apply_lake_settings
from silverline.versions import LogState, current_version, publish_version, versions_of

TARGET_FILE_BYTES = 128 << 20


def read_current(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The table's highest marked version or, if it has none, the folder itself."""
    version = current_version(spark, table)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join_path(table, version) if version else table)


def _input_bytes(df: DataFrame) -> int:
    sizes = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    total = sizes.agg(F.sum("file_size")).first()[0]
    return int(total or 0)


def compact(spark: SparkSession, source: str, table: str, target_file_bytes: int = TARGET_FILE_BYTES,
            schema: str | None = None) -> str:
    """Rewrite ``source``'s rows into a new version of ``table``; return the version folder."""
    apply_lake_settings(spark)
    if source == table:
        content = read_current(spark, table, schema)
    else:
        content = (spark.read if schema is None else spark.read.schema(schema)).parquet(source)
    return publish_version(content, table, _input_bytes(content), target_file_bytes)


def rewrite_log(spark: SparkSession, log: str, schema: str, target_file_bytes: int = TARGET_FILE_BYTES,
                change: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Publish a new version of a streamed log, after ``change`` if given.

    What the stream commits meanwhile isn't part of the version and is read beside it. The
    files that the version replaces stay where they are; no reader uses them any more.
    """
    apply_lake_settings(spark)
    state = LogState.of(spark, log)
    rows = state.read(spark, schema)
    return publish_version(change(rows) if change else rows, versions_of(log), state.size(spark),
                           target_file_bytes, stands_for=state.covered + state.newer)
