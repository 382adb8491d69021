"""Parquet layer writes.

Every write replaces its target folder as a whole (``mode("overwrite")``). Spark's
commit protocol moves task output into place only at job commit, so a failed or
retried task leaves no partial files behind; the overwrite itself is not atomic for
concurrent readers, and reruns are idempotent instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from silverline.session import apply_lake_settings


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a whole silver or gold table; instants are stored as microseconds."""
    apply_lake_settings(df.sparkSession)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written.

    The count is gathered by an ``Observation`` during the write itself, so the input
    is read once.
    """
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write_layer(df.observe(observation, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(observation.get["rows"])
