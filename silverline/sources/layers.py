"""Reading lake layers back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from silverline.versions import LogState, current_version, versions_of


class LayerMissing(Exception):
    """A layer folder does not exist or holds no committed data."""


_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _missing(err: AnalysisException) -> bool:
    """Whether a read failed for want of data; any other failure must surface as it is."""
    return (err.getCondition() or "").startswith(_NOTHING_THERE)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under a layer prefix (a snapshot may be one file or a folder).

    Fails with ``LayerMissing`` when there is nothing to read, since a batch job must
    not silently produce empty output from a missing input.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        raise LayerMissing(f"nothing to read at {path}: {err.getCondition()}") from err


def read_landed(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Batch read of what a streaming file sink has committed so far.

    The folder itself is read (never a glob), so Spark consults the sink's
    ``_spark_metadata`` log and skips files of uncommitted or failed batches. With a
    declared ``schema`` an empty but started sink reads as zero rows. If the log has been
    rewritten, its latest version is read together with what the stream committed since.
    """
    if current_version(spark, versions_of(path)):
        state = LogState.of(spark, path)
        return state.read(spark, schema or spark.read.parquet(state.version).schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        raise LayerMissing(f"nothing landed at {path}: {err.getCondition()}") from err
