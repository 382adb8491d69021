"""Helpers the corpus operators share: written intermediates, checked broadcasts, row order."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.session import new_run_root

# A side of a join is broadcast only up to this many (narrow) rows.
BROADCAST_ROWS = 2_000_000


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The result survives lost executors and is computed once, however often it is read.
    """
    path = new_run_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow join side for broadcast if it has at most ``rows`` rows.

    A larger side is returned as it is, and the join shuffles.
    """
    return F.broadcast(side) if side.count() <= rows else side


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_buckets(df: DataFrame, key: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the number of the key range a row falls in, ascending with ``key``.

    Bounds are approximate quantiles, so ranges hold similar row counts. Equal keys share
    a bucket; null keys are in bucket -1.
    """
    buckets = buckets or 4 * shuffle_partitions(df.sparkSession)
    value = "__range_value"
    ids = df.select(F.col(key).cast("double").alias(value)).where(F.col(value).isNotNull())
    steps = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(ids.approxQuantile(value, steps, 0.1 / buckets)))
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol=name, handleInvalid="keep") \
        .transform(df.withColumn(value, F.coalesce(F.col(key).cast("double"), F.lit(0.0))))
    return bucketed.withColumn(
        name, F.when(F.col(key).isNull(), -1).otherwise(F.col(name).cast("int"))).drop(value)


def number_rows(df: DataFrame, key: str, name: str, ties: list[str]) -> tuple[DataFrame, int]:
    """Add ``name``: the row's number from 0 in the order of ``key`` then ``ties``.

    Rows are numbered inside key ranges, and a range starts where the ranges below it end,
    so no task sees more than one range. Returns the table and the number of rows.
    """
    bucket = "__range"
    ranged = range_buckets(df, key, bucket)
    sizes = sorted((row[bucket], row["count"]) for row in ranged.groupBy(bucket).count().collect())
    starts, total = [], 0
    for number, count in sizes:
        starts.append((number, total))
        total += count
    if not starts:
        return df.withColumn(name, F.lit(0).cast("long")), 0
    offsets = df.sparkSession.createDataFrame(starts, f"{bucket} int, __start long")
    order = Window.partitionBy(bucket).orderBy(key, *ties)
    numbered = ranged.withColumn("__row", F.row_number().over(order)) \
        .join(F.broadcast(offsets), bucket)
    return numbered.withColumn(name, F.col("__start") + F.col("__row") - 1) \
        .drop(bucket, "__start", "__row"), total
