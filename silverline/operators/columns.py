"""Column-level steps: derive, flatten, filter and stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Replace columns in place or append new ones; every other column is kept."""
    return df.withColumns(columns)


def flatten(df: DataFrame, struct_col: str) -> DataFrame:
    """Promote the fields of one struct column to top-level columns, dropping the rest."""
    return df.select(f"{struct_col}.*")


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is greater than zero.

    Zero, negatives and null go. NaN is greater than every number in Spark's
    ordering, so a NaN value stays.
    """
    return df.where(F.col(column) > 0)


def stamp(df: DataFrame, name: str = "_processed_at", at: dt.datetime | None = None) -> DataFrame:
    """Add a processing-time column that is one constant instant for the whole query."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)
