"""Grouped aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Group by ``keys`` (null is a group) and compute the named aggregate columns.

    Spark plans this as a partial aggregate in every task followed by a final one
    after the shuffle, so shuffle volume is bounded by distinct keys per task.
    """
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def count_by_value(column: str, values: Mapping[str, str]) -> dict[str, Column]:
    """One count per listed value of ``column``: exact, case-sensitive equality, 0 when none.

    Returned as measures for ``summarize``. ``count_if`` counts rows where the
    predicate is true, so null values and unlisted values count nowhere and a group
    with no match gets 0 rather than null (unlike a pivot).
    """
    return {alias: F.count_if(F.col(column) == F.lit(value)) for value, alias in values.items()}
