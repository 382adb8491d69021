"""Deduplication by key.

``deduplicate`` keeps one whole row per key; null keys are equal to each other, so all
rows with a null key collapse to one. The survivor is chosen by a total order over the
remaining columns (the smallest row, nulls first), which makes reruns reproducible
and lets related outputs (such as a quarantine of dropped rows) agree on which copy
survived. The plan is a grouped aggregate with a map-side partial step, so a hot key
is collapsed inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_SURVIVOR = "_survivor"
_COPIES = "_copies"


def _holds_map(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_holds_map(field.dataType) for field in kind.fields)
    return isinstance(kind, MapType) or isinstance(kind, ArrayType) and _holds_map(kind.elementType)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
                arbitrary: bool = False) -> DataFrame:
    """One row per distinct ``keys`` value.

    ``order_by`` names the columns that decide the survivor (smallest wins, compared in
    that order, nulls first); by default all non-key columns in table order.
    ``arbitrary=True`` uses Spark's ``dropDuplicates`` and keeps whichever row comes
    first, which is cheaper when nothing depends on the choice.
    """
    keys = list(keys)
    if arbitrary:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    ranked = list(order_by) if order_by else rest
    ranked += [c for c in rest if c not in ranked]
    if any(_holds_map(df.schema[c].dataType) for c in rest):
        # Maps have no order of their own; they rank by their JSON text.
        order = [F.when(F.col(c).isNotNull(), F.to_json(F.struct(c))) if _holds_map(df.schema[c].dataType) else F.col(c)
                 for c in ranked]
        survivor = F.min_by(F.struct(*rest), F.struct(*order)).alias(_SURVIVOR)
    else:
        survivor = F.min(F.struct(*[F.col(c) for c in ranked])).alias(_SURVIVOR)
    picked = df.groupBy(*keys).agg(survivor)
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"{_SURVIVOR}.{c}").alias(c) for c in rest]).select(*df.columns)


def survivors_with_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every distinct row with its copy count and whether it is its key's survivor.

    Output: the input columns plus ``_copies`` (how many identical rows it stands for)
    and ``_is_survivor`` (true for exactly one distinct row per key: the one
    ``deduplicate`` keeps). Identical rows are collapsed first, so this stays cheap and
    skew-safe even when one key holds a large share of all rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    best = (distinct_rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys])
            .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias(_SURVIVOR)))
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    joined = distinct_rows.join(best, cond, "inner")
    is_survivor = F.struct(*[F.col(c) for c in rest]).eqNullSafe(F.col(_SURVIVOR))
    return joined.select(*[F.col(c) for c in df.columns], F.col(_COPIES),
                         is_survivor.alias("_is_survivor"))
