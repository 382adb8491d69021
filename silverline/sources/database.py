"""Source databases read as whole-table snapshots.

A snapshot is every row and column of a table, read without an incremental cursor.
Two backends share one interface:

* ``JdbcDatabase``: a live database over JDBC (Postgres in production).
* ``ParquetDatabase``: a database export where each table is ``<root>/<name>.parquet``.

Large tables can be read in parallel slices of a numeric column. The slices are
half-open ranges; the first also takes values below the lower bound and nulls, the
last takes everything from its start upward, so every row is read exactly once
whatever bounds are given.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def check_identifier(name: str) -> str:
    """Refuse table and column names that are not plain (optionally schema-qualified) identifiers."""
    if not _IDENTIFIER.match(name or ""):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses that split a table into ``slices`` disjoint parts covering every row.

    The stride is ``(upper - lower) / slices``; the first slice also takes values below
    ``lower`` and nulls, the last everything from its start upward.
    """
    check_identifier(column)
    if slices < 1:
        raise ValueError("slices must be at least 1")
    # No more slices than distinct values in the range.
    slices = min(slices, max(upper - lower, 1))
    if slices == 1:
        return ["1 = 1"]
    stride = (upper - lower) / slices
    bounds = [int(lower + round(i * stride)) for i in range(1, slices)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


@dataclass(frozen=True)
class Slicing:
    column: str
    lower: int
    upper: int
    slices: int


def even_slicing(keys: DataFrame, column: str, slices: int) -> Slicing:
    """Slices over the whole range of an integer column, from its least to its greatest value."""
    return slicing_over(keys.agg(F.min(column), F.max(column)), column, slices)


def slicing_over(key_range: DataFrame, column: str, slices: int) -> Slicing:
    """Slices over a range given as a row of its least and its greatest value."""
    least, greatest = key_range.first()
    return Slicing(column, int(least or 0), int(greatest or 0) + 1, slices)


class SourceDatabase(Protocol):
    def has_table(self, spark: SparkSession, table: str) -> bool: ...

    def read(self, spark: SparkSession, table: str, slicing: Slicing | None = None) -> DataFrame: ...

    def key_range(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        """One row with the least and the greatest value of a column."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A database reached over JDBC. ``properties`` carries user, password and driver."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000

    def options(self) -> dict[str, str]:
        return {"fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true", **self.properties}

    def has_table(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table).schema
            return True
        except Exception:
            return False

    def read(self, spark: SparkSession, table: str, slicing: Slicing | None = None) -> DataFrame:
        check_identifier(table)
        if slicing is None:
            return spark.read.jdbc(self.url, table, properties=self.options())
        preds = slice_predicates(slicing.column, slicing.lower, slicing.upper, slicing.slices)
        return spark.read.jdbc(self.url, table, predicates=preds, properties=self.options())

    def key_range(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        """One row with the least and the greatest value of a column, found by the database."""
        query = f"(SELECT min({check_identifier(column)}) AS least, max({column}) AS greatest FROM {check_identifier(table)}) bounds"
        return spark.read.jdbc(self.url, query, properties=self.options())


def nanosecond_columns(path: str) -> dict[str, bool]:
    """Columns stored as ``TIMESTAMP(NANOS)`` in a local Parquet export, mapped to whether
    they are instants (adjusted to UTC). Only the footer of one file is read."""
    import glob
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    local = path[len("file:"):] if path.startswith("file:") else path
    files = [local] if os.path.isfile(local) else sorted(
        f for f in glob.glob(os.path.join(local, "**", "*.parquet"), recursive=True)
        if not os.path.basename(f).startswith(("_", ".")))
    if not files:
        return {}
    schema = pq.read_schema(files[0])
    return {f.name: f.type.tz is not None for f in schema
            if pa.types.is_timestamp(f.type) and f.type.unit == "ns"}


@dataclass(frozen=True)
class ParquetDatabase:
    """A database export: table ``name`` is the Parquet file or folder ``<root>/<name>.parquet``.

    Exports written with nanosecond timestamps (common from pandas) are read with
    Spark's ``nanosAsLong`` switch, set on the session, and turned into microsecond
    instants or zone-less timestamps; the detection reads one footer and works for
    exports on the local file system.
    """

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{check_identifier(table)}.parquet"

    def _read_whole(self, spark: SparkSession, table: str) -> DataFrame:
        from pyspark.errors import AnalysisException

        from silverline.functions.calendar import instant_from_nanos, local_from_nanos

        path = self.path(table)
        try:
            return spark.read.parquet(path)
        except AnalysisException as err:
            if "TIMESTAMP(NANOS" not in str(err):
                raise
        nanos = nanosecond_columns(path)
        if not nanos:
            raise ValueError(f"{path} has nanosecond timestamps that could not be located")
        switch = "spark.sql.legacy.parquet.nanosAsLong"
        before = spark.conf.get(switch)
        spark.conf.set(switch, "true")
        try:
            # The schema is settled here; a schema given to a later read needs no switch.
            raw = spark.read.schema(spark.read.parquet(path).schema).parquet(path)
        finally:
            spark.conf.set(switch, before)
        return raw.withColumns({
            name: (instant_from_nanos(F.col(name)) if is_instant else local_from_nanos(F.col(name)))
            for name, is_instant in nanos.items()})

    def key_range(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        return self._read_whole(spark, table).agg(F.min(column), F.max(column))

    def has_table(self, spark: SparkSession, table: str) -> bool:
        from silverline import fs

        try:
            return fs.exists(spark, self.path(table))
        except ValueError:
            return False

    def read(self, spark: SparkSession, table: str, slicing: Slicing | None = None) -> DataFrame:
        whole = self._read_whole(spark, table)
        if slicing is None:
            return whole
        parts = [whole.where(F.expr(p)) for p in
                 slice_predicates(slicing.column, slicing.lower, slicing.upper, slicing.slices)]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionAll(part)
        return out
