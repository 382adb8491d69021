"""Publishing gold tables to a reporting warehouse (reverse ETL).

Each publish replaces the whole table, so after two runs it equals the latest gold,
never a union of both.

* ``JdbcWarehouse``: a SQL database over JDBC. ``truncate=True`` keeps the table
  definition (grants, indexes) and only replaces rows.
* ``CatalogWarehouse``: tables in the Spark session's catalog, stored at an explicit
  location, for warehouses that read lake tables directly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from silverline.layout import join_path
from silverline.session import apply_lake_settings
from silverline.sources.database import check_identifier


class Warehouse(Protocol):
    def publish(self, df: DataFrame, table: str) -> None: ...

    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class JdbcWarehouse:
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    truncate: bool = False
    batch_size: int = 10_000
    write_partitions: int = 8

    def write_options(self) -> dict[str, str]:
        return {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.write_partitions),
            "truncate": "true" if self.truncate else "false",
            **self.properties,
        }

    def publish(self, df: DataFrame, table: str) -> None:
        check_identifier(table)
        df.write.jdbc(self.url, table, mode="overwrite", properties=self.write_options())

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        check_identifier(table)
        return spark.read.jdbc(self.url, table,
                               properties={"preferTimestampNTZ": "true", **self.properties})


@dataclass(frozen=True)
class CatalogWarehouse:
    """Tables ``<database>.<table>`` in the session catalog, data under ``location``."""

    database: str
    location: str

    def _name(self, table: str) -> str:
        return f"{check_identifier(self.database)}.{check_identifier(table)}"

    def publish(self, df: DataFrame, table: str) -> None:
        spark = df.sparkSession
        apply_lake_settings(spark)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {check_identifier(self.database)} "
                  f"LOCATION '{self.location}'")
        (df.write.mode("overwrite").format("parquet")
         .option("path", join_path(self.location, table))
         .saveAsTable(self._name(table)))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        spark.catalog.refreshTable(self._name(table))
        return spark.table(self._name(table))
