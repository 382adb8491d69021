"""Bronze ingestion: whole-table snapshots of source databases, driven by configs.

A snapshot keeps every row and column unchanged (copies and nulls included, text
byte for byte, zone-less timestamps at microsecond precision) and replaces the
previous snapshot at ``<bronze>/<destination_path><table_name>.parquet``. The row
count is observed during the write, so the table is read once.

Config-driven ingest expands the loaded configs into table entries (a small control
list, one row per configured table) and snapshots each entry on its own: a failed
table is reported and the others continue. Entries with the same table and
destination are written once and reported once per entry.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.layout import join_path
from silverline.session import apply_lake_settings
from silverline.sinks.files import write_counted
from silverline.sources.configs import CleaningRules, parsed_configs
from silverline.sources.database import Slicing, SourceDatabase, check_identifier, slicing_over

_log = logging.getLogger(__name__)

REPORT_DDL = ("domain string, connection_id string, table_name string, destination string, "
              "rows bigint, status string")


def snapshot_destination(destination_path: str, table_name: str) -> str:
    """``destination_path`` immediately followed by ``<table_name>.parquet`` (no separator added)."""
    return f"{destination_path or ''}{table_name}.parquet"


def snapshot_table(spark: SparkSession, database: SourceDatabase, table: str, bronze_root: str,
                   destination_path: str, slicing: Slicing | None = None) -> int:
    """Replace one bronze snapshot with the whole table; return the rows written."""
    apply_lake_settings(spark)
    check_identifier(table)
    target = join_path(bronze_root, snapshot_destination(destination_path, table))
    return write_counted(database.read(spark, table, slicing), target)


@dataclass(frozen=True)
class TableEntry:
    domain: str
    connection_id: str | None
    table_name: str
    destination_path: str
    slice_column: str | None = None
    slices: int = 1
    clean: CleaningRules | None = None


def table_entries(configs: DataFrame) -> list[TableEntry]:
    """Database table entries of every loaded config (a control list, not data)."""
    loaded = parsed_configs(configs).where(F.col("status") == "loaded")
    exploded = loaded.select("domain", F.explode("tables").alias("t")).select("domain", "t.*")
    return [TableEntry(**{**row.asDict(), "destination_path": row.destination_path or "",
                          "clean": row.clean and CleaningRules(*row.clean)})
            for row in exploded.collect()]


def ingest(spark: SparkSession, configs: DataFrame,
           databases: Callable[[str | None], SourceDatabase], bronze_root: str,
           parallelism: int = 4) -> DataFrame:
    """Snapshot every configured database table; one report row per table entry.

    ``databases`` gives the database of a source's ``connection_id``; if it raises, that
    source's tables are reported as failed and others are none the worse. Where tables of
    different databases would replace each other, all of them fail. A table whose entry names a
    ``slice_column`` (integer) is read in that many parallel ``slices``.
    """
    entries = table_entries(configs)
    found: list[SourceDatabase] = []
    numbers: dict[str | None, int] = {}    # by connection: the number of its database in ``found``
    for connection_id in {entry.connection_id for entry in entries}:
        try:
            database = databases(connection_id)
        except Exception:
            _log.warning("There is no database for connection %s", connection_id, exc_info=True)
            continue
        if database not in found:
            found.append(database)
        numbers[connection_id] = found.index(database)

    def key(entry: TableEntry) -> tuple:
        return numbers.get(entry.connection_id), entry.table_name, entry.destination_path

    unique = {key(entry): entry for entry in entries if entry.connection_id in numbers}
    writers = Counter((table, destination) for _, table, destination in unique)

    def run(entry: TableEntry) -> tuple[int | None, str]:
        table, destination = entry.table_name, entry.destination_path
        try:
            if writers[table, destination] > 1:
                raise ValueError("several databases write to this destination")
            database = found[numbers[entry.connection_id]]
            if not database.has_table(spark, table):
                raise LookupError("the source has no such table")
            slicing = entry.slice_column and slicing_over(
                database.key_range(spark, table, entry.slice_column), entry.slice_column, entry.slices)
            return snapshot_table(spark, database, table, bronze_root, destination, slicing or None), "ok"
        except Exception:
            _log.warning("Snapshot of %s from %s to %s failed", table, entry.connection_id,
                         snapshot_destination(destination, table), exc_info=True)
            return None, "failed"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcome = dict(zip(unique, pool.map(run, unique.values()), strict=True))
    report = [(entry.domain, entry.connection_id, entry.table_name,
               snapshot_destination(entry.destination_path, entry.table_name), *outcome.get(key(entry), (None, "failed")))
              for entry in entries]
    return spark.createDataFrame(report, REPORT_DDL)
