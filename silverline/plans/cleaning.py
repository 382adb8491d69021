"""Silver tables cleaned by the rules in domain configs.

A table's entry in a config may have cleaning rules, each naming one column or a list:

    clean:
      key: order_id          # keep one row per value; nulls count as one value
      day: order_date        # leave the calendar date
      number: amount         # read text as a number, null if it isn't one
      positive: amount       # keep values above zero

They apply in this order, whatever the order in the config. Other columns pass unchanged. The
code names no table or column, so a new table needs a config and nothing else.
"""

from __future__ import annotations

import logging
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from silverline.functions import lenient_double, utc_date
from silverline.layout import join_path
from silverline.operators import deduplicate, keep_positive, stamp
from silverline.plans.ingest import TableEntry, snapshot_destination, table_entries
from silverline.sinks.files import write_counted
from silverline.sources.configs import CleaningRules
from silverline.sources.layers import read_layer

_log = logging.getLogger(__name__)

REPORT_DDL = ("domain string, table_name string, source_rows bigint, duplicate_rows bigint, "
              "rejected_rows bigint, silver_rows bigint, status string")


def one_per_key(bronze: DataFrame, rules: CleaningRules) -> DataFrame:
    """The rows that the ``key`` rule keeps."""
    unknown = {name for names in rules for name in names}.difference(bronze.columns)
    if unknown:
        raise ValueError(f"the table lacks {', '.join(sorted(unknown))}")
    return deduplicate(bronze, rules.key) if rules.key else bronze


def typed_and_valid(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """The ``day``, ``number`` and ``positive`` rules."""
    zoned = {name for name in rules.day if isinstance(rows.schema[name].dataType, TimestampType)}
    typed = rows.withColumns({name: utc_date(F.col(name)) if name in zoned else F.col(name).cast("date")
                              for name in rules.day})
    typed = typed.withColumns({name: lenient_double(F.col(name).cast("string")) for name in rules.number})
    for name in rules.positive:
        typed = keep_positive(typed, name)
    return typed


def clean_table(spark: SparkSession, source: str, target: str, rules: CleaningRules) -> tuple[int, int, int, int]:
    """Clean one bronze table into silver; its source, duplicate, rejected and silver rows."""
    bronze = read_layer(spark, source)
    kept = Observation()
    unique = one_per_key(bronze, rules).observe(kept, F.count(F.lit(1)).alias("rows"))
    silver_rows = write_counted(stamp(typed_and_valid(unique, rules)), target)
    source_rows, unique_rows = bronze.count(), kept.get["rows"]
    return source_rows, source_rows - unique_rows, unique_rows - silver_rows, silver_rows


def clean_configured(spark: SparkSession, configs: DataFrame, bronze_root: str, silver_root: str,
                     parallelism: int = 4) -> DataFrame:
    """Clean every configured table that has rules; one report row per table.

    Tables lie under ``silver_root`` as they do under ``bronze_root``. One that can't be cleaned
    is reported as failed, with null counts, and the others go on. That includes tables for
    which several configs have rules.
    """
    entries = [entry for entry in table_entries(configs) if entry.clean]
    places = [snapshot_destination(entry.destination_path, entry.table_name) for entry in entries]
    writers = Counter(places)

    def run(entry: TableEntry, place: str) -> tuple:
        try:
            if writers[place] > 1:
                raise ValueError("several configs have rules for this table")
            counts = clean_table(spark, join_path(bronze_root, place), join_path(silver_root, place), entry.clean)
            return entry.domain, entry.table_name, *counts, "ok"
        except Exception:
            _log.warning("Cleaning of %s failed", place, exc_info=True)
            return entry.domain, entry.table_name, None, None, None, None, "failed"

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return spark.createDataFrame(list(pool.map(run, entries, places)), REPORT_DDL)
