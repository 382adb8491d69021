"""Domain config files: which source tables each domain snapshots into bronze.

A config is one YAML file. Only names ending exactly in ``.yaml`` are loaded. Each
file is parsed on its own, so an unparsable file is reported and never stops the
others. Parsing runs in a vectorised pandas UDF over a (file_name, content) table,
which can come from a config folder (``read_config_folder``) or any table of files.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# The parser runs inside Python workers; ship this module's code with the UDF so the
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_DOMAIN = "default_domain"
DATABASE_TYPE = "database"
DEFAULT_SLICES = 32        # parallel reads of a table that names a slice_column

PARSED_DDL = (
    "status string, domain string, database_tables int, other_sources int, "
    "tables array<struct<connection_id: string, table_name: string, destination_path: string, "
    "slice_column: string, slices: int, clean: struct<key: array<string>, day: array<string>, "
    "number: array<string>, positive: array<string>>>>, "
    "message string"
)


class CleaningRules(NamedTuple):
    """The columns that each cleaning rule of a table names (see ``silverline.plans.cleaning``)."""

    key: list[str]
    day: list[str]
    number: list[str]
    positive: list[str]


def parse_rules(rules) -> dict[str, list[str]] | None:
    """A table's cleaning rules, each with a list of columns; None if it has none."""
    if rules is None:
        return None
    if not isinstance(rules, dict) or not set(rules) <= set(CleaningRules._fields):
        raise ValueError(f"cleaning rules must be among {', '.join(CleaningRules._fields)}")
    columns = {name: rules.get(name) or [] for name in CleaningRules._fields}
    return {name: [str(column) for column in (found if isinstance(found, list) else [found])]
            for name, found in columns.items()}


def _text(value) -> str | None:
    return None if value is None else str(value)


def parse_config(file_name: str | None, content: str | None) -> dict:
    """Parse one config file into its load status and declared database tables."""
    import yaml

    empty = {"status": None, "domain": None, "database_tables": None, "other_sources": None,
             "tables": None, "message": None}
    if file_name is None or not file_name.endswith(".yaml"):
        return {**empty, "status": "ignored"}
    try:
        doc = yaml.safe_load(content or "")
    except Exception as err:  # besides syntax errors, values such as an impossible date
        return {**empty, "status": "invalid", "message": f"{err}".partition("\n")[0] or type(err).__name__}
    if doc is None:
        return {**empty, "status": "empty", "message": "empty config file"}
    if not isinstance(doc, dict):
        return {**empty, "status": "invalid", "message": "config is not a mapping"}
    sources = doc.get("sources") or []
    if not isinstance(sources, list):
        return {**empty, "status": "invalid", "message": "sources is not a list"}
    tables, others = [], 0
    for source in sources:
        if isinstance(source, dict) and source.get("type") == DATABASE_TYPE:
            for table in source.get("tables") or []:
                if isinstance(table, dict):
                    try:
                        rules = parse_rules(table.get("clean"))
                    except ValueError as err:
                        return {**empty, "status": "invalid", "message": str(err)}
                    tables.append({"connection_id": _text(source.get("connection_id")),
                                   "table_name": _text(table.get("table_name")),
                                   "destination_path": _text(table.get("destination_path")),
                                   "slice_column": _text(table.get("slice_column")),
                                   "slices": table["slices"] if isinstance(table.get("slices"), int) else DEFAULT_SLICES,
                                   "clean": rules})
        else:
            others += 1
    domain = doc.get("domain", DEFAULT_DOMAIN)
    return {"status": "loaded", "domain": _text(domain), "database_tables": len(tables),
            "other_sources": others, "tables": tables, "message": None}


def _parse_batch(file_names: pd.Series, contents: pd.Series) -> pd.DataFrame:
    rows = [parse_config(None if pd.isna(f) else f, None if c is None else c)
            for f, c in zip(file_names, contents)]
    return pd.DataFrame(rows, columns=["status", "domain", "database_tables", "other_sources",
                                       "tables", "message"])


def parsed_configs(files: DataFrame) -> DataFrame:
    """(file_name, content) -> one parsed row per file (status, domain, counts, tables)."""
    # Spark repeats a deterministic function for every field that is read from its result, each time
    # in Python workers of its own.
    parse = pandas_udf(_parse_batch, PARSED_DDL).asNondeterministic()
    parsed: Column = parse(F.col("file_name"), F.col("content"))
    return files.select("file_name", parsed.alias("cfg")).select("file_name", "cfg.*")


def config_validation(files: DataFrame) -> DataFrame:
    """Per file: load status, domain and how many database tables and other sources."""
    return parsed_configs(files).select("file_name", "status", "domain", "database_tables",
                                        "other_sources")


def read_config_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in a config folder as (file_name, content); none if it is missing.

    File sources skip zero-length files, so empty files (which must still be reported)
    are taken from the folder listing with empty content.
    """
    from silverline import fs

    listing = fs.list_files(spark, folder)
    empty = spark.createDataFrame([(name, "") for name, size in listing if size == 0],
                                  "file_name string, content string")
    if not any(size > 0 for _, size in listing):
        return empty
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    filled = files.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
                          F.col("content").cast("string").alias("content"))
    return filled.unionByName(empty)
