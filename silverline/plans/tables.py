"""The retail inputs as a folder of tables, as the jobs receive them.

``tables_dir`` holds ``shop_orders``, ``shop_users`` (the source database's
``orders`` and ``users`` tables exported whole), ``event_messages`` (the topic's
retained records, in Kafka's record shape) and ``domain_configs`` (the config
folder: file name and text per file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.sources.database import ParquetDatabase
from silverline.sources.topic import RetainedTopic

ORDERS_TABLE = "shop_orders"
USERS_TABLE = "shop_users"
PREVIOUS_USERS_TABLE = "shop_users_previous"
MESSAGES_TABLE = "event_messages"
CONFIGS_TABLE = "domain_configs"


def source_database(tables_dir: str) -> ParquetDatabase:
    return ParquetDatabase(tables_dir)


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_database(tables_dir).read(spark, ORDERS_TABLE)


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_database(tables_dir).read(spark, USERS_TABLE)


def previous_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts as the snapshot of the day before had them."""
    return source_database(tables_dir).read(spark, PREVIOUS_USERS_TABLE)


# An export of one file may be a single scan task; its records are dealt to this many.
EXPORT_TASKS = 8


def topic(tables_dir: str) -> RetainedTopic:
    return RetainedTopic(f"{tables_dir.rstrip('/')}/{MESSAGES_TABLE}.parquet", min_partitions=EXPORT_TASKS)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic(tables_dir).read(spark)


def configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{CONFIGS_TABLE}.parquet")
