"""Command-line entry for scheduled runs (``spark-submit -m`` or ``python -m silverline.cli``).

    validate-configs --configs DIR
    ingest           --configs DIR --lake URI [--jdbc-url URL | --export-dir DIR]
                     [--connection ID=SOURCE ...]
    refresh          --lake URI [--warehouse-jdbc URL]
    land-events      --lake URI --brokers HOSTS --topic NAME [--trigger "1 minute"]

Credentials for JDBC come from the environment variables named by ``--user-env`` and
``--password-env``; they are never taken on the command line. For a connection named ``ID``,
the same variables with ``_ID`` appended come first.
"""

from __future__ import annotations

import argparse
import os
import sys

from silverline.layout import Lake
from silverline.session import build_session, object_store_settings


def _jdbc_properties(args, connection: str = "") -> dict[str, str]:
    props = {}
    for name, variable in (("user", args.user_env), ("password", args.password_env)):
        value = os.environ.get(f"{variable}_{connection}") or os.environ.get(variable or "")
        if value:
            props[name] = value
    if args.driver:
        props["driver"] = args.driver
    return props


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="silverline", description="Run retail lakehouse jobs.")
    parser.add_argument("--user-env", default="DB_USER", help="variable holding the JDBC user")
    parser.add_argument("--password-env", default="DB_PASSWORD",
                        help="variable holding the JDBC password")
    parser.add_argument("--driver", default=None, help="JDBC driver class")
    parser.add_argument("--object-store-endpoint", default=None,
                        help="S3-compatible endpoint for s3a:// lakes (keys from "
                             "LAKE_ACCESS_KEY / LAKE_SECRET_KEY)")
    sub = parser.add_subparsers(dest="command", required=True)
    validate = sub.add_parser("validate-configs", help="report the load status of every config file")
    validate.add_argument("--configs", required=True, help="config folder")
    ingest = sub.add_parser("ingest", help="snapshot every configured database table into bronze")
    ingest.add_argument("--configs", required=True, help="config folder")
    ingest.add_argument("--lake", required=True, help="lake root URI")
    source = ingest.add_mutually_exclusive_group()
    source.add_argument("--jdbc-url", help="database of sources whose connection isn't listed")
    source.add_argument("--export-dir", help="the same as a folder of <table>.parquet exports")
    ingest.add_argument("--connection", action="append", default=[], metavar="ID=SOURCE",
                        help="database (jdbc:...) or export folder of the sources that name "
                             "this connection_id; can be repeated")
    refresh_cmd = sub.add_parser("refresh", help="rebuild silver and gold, optionally publish gold")
    refresh_cmd.add_argument("--lake", required=True, help="lake root URI")
    refresh_cmd.add_argument("--warehouse-jdbc", help="warehouse URL to publish gold to")
    land = sub.add_parser("land-events", help="stream the event topic into bronze until stopped")
    land.add_argument("--lake", required=True, help="lake root URI")
    land.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    land.add_argument("--topic", required=True, help="topic name")
    land.add_argument("--trigger", default="1 minute", help="micro-batch interval")
    args = parser.parse_args(argv)
    if args.command == "ingest":
        if not (args.jdbc_url or args.export_dir or args.connection):
            parser.error("ingest needs --jdbc-url, --export-dir or --connection")
        if not all("=" in item for item in args.connection):
            parser.error("--connection takes ID=SOURCE")

    from pyspark.sql import SparkSession

    extra = object_store_settings(args.object_store_endpoint) if args.object_store_endpoint else None
    spark = SparkSession.getActiveSession() or build_session(f"silverline-{args.command}",
                                                             extra=extra)
    if args.command == "validate-configs":
        from silverline.sources.configs import config_validation, read_config_folder

        config_validation(read_config_folder(spark, args.configs)).show(truncate=False)
    elif args.command == "ingest":
        from silverline.plans.ingest import ingest
        from silverline.sources.configs import read_config_folder
        from silverline.sources.database import JdbcDatabase, ParquetDatabase

        connections = dict(item.split("=", 1) for item in args.connection)
        default = args.jdbc_url or args.export_dir

        def database(connection: str | None):
            found = connections.get(connection, default)
            if found is None:
                raise LookupError(f"no source is given for connection {connection}")
            if found.startswith("jdbc:"):
                return JdbcDatabase(found, _jdbc_properties(args, connection or ""))
            return ParquetDatabase(found)

        report = ingest(spark, read_config_folder(spark, args.configs), database,
                        Lake(args.lake).bronze_root())
        report.show(truncate=False)
        if report.where("status != 'ok'").count():
            return 1
    elif args.command == "refresh":
        from silverline.plans.refresh import refresh
        from silverline.sinks.warehouse import JdbcWarehouse

        warehouse = (JdbcWarehouse(args.warehouse_jdbc, _jdbc_properties(args))
                     if args.warehouse_jdbc else None)
        refresh(spark, Lake(args.lake), warehouse).show(truncate=False)
    elif args.command == "land-events":
        from silverline.sources.topic import KafkaTopic
        from silverline.streaming import StreamTarget, land_events

        lake = Lake(args.lake)
        query = land_events(spark, KafkaTopic(args.brokers, args.topic),
                            StreamTarget.in_lake(lake, "bronze", "events_stream"),
                            trigger={"processingTime": args.trigger})
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
