"""Refreshes that readers see as a whole or not at all.

``refresh_published`` builds silver and gold in a folder of its own. Only when every table is
there does it write one small file that names them all, and readers go by the latest such file.
So they never find some tables new and others old, and a refresh that fails changes nothing.

    <root>/published/<run>/...     the tables that one refresh wrote
    <root>/_published/000001       where each table lies since the first complete refresh
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from silverline import fs
from silverline.layout import Lake, join_path
from silverline.plans.refresh import DAILY_SALES_TABLE, ENGAGEMENT_TABLE, RefreshPaths, refresh
from silverline.sinks.warehouse import Warehouse
from silverline.sources.layers import LayerMissing, read_layer

_MANIFESTS = "_published"
_IN_WAREHOUSE = {"gold/daily_sales": DAILY_SALES_TABLE, "gold/product_engagement": ENGAGEMENT_TABLE}


class RefreshFailed(Exception):
    """A refresh broke off; readers still have the tables of the last complete one."""


@dataclass(frozen=True)
class PublishedTables:
    """The tables of one complete refresh. A reader that keeps this object keeps its view."""

    number: int
    paths: dict[str, str]   # by layer and table, such as gold/daily_sales

    @classmethod
    def latest(cls, spark: SparkSession, lake: Lake) -> "PublishedTables":
        folder = join_path(lake.root, _MANIFESTS)
        number = max((int(name) for name in fs.list_names(spark, folder) if name.isdigit()), default=0)
        return cls(number, json.loads(fs.read_text(spark, join_path(folder, f"{number:06d}"))) if number else {})

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        path = self.paths.get(f"{layer}/{table}")
        if path is None:
            raise LayerMissing(f"no complete refresh has written {layer}/{table}")
        return read_layer(spark, path)


def refresh_published(spark: SparkSession, lake: Lake, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild silver and gold from bronze and publish them together; one report row per table.

    A table that the refresh skips, for want of events, stays as it was. The warehouse gets its
    copies afterwards. If anything fails before the tables are published, what was written is
    removed and ``RefreshFailed`` is raised; so it is if another refresh was faster.
    """
    before = PublishedTables.latest(spark, lake)
    try:
        with fs.new_folder(spark, join_path(lake.root, "published")) as folder:
            written = RefreshPaths.for_lake(replace(lake, root=folder))
            bronze = RefreshPaths.for_lake(lake)
            report = refresh(spark, lake, paths=replace(
                written, bronze_orders=bronze.bronze_orders, bronze_events=bronze.bronze_events))
            places = {"silver/orders": written.silver_orders, "silver/events": written.silver_events,
                      "gold/daily_sales": written.gold_daily_sales, "gold/product_engagement": written.gold_engagement}
            new = {f"{row['layer']}/{row['table_name']}" for row in report.where("status = 'written'").collect()}
            paths = before.paths | {name: path for name, path in places.items() if name in new}
            fs.write_text(spark, join_path(lake.root, _MANIFESTS, f"{before.number + 1:06d}"), json.dumps(paths))
    except Exception as err:
        raise RefreshFailed(f"refresh {before.number + 1} of {lake.root} failed") from err
    if warehouse is not None:
        for name in sorted(new & set(_IN_WAREHOUSE)):
            warehouse.publish(read_layer(spark, paths[name]), _IN_WAREHOUSE[name])
    return report
