"""Writers: layer overwrites, bronze snapshots, warehouse tables, topics, compaction."""

from silverline.sinks.files import write_counted, write_layer
from silverline.sinks.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse

__all__ = ["CatalogWarehouse", "JdbcWarehouse", "Warehouse", "write_counted", "write_layer"]
