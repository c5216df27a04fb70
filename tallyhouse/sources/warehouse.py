"""Storage paths and table definitions for each warehouse layer."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from tallyhouse.schema import SILVER_PARTITIONS
from tallyhouse.session import get_checkpoint_dir
from tallyhouse.sources import files
from tallyhouse.sources.model_store import ModelStore
from tallyhouse.sources.table import LAYOUT_FILE, Table


@dataclass(frozen=True)
class Warehouse:
    """A root directory, given as any Hadoop URI, and the catalog namespace of its tables."""

    spark: SparkSession
    root: str
    namespace: str = "db"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return an empty warehouse with a unique namespace in the session's checkpoint directory."""
        name = f"tallyhouse_{uuid.uuid4().hex}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", name)

    @property
    def bronze(self) -> str:
        """Path to the raw order lines and their lineage columns."""
        return self.folder("bronze")

    @property
    def bronze_table(self) -> Table:
        """The bronze layer as a table, for jobs that append to it."""
        return self.table("bronze")

    @property
    def quarantine(self) -> str:
        """Path to the bronze rows rejected from silver."""
        return self.folder("quarantine")

    @property
    def silver(self) -> Table:
        """Typed order lines, partitioned by product line and order month."""
        return self.table("sales_silver", *SILVER_PARTITIONS)

    @property
    def sales_view(self) -> str:
        """Name of the SQL view that exposes silver without its partition columns."""
        return f"{self.namespace}.sales"

    @property
    def sales_between(self) -> str:
        """Name of the SQL table function that reads silver for a date range."""
        return f"{self.namespace}_sales_between"

    @property
    def gold(self) -> Table:
        """Monthly totals per product line."""
        return self.table("sales_gold")

    @property
    def daily_sales(self) -> Table:
        """Live daily totals per product line."""
        return self.table("daily_sales")

    @property
    def forecast_tracking(self) -> Table:
        """Live sales versus forecasts, partitioned by month."""
        return self.table("forecast_tracking", "ds")

    @property
    def features(self) -> str:
        """Path to the training features for the product line models."""
        return self.folder("features")

    @property
    def line_models(self) -> ModelStore:
        """Model store with one model per family and product line."""
        return self.models_per("productline")

    @property
    def product_models(self) -> ModelStore:
        """Model store with one model per family and product."""
        return self.models_per("productcode")

    def models_per(self, key: str) -> ModelStore:
        """Return the model store for series identified by the order column ``key``."""
        return ModelStore(self.table(f"{key}_models", "family"))

    def forecast_history(self, key: str) -> Table:
        """Return the table of all forecasts issued per ``key``, partitioned by issue month."""
        return self.table(f"{key}_forecast_history", "issue_month")

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, *partition_by: str) -> Table:
        """Return a table in this namespace, stored in the directory of the same name."""
        return self._table_at(name, self.folder(name), partition_by)

    def attach(self, name: str, path: str, *partition_by: str) -> Table:
        """Register external Parquet files as a table in this namespace without copying them."""
        table = self._table_at(name, path, partition_by)
        table.register()
        return table

    def stored_tables(self) -> list[Table]:
        """List the tables stored under the root, including those not registered in the catalog."""
        return [
            self.table(folder.rpartition("/")[2], *layout["partition_by"])
            for folder in files.list_children(self.spark, self.root)
            if (layout := files.read_json(self.spark, f"{folder}/{LAYOUT_FILE}"))
        ]

    def _table_at(self, name: str, path: str, partition_by: tuple[str, ...]) -> Table:
        namespace_folder = self.folder(f"{self.namespace}.db")
        return Table(
            self.spark, f"{self.namespace}.{name}", path, partition_by, namespace_folder
        )
