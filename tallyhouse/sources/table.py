"""Parquet tables in the session's catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import default_settings
from tallyhouse.sources import catalog, files, staging
from tallyhouse.sources.datasets import rebalance, parquet_writer, read_dataset
from tallyhouse.sources.partitions import (
    Partition,
    folder_columns,
    partition_filter,
    parse_partition_path,
    with_partition_keys,
)

LAYOUT_FILE = "_layout.json"
# Partition discovery only needs a directory listing, not the size of every file.
SKIP_STATS_SETTINGS = {"spark.sql.hive.gatherFastStats": "false"}


class UnfinishedWriteError(RuntimeError):
    """Raised when a table contains a partial write."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files and its ``namespace.table`` catalog name.

    The directory stores its own metadata, so the table outlives its catalog entry. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    name: str
    path: str
    partition_by: tuple[str, ...] = ()
    namespace_folder: str | None = None

    def exists(self) -> bool:
        """Return whether the table exists in storage, regardless of catalog registration."""
        return files.exists(self.spark, self.path) or self._is_changing()

    def replace(self, df: DataFrame) -> None:
        """Create the table or overwrite its schema and data. ``df`` may read from the table itself.

        The old table stays readable until the new one is complete, even if the write fails.
        """
        self.publish()
        keyed_df = with_partition_keys(df, self.partition_by)
        columns = folder_columns(keyed_df.columns, self.partition_by)
        with staging.new_stage(self.spark, self.path) as stage:
            with parquet_writer(rebalance(keyed_df, columns), columns) as writer:
                writer.save(f"{stage.path}/new")
            self._write_layout(f"{stage.path}/new", keyed_df.schema)
            catalog.drop_conflicting_table(self.spark, self.name, self.path)
        staging.commit(self.spark, stage.path, [staging.TABLE_ROOT])
        self.publish()

    def append(self, df: DataFrame, file_prefix: str = "part") -> None:
        """Append ``df`` as new files, creating the table if needed."""
        self.open(df.schema)
        self.require_columns(df)
        keyed_df = with_partition_keys(df, self.partition_by)
        columns = self.folder_columns()
        with staging.new_stage(self.spark, self.path) as stage:
            with parquet_writer(rebalance(keyed_df, columns), columns) as writer:
                writer.option("mapreduce.output.basename", file_prefix).save(stage.path)
            staged_files = files.glob_relative(
                self.spark, stage.path, "*/" * len(columns) + "*.parquet"
            )
            folders = {name.rpartition("/")[0] for name in staged_files}
            self.add_partitions(
                [parse_partition_path(folder, len(columns)) for folder in folders]
            )
            for name in staged_files:
                files.move(self.spark, f"{stage.path}/{name}", f"{self.path}/{name}")
        stage.remove()
        self.spark.catalog.refreshTable(self.name)

    def publish(self) -> None:
        """Publish all committed stages, including any left by an interrupted job."""
        for stage, manifest in staging.list_committed_stages(
            self.spark, self.path
        ).items():
            is_registered = self._is_registered()
            staging.swap_staged_folders(self.spark, self.path, stage, **manifest)
            if is_registered and staging.TABLE_ROOT not in manifest["filled"]:
                partitions_to_add, partitions_to_drop = (
                    [
                        parse_partition_path(folder, len(self.partition_by))
                        for folder in manifest[change]
                    ]
                    for change in ("filled", "emptied")
                )
                catalog.drop_partitions(
                    self.spark, self.name, self.folder_columns(), partitions_to_drop
                )
                self.add_partitions(partitions_to_add)
            else:
                self.unregister()
                self.register()
            staging.retire_stage(self.spark, self.path, stage)

    def open(self, schema: StructType) -> None:
        """Prepare for writes: publish pending commits, then create and register the table if needed."""
        self.publish()
        if not self.exists():
            empty_df = self.spark.read.schema(schema).parquet()
            self._write_layout(
                self.path, with_partition_keys(empty_df, self.partition_by).schema
            )
        self._ensure_registered()

    def require_columns(self, df: DataFrame) -> None:
        """Raise unless ``df`` has the table's columns and types, in any order."""
        expected = self.read().dtypes
        if sorted(df.dtypes) != sorted(expected):
            raise ValueError(f"{self.name} has the columns {expected}, not {df.dtypes}")

    def register(self) -> None:
        """Register the table and all its partitions in the catalog without modifying any files."""
        if not self._is_registered():
            if namespace := self.name.rpartition(".")[0]:
                catalog.ensure_namespace(self.spark, namespace, self.namespace_folder)
            schema = self._stored_schema()
            columns = folder_columns(schema.names, self.partition_by)
            catalog.register_table(self.spark, self.name, self.path, schema, columns)
        if self.partition_by:
            with default_settings(self.spark, SKIP_STATS_SETTINGS):
                self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def unregister(self) -> None:
        """Drop the catalog entry and keep the files."""
        if self._is_registered():
            catalog.drop_table(self.spark, self.name)

    def add_partitions(self, partitions: Sequence[Partition]) -> None:
        """Register the given partitions and refresh the table, without listing other partitions."""
        if self.partition_by:
            catalog.add_partitions(
                self.spark, self.name, self.folder_columns(), partitions
            )
        self.spark.catalog.refreshTable(self.name)

    def folder_columns(self) -> list[str]:
        """Return the physical partition columns used in directory names."""
        self._ensure_registered()
        return folder_columns(self.spark.table(self.name).columns, self.partition_by)

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the table, optionally limited to partitions returned by ``collect_partitions``."""
        df = self.read_with_keys()
        columns = folder_columns(df.columns, self.partition_by)
        if partitions is not None:
            df = df.filter(partition_filter(columns, partitions))
        return df.drop(*set(columns).difference(self.partition_by))

    def read_with_keys(self) -> DataFrame:
        """Read the catalog table, including the keys derived from string partition columns."""
        if self._is_changing():
            raise UnfinishedWriteError(
                f"{self.name} is being rewritten; if that job has stopped, run it again"
            )
        self._ensure_registered()
        return self.spark.table(self.name)

    def _is_changing(self) -> bool:
        return bool(staging.list_committed_stages(self.spark, self.path))

    def _ensure_registered(self) -> None:
        if not self._is_registered():
            self.register()

    def _is_registered(self) -> bool:
        if not self.spark.catalog.tableExists(self.name):
            return False
        location = catalog.table_location(self.spark, self.name)
        if location != files.qualify_path(self.spark, self.path):
            raise ValueError(f"{self.name} belongs to {location}, not to {self.path}")
        return True

    def _write_layout(self, folder: str, schema: StructType) -> None:
        # Paths don't record partition column types, and an empty table has no data files.
        columns = folder_columns(schema.names, self.partition_by)
        data_fields = [field for field in schema if field.name not in columns]
        stored_schema = StructType(data_fields + [schema[name] for name in columns])
        layout = {
            "schema": stored_schema.jsonValue(),
            "partition_by": self.partition_by,
        }
        files.write_json(self.spark, f"{folder}/{LAYOUT_FILE}", layout)

    def _stored_schema(self) -> StructType:
        if layout := files.read_json(self.spark, f"{self.path}/{LAYOUT_FILE}"):
            return StructType.fromJson(layout["schema"])
        if files.exists(self.spark, f"{self.path}/_temporary"):
            raise UnfinishedWriteError(
                f"{self.path} is being written, or its writer has stopped"
            )
        return read_dataset(self.spark, self.path).schema
