"""Catalog operations for namespaces and tables. These never write or delete data files."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.partitions import Partition


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it doesn't exist.

    Dropping a namespace deletes its directory, so ``location`` must not contain data.
    """
    location_args = {"folder": files.qualify_path(spark, location)} if location else {}
    location_clause = "LOCATION :folder" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) {location_clause}",
        args={"name": namespace} | location_args,
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. The library's tables are external, so their files are kept."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def drop_conflicting_table(spark: SparkSession, name: str, path: str) -> None:
    """Drop table ``name`` if its location differs from ``path``, keeping its files."""
    location = files.qualify_path(spark, path)
    if spark.catalog.tableExists(name) and table_location(spark, name) != location:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is a managed table; replacing it would delete its files"
            )
        drop_table(spark, name)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register existing Parquet files as a table. Partitions must be recovered separately."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()}) "
        f"USING parquet {partition_clause} LOCATION :path",
        args={"name": name, "path": files.qualify_path(spark, path)},
    )


def add_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    partitions: Sequence[Partition],
) -> None:
    """Add partitions to the catalog, skipping any that are already registered."""
    if partitions:
        specs = " ".join(
            _partition_spec(columns, partition) for partition in partitions
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {specs}",
            args={"name": name},
        )


def drop_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    partitions: Sequence[Partition],
) -> None:
    """Drop partitions from the catalog if they exist."""
    if partitions:
        specs = ", ".join(
            _partition_spec(columns, partition) for partition in partitions
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {specs}", args={"name": name}
        )


def table_location(spark: SparkSession, name: str) -> str:
    """Return a table's fully qualified location from the catalog."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
    )
    return files.qualify_path(spark, json.loads(details.first()[0])["location"])


def _partition_spec(columns: Sequence[str], partition: Partition) -> str:
    """Build a ``PARTITION`` clause, escaping non-alphanumeric ASCII so any value is safe."""

    def to_sql_literal(value: str | None) -> str:
        if value is None:
            return "NULL"
        escaped = (
            f"\\u{ord(c):04x}" if c.isascii() and not c.isalnum() else c for c in value
        )
        return f"'{''.join(escaped)}'"

    pairs = (
        f"`{column}` = {to_sql_literal(value)}"
        for column, value in zip(columns, partition)
    )
    return f"PARTITION ({', '.join(pairs)})"
