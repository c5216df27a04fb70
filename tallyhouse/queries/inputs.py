"""Readers for the queries' input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet`` from ``data_dir``."""
    return read_dataset(spark, f"{data_dir}/{table_name}.parquet")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed order lines in the silver schema, including lineage columns."""
    return read_input(spark, data_dir, "order_lines")


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw order lines in the bronze schema, including lineage columns."""
    return read_input(spark, data_dir, "bronze_lines")


def order_lines_table(warehouse: Warehouse, data_dir: str) -> Table:
    """Register the order lines as a table in the warehouse namespace without copying data."""
    return warehouse.attach("order_lines", f"{data_dir}/order_lines.parquet")
