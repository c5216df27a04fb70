"""Build the silver layer: typed order lines that can be queried with SQL."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.cleaning import (
    clean_lines,
    fill_numeric,
    split_valid_invalid,
    with_order_month,
)
from tallyhouse.schema import SILVER_COLUMNS
from tallyhouse.sources import files
from tallyhouse.sources.csv_files import read_typed
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.partitions import (
    DIGEST_PREFIX,
    KEY_SUFFIX,
    partition_pruning_sql,
    parse_partition_path,
)
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

SHOWN_ROWS = 10
LINE_PARTITION_COLUMN = f"productline{KEY_SUFFIX}"


def transform(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite silver with the cleaned bronze rows, print its product lines and return it."""
    publish_silver(warehouse, clean_lines(bronze))
    print("Product lines:", *map(ascii, product_lines(warehouse.silver)), sep="\n  ")
    return silver_lines(warehouse)


def transform_with_quarantine(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Load valid rows into silver, then quarantine and return the rows that fail to parse."""
    valid_df, invalid_df = split_valid_invalid(bronze)
    publish_silver(warehouse, clean_lines(valid_df))
    quarantine = write_dataset(invalid_df.hint("rebalance"), warehouse.quarantine)
    accepted = warehouse.silver.read().count()
    rejected = quarantine.count()
    if accepted + rejected != (input_count := bronze.count()):
        raise RuntimeError(
            f"{input_count} rows gave {accepted} accepted and {rejected} rejected"
        )
    return quarantine


def load_directly(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Load CSV files into an unpartitioned table and a Parquet copy, skipping bronze.

    The copy is written from the table so the CSV is parsed only once, then displayed and returned.
    """
    table = warehouse.table("sales_direct")
    table.replace(fill_numeric(read_typed(warehouse.spark, csv_path)))
    parquet_df = write_dataset(table.read(), warehouse.folder("sales_parquet"))
    parquet_df.show(SHOWN_ROWS, truncate=False)
    parquet_df.printSchema()
    return parquet_df


def publish_silver(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite silver with typed order lines, partitioned by product line and order month."""
    warehouse.silver.replace(with_order_month(lines))
    create_sales_view(warehouse)


def product_lines(silver: Table) -> list[str | None]:
    """List silver's distinct product lines, null first. Only hashed partition keys need a scan."""
    keys = [
        parse_partition_path(folder, 1)[0]
        for folder in files.glob_relative(silver.spark, silver.path, "*=*")
    ]
    names = [key for key in keys if not (key or "").startswith(DIGEST_PREFIX)]
    if len(names) < len(keys):
        hashed = silver.read_with_keys().filter(
            col(LINE_PARTITION_COLUMN).startswith(DIGEST_PREFIX)
        )
        names += [
            name for (name,) in hashed.select("productline").distinct().take(len(keys))
        ]
    return sorted(names, key=lambda name: (name is not None, name))


def silver_lines(
    warehouse: Warehouse, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Read the warehouse's silver order lines, optionally filtered as in ``lines_between``."""
    return lines_between(warehouse.silver, first_day, last_day)


def lines_between(
    silver: Table, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return the order lines in an inclusive date range, with columns in schema order.

    Either bound may be None. Month partitions outside the range are pruned, and a downstream filter
    on a single product line also prunes the other product lines' partitions.
    """
    lines = silver.read_with_keys().filter(partition_pruning_sql("productline"))
    day = col("orderdate")
    month = col("order_month")
    if first_day:
        lines = lines.filter((month >= first_day.replace(day=1)) & (day >= first_day))
    if last_day:
        lines = lines.filter((month <= last_day) & (day <= last_day))
    columns = [
        name
        for name in lines.columns
        if name not in (LINE_PARTITION_COLUMN, "order_month")
    ]
    schema_columns = [name for name in SILVER_COLUMNS if name in columns]
    return lines.select(
        *schema_columns, *(name for name in columns if name not in schema_columns)
    )


def create_sales_view(warehouse: Warehouse) -> None:
    """Create the SQL equivalents of ``silver_lines``: a view and a date-range table function."""
    columns = ", ".join(f"`{name}`" for name in silver_lines(warehouse).columns)
    query = f"SELECT {columns} FROM {warehouse.silver.name} WHERE {partition_pruning_sql('productline')}"
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {warehouse.sales_view} AS {query}")
    warehouse.spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {warehouse.sales_between}(since DATE, until DATE)
        RETURNS TABLE RETURN {query}
            AND order_month >= trunc(since, 'month') AND order_month <= until
            AND orderdate >= since AND orderdate <= until"""
    )
