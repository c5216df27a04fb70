"""Queries for the bronze-to-silver transformation, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import year_and_month
from tallyhouse.operators.cleaning import enforce_schema, fill_numeric
from tallyhouse.plans.bronze import store_by_ingestion_date
from tallyhouse.plans.silver import transform, transform_with_quarantine
from tallyhouse.queries.inputs import bronze_lines, order_lines
from tallyhouse.queries.sql_parts import (
    LOAD_DATE,
    cleaned_lines_sql,
    parsed,
    unreadable,
)
from tallyhouse.schema import ORDER_COLUMNS, ORDER_TYPES
from tallyhouse.sources.warehouse import Warehouse


def silver_transform(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast and clean the bronze lines, then publish and return the partitioned silver table."""
    return transform(
        warehouse or Warehouse.scratch(spark), bronze_lines(spark, data_dir)
    )


CLEANED_LINES_SQL = cleaned_lines_sql("bronze_lines")


def silver_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid bronze lines into silver, and return the rest with their ``bad_columns``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return transform_with_quarantine(warehouse, bronze_lines(spark, data_dir))


_BAD_COLUMN_NAMES = ", ".join(
    f"if({unreadable(name)}, '{name}', NULL)" for name in ORDER_COLUMNS
)
QUARANTINED_LINES_SQL = f"""
    SELECT *, concat_ws(',', {_BAD_COLUMN_NAMES}) AS bad_columns FROM bronze_lines WHERE bad_columns <> ''
"""


def bronze_partitioned(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the bronze lines partitioned by ``ingestion_date`` and read them back."""
    path = (warehouse or Warehouse.scratch(spark)).folder("bronze_by_date")
    return store_by_ingestion_date(bronze_lines(spark, data_dir), path)


LINES_BY_INGESTION_DATE_SQL = (
    f"SELECT *, {LOAD_DATE} AS ingestion_date FROM bronze_lines"
)


def schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bronze lines to their declared types, leaving unparseable values as null."""
    return enforce_schema(bronze_lines(spark, data_dir))


_TYPED_COLUMNS = ", ".join(f"{parsed(name)} AS {name}" for name in ORDER_COLUMNS)
TYPED_LINES_SQL = f"SELECT * REPLACE ({_TYPED_COLUMNS}) FROM bronze_lines"


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bronze lines' ``orderdate`` as a date, leaving the other columns unparsed."""
    return enforce_schema(bronze_lines(spark, data_dir), {"orderdate": "date"})


DATED_LINES_SQL = (
    f"SELECT * REPLACE ({parsed('orderdate')} AS orderdate) FROM bronze_lines"
)


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and NaN with 0 in the order lines' numeric columns."""
    return fill_numeric(order_lines(spark, data_dir))


_FILLED_COLUMNS = ", ".join(
    f"if({name} IS NULL OR isnan({name}), 0, {name}) AS {name}"
    for name, dtype in ORDER_TYPES.items()
    if dtype not in ("string", "date")
)
FILLED_LINES_SQL = f"SELECT * REPLACE ({_FILLED_COLUMNS}) FROM order_lines"


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``year`` and ``month`` to the order lines from the order date, not the booking period."""
    return order_lines(spark, data_dir).select("*", *year_and_month("orderdate"))


LINES_WITH_YEAR_AND_MONTH_SQL = """
    SELECT *, year(orderdate)::INT AS year, month(orderdate)::INT AS month FROM order_lines
"""
