"""Queries that write tables, look them up in the catalog and run SQL against them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.totals import partition_totals
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.silver import publish_silver, silver_lines
from tallyhouse.plans.sql import (
    SELECT_ALL,
    bridge_between,
    daily_sales,
    month_of_year_sales,
    restore_catalog,
    run_sql,
)
from tallyhouse.queries.inputs import order_lines, order_lines_table
from tallyhouse.queries.sql_parts import (
    QUANTITY_TOTAL,
    SALES_CENTS,
    SALES_TOTAL,
    partition_totals_sql,
)
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.warehouse import Warehouse

ALL_ORDER_LINES_SQL = "SELECT * FROM order_lines"


def table_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the order lines table by name through the catalog."""
    return order_lines_table(warehouse or Warehouse.scratch(spark), data_dir).read()


def parquet_overwrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite a Parquet directory with the order lines and read it back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return write_dataset(
        order_lines(spark, data_dir), warehouse.folder("sales_parquet")
    )


def table_replace(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create or replace an unpartitioned table of the order lines and read it back."""
    table = (warehouse or Warehouse.scratch(spark)).table("sales_direct")
    table.replace(order_lines(spark, data_dir))
    return table.read()


def table_replace_partitioned(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create or replace the partitioned silver table from the order lines and read it back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_silver(warehouse, order_lines(spark, data_dir))
    return silver_lines(warehouse)


def table_lifecycle(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the namespace and gold table, unregister it, and read it after a catalog restore."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_gold(warehouse, order_lines(spark, data_dir))
    warehouse.gold.unregister()
    restore_catalog(warehouse)
    return run_sql(spark, SELECT_ALL, table=warehouse.gold.name)


def table_register(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the silver table, unregister and re-register it, and return totals per partition."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_silver(warehouse, order_lines(spark, data_dir))
    warehouse.silver.unregister()
    warehouse.silver.register()
    return partition_totals(warehouse.silver.read())


PARTITION_TOTALS_SQL = partition_totals_sql("order_lines")


def sql_sales_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    statement: str = SELECT_ALL,
) -> DataFrame:
    """Run a SQL statement with the order lines table available as ``IDENTIFIER(:table)``."""
    table = order_lines_table(warehouse or Warehouse.scratch(spark), data_dir)
    return run_sql(spark, statement, table=table.name)


def sql_month_of_year_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute unrounded sales by product line and calendar month across all years, using SQL."""
    table = order_lines_table(warehouse or Warehouse.scratch(spark), data_dir)
    return month_of_year_sales(spark, table.name)


MONTH_OF_YEAR_SALES_SQL = """
    SELECT productline, month(orderdate)::INT AS order_month,
           sum(if(isfinite(sales), sales, 0)) AS total_sales
    FROM order_lines GROUP BY ALL
"""


def sql_date_range_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    line: str = "Games, Dice/Cards",
    first_day: date = date(2023, 11, 15),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Write the silver table and return one product line's daily totals for a date range."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_silver(warehouse, order_lines(spark, data_dir))
    return daily_sales(warehouse.silver, line, first_day, last_day)


DATE_RANGE_SALES_SQL = f"""
    SELECT orderdate, count(*) AS row_count, {SALES_TOTAL} AS total_sales,
           {QUANTITY_TOTAL} AS total_quantity
    FROM order_lines
    WHERE productline = 'Games, Dice/Cards' AND orderdate BETWEEN '2023-11-15' AND '2024-02-29'
    GROUP BY orderdate
"""


def period_sales_bridge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    base: tuple[date, date] = (date(2023, 8, 15), date(2023, 12, 15)),
    period: tuple[date, date] = (date(2024, 8, 15), date(2024, 12, 15)),
) -> DataFrame:
    """Write the silver table and return each product's price-volume bridge between two periods."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_silver(warehouse, order_lines(spark, data_dir))
    return bridge_between(warehouse.silver, base, period)


SALES_BRIDGE_SQL = f"""
    WITH sides AS (
        SELECT productcode, orderdate < '2024-01-01' AS is_base,
               ({SALES_CENTS} * 100)::HUGEINT AS cents, {QUANTITY_TOTAL} AS units
        FROM order_lines
        WHERE orderdate BETWEEN '2023-08-15' AND '2023-12-15'
           OR orderdate BETWEEN '2024-08-15' AND '2024-12-15'
        GROUP BY ALL),
    paired AS (
        SELECT productcode, sum(if(is_base, cents, 0)) AS s0, sum(if(is_base, 0, cents)) AS s1,
               sum(if(is_base, units, 0)) AS q0, sum(if(is_base, 0, units)) AS q1
        FROM sides GROUP BY ALL)
    SELECT productcode, s0 / 100 AS base_sales, s1 / 100 AS period_sales,
           q0::BIGINT AS base_quantity, q1::BIGINT AS period_quantity,
           volume / 100 AS volume_effect, (s1 - s0 - volume) / 100 AS price_effect
    FROM (SELECT *, (q1 - q0) * s0 AS moved,
                 if(q0 > 0 AND q1 > 0, sign(moved) * ((2 * abs(moved) + q0) // (2 * q0)), s1 - s0)
                     AS volume
          FROM paired)
"""
