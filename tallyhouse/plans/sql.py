"""SQL queries over warehouse tables. Results are returned as DataFrames for downstream jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import money_sum_sql
from tallyhouse.operators.periods import sales_bridge
from tallyhouse.plans.silver import create_sales_view, lines_between
from tallyhouse.sources.partitions import partition_key_sql
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

SELECT_ALL = "SELECT * FROM IDENTIFIER(:table)"

SELECT_MONTH_OF_YEAR_SALES = """
SELECT productline,
       month(orderdate) AS order_month,
       sum(if(abs(sales) < double('inf'), sales, 0)) AS total_sales
FROM IDENTIFIER(:table)
GROUP BY ALL
"""

# Partition pruning needs predicates on partition columns, so order_month is filtered as well.
SELECT_DAILY_SALES = f"""
SELECT orderdate,
       count(*) AS row_count,
       {money_sum_sql("sales")} AS total_sales,
       coalesce(sum(quantityordered), 0) AS total_quantity
FROM IDENTIFIER(:table)
WHERE productline_key = {partition_key_sql(":line")}
  AND order_month BETWEEN trunc(:first_day, 'month') AND :last_day
  AND orderdate BETWEEN :first_day AND :last_day
GROUP BY orderdate
"""


def run_sql(spark: SparkSession, statement: str, /, **parameters: object) -> DataFrame:
    """Run a parameterized statement. Values for ``:name`` markers are bound, not interpolated."""
    return spark.sql(statement, args=parameters)


def month_of_year_sales(spark: SparkSession, table: str) -> DataFrame:
    """Return unrounded sales per product line and calendar month, summed across all years."""
    return run_sql(spark, SELECT_MONTH_OF_YEAR_SALES, table=table)


def daily_sales(silver: Table, line: str, first_day: date, last_day: date) -> DataFrame:
    """Return a product line's daily totals for a date range, reading only matching partitions."""
    parameters = {
        "table": silver.name,
        "line": line,
        "first_day": first_day,
        "last_day": last_day,
    }
    return run_sql(silver.spark, SELECT_DAILY_SALES, **parameters)


def bridge_between(
    silver: Table, base: tuple[date, date], period: tuple[date, date]
) -> DataFrame:
    """Return each product's sales change between two date ranges, reading only their months."""
    return sales_bridge(lines_between(silver, *base), lines_between(silver, *period))


def restore_catalog(warehouse: Warehouse) -> list[str]:
    """Register all tables under the root to rebuild a new or lost catalog; return their names."""
    tables = warehouse.stored_tables()
    for table in tables:
        table.register()
    if warehouse.silver in tables:
        create_sales_view(warehouse)
    return [table.name for table in tables]
