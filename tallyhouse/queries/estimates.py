"""Approximate queries that trade a small, bounded error for a shuffle independent of data size."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sketches import (
    customers_by_grain,
    frequent_products,
    profile_loads,
    sales_quantiles,
)
from tallyhouse.plans.gold import build_customer_sketches
from tallyhouse.queries.inputs import bronze_lines, order_lines
from tallyhouse.sources.warehouse import Warehouse


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customers per product line from sketches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return customers_by_grain(
        build_customer_sketches(warehouse, order_lines(spark, data_dir))
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line amounts per product line and year."""
    return sales_quantiles(order_lines(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on roughly 1% or more of a territory's order lines."""
    return frequent_products(order_lines(spark, data_dir))


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts per column for each bronze load."""
    return profile_loads(bronze_lines(spark, data_dir))
