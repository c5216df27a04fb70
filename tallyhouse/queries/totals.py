"""Sales aggregation queries: the gold table, features and dashboard summaries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.totals import (
    sort_monthly_totals,
    monthly_totals,
    geo_rollup,
    price_against_list,
)
from tallyhouse.plans.gold import build_cube, build_features, build_gold
from tallyhouse.queries.inputs import order_lines, order_lines_table
from tallyhouse.queries.sql_parts import QUANTITY_TOTAL, SALES_TOTAL, monthly_totals_sql
from tallyhouse.sources.warehouse import Warehouse


def gold_monthly_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish sales and quantity per product line and month as the gold table, and read it back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return build_gold(warehouse, order_lines_table(warehouse, data_dir).read())


MONTHLY_SALES_SQL = monthly_totals_sql("order_lines")


def sorted_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold aggregates sorted by product line, year and month, without writing them."""
    return sort_monthly_totals(monthly_totals(order_lines(spark, data_dir)))


SORTED_MONTHLY_SALES_SQL = f"{MONTHLY_SALES_SQL} ORDER BY ALL NULLS FIRST"


def monthly_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the monthly features used by both trainers, and read them back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return build_features(warehouse, order_lines_table(warehouse, data_dir).read())


MONTHLY_FEATURES_SQL = f"""
    SELECT * RENAME (total_sales AS monthly_sales, total_quantity AS monthly_quantity)
    FROM ({MONTHLY_SALES_SQL})
"""


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and quantity by product and month."""
    return monthly_totals(order_lines(spark, data_dir), "productcode")


PRODUCT_MONTHLY_SALES_SQL = monthly_totals_sql("order_lines", "productcode")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per order, summed exactly and then rounded to cents."""
    by_order = order_lines(spark, data_dir).groupBy("ordernumber")
    return by_order.agg(money_sum("sales").alias("total_sales"))


ORDER_TOTALS_SQL = (
    f"SELECT ordernumber, {SALES_TOTAL} AS total_sales FROM order_lines GROUP BY ALL"
)


def dashboard_sales_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish totals for every combination of product line, year, status and deal size."""
    return build_cube(
        warehouse or Warehouse.scratch(spark), order_lines(spark, data_dir)
    )


SALES_CUBE_SQL = f"""
    SELECT grouping(productline, year, status, dealsize)::INT AS rolled_up,
           productline, year, status, dealsize, count(*) AS row_count,
           {SALES_TOTAL} AS total_sales, {QUANTITY_TOTAL} AS total_quantity
    FROM (SELECT *, year(orderdate)::INT AS year FROM order_lines)
    GROUP BY CUBE (productline, year, status, dealsize) HAVING count(*) > 0
"""


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, orders and customers by territory, country and city, with a grand total."""
    return geo_rollup(order_lines(spark, data_dir))


TERRITORY_ROLLUP_SQL = f"""
    SELECT (3 - bit_count(grouping(territory, country, city)))::INT AS depth,
           territory, country, city, coalesce({SALES_TOTAL}, 0) AS total_sales,
           count(DISTINCT ordernumber) AS n_orders, count(DISTINCT customername) AS n_customers
    FROM order_lines GROUP BY ROLLUP (territory, country, city)
"""


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with list prices by product line and quarter."""
    return price_against_list(order_lines(spark, data_dir))


PRICE_REALIZATION_SQL = """
    SELECT productline, year(orderdate)::INT AS year, quarter(orderdate)::INT AS quarter,
           sum(quantityordered::BIGINT * msrp)::DOUBLE AS list_value,
           sum(quantityordered * priceeach) AS charged_value,
           charged_value / list_value AS realization,
           avg((priceeach < msrp)::INT) AS discounted_share
    FROM order_lines WHERE quantityordered > 0 AND msrp > 0 AND isfinite(priceeach)
    GROUP BY 1, 2, 3
"""
