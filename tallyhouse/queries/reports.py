"""Queries for product, customer and order reports, and for data exploration."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.baskets import frequent_pairs
from tallyhouse.operators.browse import (
    count_words,
    distinct_values,
    filter_values,
    preview,
)
from tallyhouse.operators.orders import customer_summary, order_values_by_month
from tallyhouse.operators.periods import cohort_retention
from tallyhouse.operators.products import abc_classes, top_categories, top_products
from tallyhouse.queries.inputs import order_lines, read_input
from tallyhouse.queries.sql_parts import ORDER_MONTH, SALES_CENTS, SALES_TOTAL
from tallyhouse.schema import SILVER_COLUMNS

FILTER_COLUMNS = ("productline", "status", "dealsize", "territory", "country")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in the documents, as a smoke test for a new cluster."""
    return count_words(read_input(spark, data_dir, "documents"), "text")


WORD_COUNT_SQL = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents) GROUP BY word
"""


def distinct_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product line values, including spelling variants and null."""
    return distinct_values(order_lines(spark, data_dir), "productline")


PRODUCT_LINES_SQL = "SELECT DISTINCT productline FROM order_lines"


def distinct_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each dashboard filter column."""
    return filter_values(order_lines(spark, data_dir), FILTER_COLUMNS)


FILTER_VALUES_SQL = " UNION ".join(
    f"SELECT '{name}' AS column_name, {name} AS column_value FROM order_lines"
    for name in FILTER_COLUMNS
)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schema and return the 20 most recent order lines."""
    lines = order_lines(spark, data_dir)
    lines.printSchema()
    return preview(lines)


NEWEST_LINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY orderdate DESC, {", ".join(SILVER_COLUMNS)})::INT
               AS position, *
    FROM order_lines QUALIFY position <= 20
"""


def top_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product lines by sales, with their share of total sales."""
    return top_categories(order_lines(spark, data_dir))


TOP_CATEGORIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_sales DESC, productline)::INT AS position, *,
           total_sales / nullif((SELECT {SALES_TOTAL} FROM order_lines), 0) AS share
    FROM (SELECT productline, {SALES_TOTAL} AS total_sales FROM order_lines GROUP BY ALL)
    QUALIFY position <= 5
"""


def top_products_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales for each product line and year."""
    return top_products(order_lines(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
    WITH counted AS (
        SELECT productline, year(orderdate)::INT AS year, productcode, sales FROM order_lines
        WHERE productline IS NOT NULL AND productcode IS NOT NULL AND orderdate IS NOT NULL),
    products AS (
        SELECT productline, year, productcode, {SALES_TOTAL} AS total_sales
        FROM counted GROUP BY ALL),
    years AS (SELECT productline, year, {SALES_TOTAL} AS overall FROM counted GROUP BY ALL)
    SELECT productline, year,
           row_number() OVER (PARTITION BY productline, year
                              ORDER BY total_sales DESC, productcode)::INT AS position,
           productcode, total_sales, total_sales / nullif(overall, 0) AS share
    FROM products JOIN years USING (productline, year) QUALIFY position <= 5
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes by cumulative sales share."""
    return abc_classes(order_lines(spark, data_dir))


ABC_CLASSES_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER best AS position, sum(total) OVER best AS running,
               sum(total) OVER () AS overall
        FROM (SELECT productcode, {SALES_CENTS} AS total FROM order_lines GROUP BY ALL)
        WHERE productcode IS NOT NULL AND total > 0
        WINDOW best AS (ORDER BY total DESC, productcode))
    SELECT productcode, position, total::DOUBLE AS total_sales,
           running / overall AS cumulative_share,
           CASE WHEN 100 * (running - total) < 80 * overall THEN 'A'
                WHEN 100 * (running - total) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) metrics and top product line."""
    return customer_summary(order_lines(spark, data_dir))


CUSTOMER_SUMMARY_SQL = f"""
    WITH favourites AS (
        SELECT customername, productline AS top_productline
        FROM order_lines WHERE productline IS NOT NULL GROUP BY customername, productline
        QUALIFY row_number() OVER (
            PARTITION BY customername ORDER BY {SALES_CENTS} DESC, productline) = 1)
    SELECT customername, min(orderdate) AS first_order, max(orderdate) AS last_order,
           ((SELECT max(orderdate) FROM order_lines) - max(orderdate))::INT AS idle_days,
           count(DISTINCT ordernumber) AS n_orders, {SALES_TOTAL} AS total_sales, top_productline
    FROM order_lines LEFT JOIN favourites USING (customername)
    WHERE customername IS NOT NULL GROUP BY customername, top_productline
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    return cohort_retention(order_lines(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    WITH lines AS (
        SELECT *, {ORDER_MONTH} AS month,
               min(month) OVER (PARTITION BY customername) AS cohort_month
        FROM order_lines WHERE customername IS NOT NULL AND orderdate IS NOT NULL),
    calendar AS (
        SELECT cohort_month, count(DISTINCT customername) AS cohort_size,
               unnest(generate_series(cohort_month, (SELECT max(month) FROM lines),
                                      INTERVAL 1 MONTH))::DATE AS month
        FROM lines GROUP BY cohort_month)
    SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(DISTINCT customername) AS active_customers,
           active_customers / cohort_size AS retention, {SALES_TOTAL} AS total_sales,
           sum({SALES_CENTS}) OVER (PARTITION BY cohort_month ORDER BY month) / cohort_size
               AS cumulative_sales_per_customer
    FROM calendar LEFT JOIN lines USING (cohort_month, month)
    GROUP BY cohort_month, month, cohort_size
"""


def monthly_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and the mean, median and maximum order value per month."""
    return order_values_by_month(order_lines(spark, data_dir))


ORDER_VALUES_SQL = f"""
    SELECT order_month, count(*) AS n_orders, avg(value) AS mean_value,
           median(value) AS median_value, max(value) AS max_value, avg(lines) AS mean_lines
    FROM (SELECT date_trunc('month', min(orderdate))::DATE AS order_month,
                 {SALES_TOTAL} AS value, count(*) AS lines
          FROM order_lines WHERE ordernumber IS NOT NULL GROUP BY ordernumber)
    GROUP BY order_month
"""


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift."""
    return frequent_pairs(order_lines(spark, data_dir))


PRODUCT_PAIRS_SQL = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY productcode) AS n
        FROM (SELECT DISTINCT ordernumber, productcode FROM order_lines)
        WHERE ordernumber IS NOT NULL AND productcode IS NOT NULL)
    SELECT a.productcode AS product_a, b.productcode AS product_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b,
           count(*) * (SELECT count(DISTINCT ordernumber) FROM items) / (a.n * b.n) AS lift
    FROM items AS a JOIN items AS b
        ON a.ordernumber = b.ordernumber AND a.productcode < b.productcode
    GROUP BY a.productcode, b.productcode, a.n, b.n HAVING count(*) >= 5
"""
