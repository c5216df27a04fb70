"""Queries for the data quality dashboard."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.quality import (
    audit_consistency,
    audit_files,
    monitor_loads,
    profile_columns,
    reconcile_gold,
)
from tallyhouse.operators.totals import monthly_totals
from tallyhouse.queries.inputs import bronze_lines, order_lines, read_input
from tallyhouse.queries.sql_parts import (
    LOAD_DATE,
    SPLIT_CSV_LINES,
    monthly_totals_sql,
    unreadable,
)
from tallyhouse.schema import ORDER_COLUMNS


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and count malformed lines in each source CSV file."""
    return audit_files(read_input(spark, data_dir, "csv_lines"))


FILE_AUDIT_SQL = f"""
    SELECT file_name,
           count(*) FILTER (is_header AND strlen(line_text) = length(line_text)
                            AND [lower(f) FOR f IN fields] = {list(ORDER_COLUMNS)}) > 0
               AS header_ok,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_blank) AS blank_lines,
           count(*) FILTER (is_data AND len(fields) < 25) AS short_lines,
           count(*) FILTER (is_data AND len(fields) > 25) AS long_lines,
           count(*) FILTER (is_data AND line_text = header) AS repeated_headers
    FROM ({SPLIT_CSV_LINES}) GROUP BY file_name
"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and distinct values per bronze column, before cleaning masks them."""
    return profile_columns(bronze_lines(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count,
               count(*) FILTER ({unreadable(name)}) AS unreadable_count,
               count(DISTINCT {name}) AS distinct_count
        FROM bronze_lines""" for name in ORDER_COLUMNS
)


def load_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unparseable row rate per load date; alert above twice the trailing rate."""
    return monitor_loads(bronze_lines(spark, data_dir))


LOAD_QUALITY_SQL = f"""
    SELECT *, bad_rows / row_count AS bad_share,
           sum(bad_rows) OVER earlier / sum(row_count) OVER earlier AS prior_share,
           (bad_rows * sum(row_count) OVER earlier
                > 2 * row_count * sum(bad_rows) OVER earlier) IS TRUE AS alert
    FROM (SELECT {LOAD_DATE} AS load_date, count(*) AS row_count,
                 count(*) FILTER ({" OR ".join(map(unreadable, ORDER_COLUMNS))}) AS bad_rows
          FROM bronze_lines GROUP BY ALL)
    WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""


def line_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines that violate each row-, order- or product-level consistency rule."""
    return audit_consistency(order_lines(spark, data_dir))


CONSISTENCY_AUDIT_SQL = """
    WITH verdicts AS (
        SELECT 'amount' AS rule,
               abs(sales::VARCHAR::DECIMAL(36, 12)
                   - quantityordered * priceeach::VARCHAR::DECIMAL(26, 12)) > 0.01 AS broken
        FROM order_lines WHERE isfinite(sales) AND isfinite(priceeach)
        UNION ALL
        SELECT 'calendar', abs(year_id - year(orderdate)) + abs(qtr_id - quarter(orderdate))
                           + abs(month_id - month(orderdate)) > 0
        FROM order_lines
        UNION ALL
        SELECT 'line_key', count(*) OVER (PARTITION BY ordernumber, orderlinenumber) > 1
        FROM order_lines WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
        UNION ALL
        SELECT 'order_status', count(DISTINCT status) OVER (PARTITION BY ordernumber) > 1
        FROM order_lines WHERE ordernumber IS NOT NULL AND status IS NOT NULL
        UNION ALL
        SELECT 'product_line', productline <> first_value(productline) OVER (
                   PARTITION BY productcode ORDER BY n DESC, productline)
        FROM (SELECT productcode, productline,
                     count(*) OVER (PARTITION BY productcode, productline) AS n
              FROM order_lines WHERE productcode IS NOT NULL AND productline IS NOT NULL)
        UNION ALL
        SELECT unnest(['amount', 'calendar', 'line_key', 'order_status', 'product_line']), NULL)
    SELECT rule, count(broken) AS checked, count(*) FILTER (broken) AS failed
    FROM verdicts GROUP BY rule
"""


def gold_reconciliation(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the monthly totals added or changed by lines ingested since ``published_at``."""
    lines = order_lines(spark, data_dir)
    published_totals = monthly_totals(
        lines.filter(col("ingestion_time") < published_at)
    )
    return reconcile_gold(published_totals, monthly_totals(lines))


GOLD_DIFFERENCES_SQL = f"""
    WITH earlier AS (FROM order_lines WHERE ingestion_time < TIMESTAMPTZ '2024-07-01 00:00:00+00')
    SELECT c.productline, c.year, c.month,
           if(p.total_sales IS NULL, 'missing', 'changed') AS finding,
           p.total_sales AS published_sales, c.total_sales AS current_sales,
           p.total_quantity AS published_quantity, c.total_quantity AS current_quantity,
           round(c.total_sales - coalesce(p.total_sales, 0), 2) AS sales_gap
    FROM ({monthly_totals_sql("order_lines")}) AS c
    LEFT JOIN ({monthly_totals_sql("earlier")}) AS p
        ON (c.productline, c.year, c.month) IS NOT DISTINCT FROM (p.productline, p.year, p.month)
    WHERE (c.total_sales, c.total_quantity) IS DISTINCT FROM (p.total_sales, p.total_quantity)
"""
