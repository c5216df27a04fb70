"""Queries that correct, backfill, compact and cluster stored order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split_part

from tallyhouse.functions.dates import utc_date, year_and_month
from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.cleaning import with_order_month
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.layout import file_stats
from tallyhouse.operators.totals import partition_totals
from tallyhouse.operators.versions import (
    current_lines,
    affected_lines,
    latest_corrections,
)
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.maintenance import (
    backfill,
    compact,
    merge_corrections,
    refresh_gold,
    write_zordered,
)
from tallyhouse.plans.silver import publish_silver, silver_lines
from tallyhouse.queries.inputs import bronze_lines, order_lines, read_input
from tallyhouse.queries.sql_parts import (
    ORDER_COLUMN_LIST,
    cleaned_lines_sql,
    monthly_totals_sql,
    partition_totals_sql,
)
from tallyhouse.schema import GOLD_KEY, ORDER_COLUMNS, SILVER_COLUMNS
from tallyhouse.session import materialized, scratch_copy
from tallyhouse.sources.datasets import ROWS_PER_FILE
from tallyhouse.sources.warehouse import Warehouse


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested version of each order line, with its ``versions`` count."""
    return current_lines(order_lines(spark, data_dir))


_ALL_COLUMNS_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in SILVER_COLUMNS)
LATEST_LINE_VERSIONS_SQL = f"""
    SELECT *, count(*) OVER line AS versions
    FROM order_lines WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
    WINDOW line AS (PARTITION BY ordernumber, orderlinenumber)
    QUALIFY row_number() OVER (line ORDER BY ingestion_time DESC, {_ALL_COLUMNS_DESC}) = 1
"""


def corrections_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order columns to silver, merge the corrections and return the result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_silver(warehouse, order_lines(spark, data_dir).select(*ORDER_COLUMNS))
    merge_corrections(warehouse.silver, read_input(spark, data_dir, "line_corrections"))
    return silver_lines(warehouse)


_MERGED_CTE = f"""
    WITH winners AS (
        SELECT * FROM line_corrections
        WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ordernumber, orderlinenumber
                                   ORDER BY changed_at DESC, change_id DESC) = 1),
    merged AS (
        SELECT {ORDER_COLUMN_LIST} FROM order_lines ANTI JOIN winners USING (ordernumber, orderlinenumber)
        UNION ALL
        SELECT {ORDER_COLUMN_LIST} FROM winners WHERE NOT is_delete)
"""
CORRECTED_LINES_SQL = f"{_MERGED_CTE} SELECT * FROM merged"


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build gold, recompute the months affected by corrections and flag them as ``refreshed``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = order_lines(spark, data_dir)
    publish_silver(warehouse, lines)
    build_gold(warehouse, lines)
    corrections = read_input(spark, data_dir, "line_corrections")
    with scratch_copy(latest_corrections(corrections)) as latest_changes:
        affected = materialized(
            affected_lines(warehouse.silver.read(), latest_changes).distinct()
        )
        refresh_gold(
            warehouse.gold, warehouse.silver, with_order_month(affected), latest_changes
        )
    affected_keys = affected.select(
        "productline", *year_and_month("orderdate")
    ).distinct()
    refresh_flags = affected_keys.withColumn("refreshed", lit(True))
    return null_safe_join(
        warehouse.gold.read(), refresh_flags, GOLD_KEY, "left"
    ).fillna(False)


REFRESHED_GOLD_SQL = f"""
    {_MERGED_CTE},
    touched AS (
        SELECT productline, orderdate FROM winners WHERE NOT is_delete
        UNION ALL
        SELECT productline, orderdate
        FROM order_lines SEMI JOIN winners USING (ordernumber, orderlinenumber))
    SELECT *, EXISTS (
        FROM touched WHERE touched.productline IS NOT DISTINCT FROM gold.productline
            AND year(orderdate) IS NOT DISTINCT FROM gold.year
            AND month(orderdate) IS NOT DISTINCT FROM gold.month) AS refreshed
    FROM ({monthly_totals_sql("merged")}) AS gold
"""


def silver_month_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Publish silver, backfill a date range from bronze and return totals per partition."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_silver(warehouse, order_lines(spark, data_dir))
    backfill(warehouse.silver, bronze_lines(spark, data_dir), first_day, last_day)
    return partition_totals(warehouse.silver.read())


_IN_QUARTER = "orderdate BETWEEN '2024-01-01' AND '2024-03-31'"
BACKFILLED_TOTALS_SQL = f"""
    WITH reloaded AS (
        FROM order_lines WHERE ({_IN_QUARTER}) IS NOT TRUE
        UNION ALL
        FROM ({cleaned_lines_sql("bronze_lines")}) WHERE {_IN_QUARTER})
    {partition_totals_sql("reloaded")}
"""


def silver_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load silver by ingestion year, compact it and return partition totals and file counts."""
    silver = (warehouse or Warehouse.scratch(spark)).silver
    lines = with_order_month(order_lines(spark, data_dir))
    ingestion_year = F.year(utc_date("ingestion_time"))
    silver.replace(lines.filter(lit(False)))
    for (year,) in sorted(lines.select(ingestion_year).distinct().collect()):
        silver.append(lines.filter(ingestion_year == year))
    compact(silver)

    compacted = silver.read()
    partition_cols = silver.partition_by
    stats = materialized(
        file_stats(compacted, partition_cols, exact_sum("sales").alias("sales"))
    )
    file_count = count("*").cast("int").alias("file_count")
    file_counts = stats.groupBy(*partition_cols).agg(file_count)
    return null_safe_join(
        partition_totals(stats, counted_in="rows"), file_counts, partition_cols
    )


COMPACTED_TOTALS_SQL = f"""
    SELECT *, ceil(row_count / {ROWS_PER_FILE})::INT AS file_count
    FROM ({partition_totals_sql("order_lines")})
"""


def zorder_write(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write order lines Z-ordered by date and product, and return them with their ``file_no``."""
    path = (warehouse or Warehouse.scratch(spark)).folder("sales_clustered")
    return write_zordered(order_lines(spark, data_dir), path).withColumn(
        "file_no", _file_number()
    )


def _file_number() -> Column:
    """Extract the writer task number from a row's file name, ``part-<task>-...``."""
    return split_part("_metadata.file_name", lit("-"), lit(2)).cast("int")
