"""Build and publish dashboard reports from warehouse tables."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.forecasting.series import aggregate_series_totals
from tallyhouse.forecasting.trends import sales_trend, seasonal_indexes
from tallyhouse.functions.dates import year_and_month
from tallyhouse.operators.products import top_categories
from tallyhouse.operators.quality import profile_columns
from tallyhouse.plans.silver import silver_lines
from tallyhouse.sources.warehouse import Warehouse


def _report_per_product_line(
    report_fn: Callable[[DataFrame], DataFrame], warehouse: Warehouse
) -> DataFrame:
    totals = aggregate_series_totals(silver_lines(warehouse), "productline")
    return report_fn(totals).withColumnRenamed("series", "productline")


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "monthly_sales_trend": lambda warehouse: _report_per_product_line(
        sales_trend, warehouse
    ),
    "top_product_categories": lambda warehouse: top_categories(silver_lines(warehouse)),
    "seasonal_profile": lambda warehouse: _report_per_product_line(
        seasonal_indexes, warehouse
    ),
    "data_quality_report": lambda warehouse: profile_columns(
        warehouse.bronze_table.read()
    ),
}


def publish_reports(warehouse: Warehouse, names: Iterable[str] = REPORTS) -> None:
    """Create or replace one table per report, named after the report."""
    for name in names:
        warehouse.table(name).replace(REPORTS[name](warehouse))


def report_measures(warehouse: Warehouse, names: Iterable[str] = REPORTS) -> DataFrame:
    """Union the published reports in long format: ``report, item, year, month, measure, value``."""
    reports = (_unpivot_measures(name, warehouse.table(name).read()) for name in names)
    return reduce(DataFrame.union, reports)


def _unpivot_measures(name: str, df: DataFrame) -> DataFrame:
    df = df.withColumnsRenamed({"productline": "item", "column_name": "item"})
    if "ds" in df.columns:
        df = df.select("*", *year_and_month("ds")).drop("ds")
    key_cols = ["item", "year", "month"]
    value_cols = [
        col(column).cast("double") for column in df.columns if column not in key_cols
    ]
    id_cols = [
        c if c in df.columns else lit(None).cast("int").alias(c) for c in key_cols
    ]
    return df.unpivot(
        [lit(name).alias("report"), *id_cols], value_cols, "measure", "value"
    )
