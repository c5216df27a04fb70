"""Publish the aggregates that dashboards and training read instead of silver."""

from pyspark.sql import DataFrame

from tallyhouse.operators.sketches import customer_sketches
from tallyhouse.operators.totals import (
    to_features,
    sort_monthly_totals,
    monthly_totals,
    sales_cube,
)
from tallyhouse.sources import files
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.warehouse import Warehouse

SHOWN_ROWS = 20


def build_gold(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the gold table with the monthly totals per product line, and return it."""
    warehouse.gold.replace(sort_monthly_totals(monthly_totals(lines)))
    return warehouse.gold.read()


def build_features(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the monthly training features, then display and return them."""
    return publish_features(warehouse, monthly_totals(lines))


def publish_features(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Like ``build_features``, but from precomputed monthly totals, such as the gold table."""
    features = write_dataset(
        sort_monthly_totals(to_features(totals)), warehouse.features
    )
    features.printSchema()
    sort_monthly_totals(features).show(SHOWN_ROWS, truncate=False)
    return features


def refresh_features(warehouse: Warehouse) -> None:
    """Rebuild the features from gold if both already exist."""
    if warehouse.gold.exists() and files.exists(warehouse.spark, warehouse.features):
        publish_features(warehouse, warehouse.gold.read())


def build_cube(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite and return the sales cube: totals for every combination of dashboard filters."""
    table = warehouse.table("sales_cube")
    table.replace(sales_cube(lines))
    return table.read()


def build_customer_sketches(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite and return the table of monthly distinct-customer sketches."""
    table = warehouse.table("customer_sketches")
    table.replace(customer_sketches(lines))
    return table.read()
