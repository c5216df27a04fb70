"""Sales totals by month and by dashboard dimension.

Every operator here uses partial aggregation before its first shuffle, so even a heavily skewed key
shuffles only one partial sum per task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    grouping_id,
    lag,
    lit,
    quarter,
    struct,
    year,
)

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import (
    add_exact,
    as_money,
    exact_sum,
    money_sum,
    sum_or_zero,
)
from tallyhouse.functions.numbers import is_finite
from tallyhouse.schema import GOLD_KEY, SILVER_PARTITIONS

CUBE_DIMENSIONS = ("productline", "year", "status", "dealsize")
GEO_LEVELS = ("territory", "country", "city")


def monthly_totals(lines: DataFrame, key: str = "productline") -> DataFrame:
    """Return ``total_sales`` and ``total_quantity`` per ``key``, order year and order month."""
    return lines.groupBy(key, *year_and_month("orderdate")).agg(*_sales_and_quantity())


def monthly_totals_with_counts(lines: DataFrame) -> DataFrame:
    """Return ``monthly_totals`` per product line, with a ``row_count`` column before the totals."""
    return lines.groupBy("productline", *year_and_month("orderdate")).agg(
        count("*").alias("row_count"), *_sales_and_quantity()
    )


def sort_monthly_totals(totals: DataFrame) -> DataFrame:
    """Sort by product line, year and month, nulls first."""
    return totals.orderBy(*GOLD_KEY)


def to_features(totals: DataFrame) -> DataFrame:
    """Rename the monthly total columns to the feature names used for training."""
    return totals.withColumnsRenamed(
        {"total_sales": "monthly_sales", "total_quantity": "monthly_quantity"}
    )


def partition_totals(silver_df: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Return ``row_count`` and ``total_sales`` for each silver partition.

    For pre-aggregated input, ``counted_in`` names the row count column and ``sales`` must hold an
    ``exact_sum`` result.
    """
    by_partition = silver_df.groupBy(*SILVER_PARTITIONS)
    if counted_in:
        totals = by_partition.agg(
            sum_or_zero(counted_in).alias("row_count"),
            add_exact("sales").alias("total_sales"),
        )
        return totals.withColumn("total_sales", as_money("total_sales"))
    return by_partition.agg(
        count("*").alias("row_count"), money_sum("sales").alias("total_sales")
    )


def sales_cube(
    lines: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Return totals for every subset of the dimensions; ``rolled_up`` is the grouping ID bitmask.

    The cube expands each input row once per grouping set, so order lines are pre-aggregated to the
    finest grain.
    """
    base_totals = (
        lines.withColumn("year", year("orderdate"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("rows"),
            exact_sum("sales").alias("sales"),
            F.sum("quantityordered").alias("quantity"),
        )
    )
    totals = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("row_count"),
        add_exact("sales").alias("exact"),
        sum_or_zero("quantity").alias("total_quantity"),
    )
    total_sales = as_money("exact").alias("total_sales")
    return totals.select(
        "rolled_up", *dimensions, "row_count", total_sales, "total_quantity"
    )


def geo_rollup(lines: DataFrame, levels: Sequence[str] = GEO_LEVELS) -> DataFrame:
    """Roll up sales, distinct orders and distinct customers to each ``depth`` of a hierarchy.

    Depth 0 is the grand total, which is returned even for empty input.
    """
    distinct_cols = {"n_orders": "ordernumber", "n_customers": "customername"}
    partials = [
        lines.groupBy(*levels).agg(exact_sum("sales").alias("sales")),
        *(
            _count_first_occurrences(lines, levels, column)
            for column in distinct_cols.values()
        ),
        lines.sparkSession.range(1).select(lit(True).alias("placeholder")),
    ]
    by_location = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partials
    )

    depth = len(levels) - bit_count(grouping_id())
    distinct_counts = [
        array(*(sum_or_zero(f"{column}_{d}") for d in range(len(levels) + 1)))[
            depth
        ].alias(name)
        for name, column in distinct_cols.items()
    ]
    totals = by_location.rollup(*levels).agg(
        depth.alias("depth"),
        add_exact("sales").alias("exact"),
        *distinct_counts,
        bool_or(col("placeholder").isNull()).alias("has_rows"),
    )
    return totals.filter(col("has_rows") | (col("depth") == 0)).select(
        "depth", *levels, as_money("exact").alias("total_sales"), *distinct_cols
    )


def price_against_list(lines: DataFrame) -> DataFrame:
    """Compare charged prices with list prices per product line and quarter.

    Excludes returns and lines without a positive list price or a finite unit price.
    """
    quantity = col("quantityordered")
    price = col("priceeach")
    list_price = col("msrp")
    list_value = F.sum(quantity.cast("double") * list_price)
    charged_value = F.sum(quantity * price)
    quarter_cols = [
        year("orderdate").alias("year"),
        quarter("orderdate").alias("quarter"),
    ]
    return (
        lines.filter((quantity > 0) & (list_price > 0) & is_finite(price))
        .groupBy("productline", *quarter_cols)
        .agg(
            list_value.alias("list_value"),
            charged_value.alias("charged_value"),
            (charged_value / list_value).alias("realization"),
            (count_if(price < list_price) / count("*")).alias("discounted_share"),
        )
    )


def _sales_and_quantity() -> list[Column]:
    return [
        money_sum("sales").alias("total_sales"),
        sum_or_zero("quantityordered").alias("total_quantity"),
    ]


def _count_first_occurrences(
    lines: DataFrame, levels: Sequence[str], column: str
) -> DataFrame:
    """Count first occurrences of ``column`` values per location, for each hierarchy depth.

    Each value is attributed to one location per group, which makes distinct counts additive and
    avoids shuffling a copy of every order for each depth. A value's window partition has one row
    per location, regardless of how many order lines it has.
    """
    window = Window.partitionBy(column).orderBy(*levels)

    def is_first_in_group(depth: int) -> Column:
        group_key = struct(column, *levels[:depth])
        return ~group_key.eqNullSafe(lag(group_key).over(window))

    flags = {
        f"{column}_{depth}": is_first_in_group(depth)
        for depth in range(len(levels) + 1)
    }
    return (
        lines.filter(col(column).isNotNull())
        .select(column, *levels)
        .distinct()
        .withColumns(flags)
        .groupBy(*levels)
        .agg(*(count_if(name).alias(name) for name in flags))
    )
