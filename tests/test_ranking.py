"""Tests for running sums computed across partitions, using a window function as the reference."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tallyhouse.operators.products import abc_classes
from tallyhouse.operators.ranking import with_running_sums
from tallyhouse.queries.reports import ORDER_VALUES_SQL, monthly_order_values
from tests.building import create_input_df, collect_sorted_rows
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing, which would merge small inputs into one partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_running_sums_accumulate_across_partitions(spark, group_by):
    mostly_null_group = when(col("id") % 5 == 0, col("id") % 3).alias("group")
    df = spark.range(500).select(
        "id", mostly_null_group, (col("id") % 7 - 2).alias("x")
    )
    group_window = Window.partitionBy(*group_by)
    running_window = group_window.orderBy(desc("id"))
    expected_df = df.select(
        "*", F.sum("x").over(running_window), F.sum("x").over(group_window)
    )
    actual_df = with_running_sums(df, ["x"], [desc("id")], group_by)
    assert collect_sorted_rows(
        actual_df, *df.columns, "running_x", "overall_x"
    ) == collect_sorted_rows(expected_df)


def test_medians_are_exact_when_month_spans_partitions(spark, odd_dir):
    assert_matches_sql(monthly_order_values(spark, odd_dir), ORDER_VALUES_SQL, odd_dir)


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark):
    sales_by_product = {
        "a": 0.8,
        "b": 0.15,
        "d": 0.02,
        "c": 0.02,
        "e": 0.01,
        "free": 0.004,
        "returned": -1,
    }
    lines_df = create_input_df(
        spark,
        "order_lines",
        [
            {"productcode": product, "sales": sales}
            for product, sales in sales_by_product.items()
        ],
    )
    ranked_rows = collect_sorted_rows(
        abc_classes(lines_df), "position", "productcode", "abc_class"
    )
    assert ranked_rows == list(zip(range(1, 6), "abcde", "ABCCC"))
