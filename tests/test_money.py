"""Tests for exact monetary sums, using Python's Decimal as the reference."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.money import add_exact, as_money, exact_sum, money_sum
from tests.building import collect_sorted_rows


def compute_spark_totals(spark, groups: list[list[float | None]]) -> list[float]:
    keys = [group_id for group_id, amounts in enumerate(groups) for _ in amounts]
    amounts = pa.array(
        [amount for amounts in groups for amount in amounts], pa.float64()
    )
    df = spark.createDataFrame(pa.table({"key": keys, "amount": amounts})).repartition(
        5
    )
    return [
        total
        for _, total in collect_sorted_rows(df.groupBy("key").agg(money_sum("amount")))
    ]


def compute_decimal_total(amounts: list[float]) -> float:
    with localcontext(prec=700):
        total = sum(Decimal(repr(amount)) for amount in amounts)
        return float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_rounds_half_away_from_zero_only_after_summing(spark):
    groups = [
        [1.005],
        [-1.005],
        [2.675],
        [0.004, 0.001],
        [0.004] * 3,
        [0.1] * 10,
        [1.004999999],
    ]
    assert compute_spark_totals(spark, groups) == [
        1.01,
        -1.01,
        2.68,
        0.01,
        0.01,
        1.0,
        1.0,
    ]


def test_null_and_non_finite_amounts_are_treated_as_zero(spark):
    assert compute_spark_totals(
        spark, [[None], [math.nan, 2.5], [math.inf, -math.inf]]
    ) == [0.0, 2.5, 0.0]


def test_large_amounts_sum_without_overflow_or_precision_loss(spark):
    groups = [
        [1e20, 0.015, -1e20],
        [1e20, 1e20],
        [9999999999999.99, 0.005],
        [1e15, 0.25],
    ]
    assert compute_spark_totals(spark, groups) == [
        compute_decimal_total(group) for group in groups
    ]


def test_decimal_overflow_raises(spark):
    with pytest.raises(ArithmeticException):
        compute_spark_totals(spark, [[1e300]])


def test_millions_of_half_cents_sum_exactly(spark):
    amounts_df = spark.range(5_000_001).select((col("id") * 0 + 1.005).alias("amount"))
    assert amounts_df.select(money_sum("amount")).first()[0] == 5_025_001.01


def test_random_amounts_match_decimal_sum(spark):
    rng = random.Random(0)

    def generate_amount() -> float:
        return round(
            rng.uniform(-1, 1) * 10 ** rng.randint(0, 9), rng.choice([0, 2, 2, 3, 3, 6])
        )

    groups = [
        [generate_amount() for _ in range(rng.randint(1, 8))] for _ in range(2000)
    ]
    assert compute_spark_totals(spark, groups) == [
        compute_decimal_total(group) for group in groups
    ]


def test_preserves_17_significant_digits_until_final_rounding(spark):
    groups = [
        [3 * 1.115],
        [-3 * 1.115],
        [0.005, -1e-300],
        [3 * 1.115, 2e-16],
        [0.1 + 0.2, -0.295],
    ]
    assert compute_spark_totals(spark, groups) == [3.34, -3.34, 0.0, 3.35, 0.01]


def test_larger_of_two_tiny_amounts_breaks_rounding_tie(spark):
    groups = [
        [0.005, -1e-268, 1e-308],
        [0.005, 1e-40, -1e-300, -1e-300],
        [-0.005, 1e-50, -1e-60],
    ]
    assert compute_spark_totals(spark, groups) == [0.0, 0.01, 0.0]


def test_large_amounts_keep_cent_precision_regardless_of_row_order_and_count(spark):
    cancelling = [1e20, 10000000000000.25, -1e20]
    groups = [
        [10000000000000.01] * 100,
        cancelling,
        sorted(cancelling),
        [9.9e12] * 10_000,
    ]
    assert compute_spark_totals(spark, groups) == [
        1000000000000001.0,
        cancelling[1],
        cancelling[1],
        9.9e16,
    ]


def test_quantity_times_price_matches_decimal_sum_in_one_and_two_stage_aggregation(
    spark,
):
    rng = random.Random(1)
    groups = [
        [
            rng.randint(-9, 99) * (rng.randrange(5, 10**6, 5) / 1000)
            for _ in range(1 + i % 6)
        ]
        for i in range(3000)
    ]
    expected = [compute_decimal_total(group) for group in groups]
    assert compute_spark_totals(spark, groups) == expected

    rows = [
        {"key": key, "amount": amount}
        for key, group in enumerate(groups)
        for amount in group
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    partial_sums_df = df.groupBy("key", F.hash("amount") % 2).agg(
        exact_sum("amount").alias("exact")
    )
    totals_df = partial_sums_df.groupBy("key").agg(add_exact("exact").alias("exact"))
    assert collect_sorted_rows(totals_df.select("key", as_money("exact"))) == list(
        enumerate(expected)
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.floats(-1e15, 1e15), min_size=1), min_size=20, max_size=40))
def test_arbitrary_doubles_match_decimal_sum_in_forward_and_reverse_order(
    spark, groups
):
    expected = [compute_decimal_total(group) for group in groups]
    assert (
        compute_spark_totals(spark, groups + [group[::-1] for group in groups])
        == expected * 2
    )
