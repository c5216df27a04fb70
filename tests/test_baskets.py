"""Test frequent product pairs against a brute-force count of all pairs in each order."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, lit

from tallyhouse.operators import baskets
from tallyhouse.operators.baskets import frequent_pairs
from tallyhouse.session import materialized
from tests.building import create_input_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("min_orders", "block_size"), [(5, 256), (5, 4), (3, 12), (1, 4)]
)
def test_pair_counts_are_exact_regardless_of_block_size(spark, min_orders, block_size):
    rng = random.Random(block_size)
    order_sizes = [1, 1, 2, 3, 3, 4, 5] * 8 + [13, 20, 20, 25, 30, 30]
    orders = [
        sorted(f"P{n}" for n in rng.sample(range(30), size)) for size in order_sizes
    ]
    lines = [
        {"ordernumber": order_number, "productcode": product}
        for order_number, products in enumerate(orders)
        for product in [*products, products[0], None]
    ]
    product_counts = Counter(product for products in orders for product in products)
    pair_counts = Counter(
        pair for products in orders for pair in combinations(products, 2)
    )
    expected = sorted(
        (
            a,
            b,
            n,
            product_counts[a],
            product_counts[b],
            pytest.approx(n * len(orders) / product_counts[a] / product_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_orders
    )
    pairs_df = frequent_pairs(
        create_input_df(spark, "order_lines", lines), min_orders, block_size
    )
    assert collect_sorted_rows(pairs_df) == expected


def test_large_order_is_counted_without_enumerating_all_pairs(spark):
    product_col = col("id").cast("string").alias("productcode")
    large_order_df = spark.range(100_000).select(
        lit(-1).alias("ordernumber"), product_col
    )
    small_orders_df = spark.range(2).select(explode(lit([1, 2, 3, 4])), product_col)
    pairs_df = frequent_pairs(large_order_df.union(small_orders_df))
    assert collect_sorted_rows(pairs_df, "product_a", "product_b", "n_both") == [
        ("0", "1", 5)
    ]


def test_large_orders_generate_candidate_pairs_only_for_their_products(
    spark, monkeypatch
):
    row_counts = {}

    def materialize_and_count(df):
        materialized_df = materialized(df)
        row_counts[tuple(materialized_df.columns[:3])] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(baskets, "materialized", materialize_and_count)
    orders = [*combinations(range(20), 2), *[range(5)] * 4]
    lines = [
        {"ordernumber": order_number, "productcode": f"P{product}"}
        for order_number, products in enumerate(orders)
        for product in products
    ]
    assert (
        frequent_pairs(
            create_input_df(spark, "order_lines", lines), block_size=4
        ).count()
        == 10
    )
    assert row_counts["low", "high", "n_both"] == 10


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_shuffle_partition_count_scales_with_pair_count(
    spark, monkeypatch, tasks_per_core
):
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    # Ten orders of five products have 100 pairs and 50 items.
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 150)
    lines_df = spark.range(10 * n_tasks).select("id", explode(lit(list("abcde"))))
    pairs_df = frequent_pairs(lines_df.toDF("ordernumber", "productcode"))
    shuffles = re.findall(
        r"\((task|low)#.*, (\d+)\), (?:REPARTITION|ENSURE)", get_physical_plan(pairs_df)
    )
    assert shuffles == [("task", str(n_tasks)), ("low", str(n_tasks))]
    assert collect_sorted_rows(pairs_df, "product_a", "product_b", "n_both") == [
        (*pair, 10 * n_tasks) for pair in combinations("abcde", 2)
    ]
