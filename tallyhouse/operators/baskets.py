"""Market basket analysis: products that are frequently ordered together.

Generating all product pairs is quadratic in order size. Two techniques keep the counts exact
while handling very large orders:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A pair that shares at least k orders
  still co-occurs after each product's k - 1 largest orders are excluded. Those orders generate
  no candidates; they are only checked for candidate pairs found elsewhere.
* Tiling. The rest of a large order is split into blocks, and each pair of blocks forms its own
  group, so no task has to hold or generate pairs for a whole order.

Spark sizes tasks by input bytes, but a few bytes of items expand into many pairs. The number of
tasks that generate and count pairs is therefore derived from the number of pairs.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialized

ITEM_KEY = ["ordernumber", "product"]
PAIR_KEY = ["low", "high"]
TILE_KEY = ["ordernumber", "i", "j"]
PAIRS_PER_TASK = 1_000_000


def frequent_pairs(
    lines: DataFrame, min_support: int = 5, block_size: int = 256
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_support`` orders, with their lift.

    Orders with more than ``block_size`` products are treated as large. This setting only affects
    performance.
    """
    order_products = materialized(
        lines.select("ordernumber", "productcode").dropna().distinct()
    )
    # Only frequent products can form a frequent pair. Count pairs on numeric ids, not codes.
    frequent_products = (
        order_products.groupBy("productcode")
        .agg(count("*").alias("orders"))
        .filter(col("orders") >= min_support)
        .withColumn("product", monotonically_increasing_id())
    )
    products = broadcast_if_small(materialized(frequent_products))
    items = order_products.join(products, "productcode").select(*ITEM_KEY)
    order_sizes = order_products.groupBy("ordernumber").agg(count("*").alias("size"))
    n_orders, max_order_size = order_sizes.select(count("*"), F.max("size")).first()

    if (max_order_size or 0) <= block_size:
        pairs = _count_pairs_by_tile(items.withColumn("blocks", lit(1)))
    else:
        large_orders = broadcast_if_small(
            materialized(order_sizes.filter(col("size") > block_size))
        )
        pairs = _count_with_large_orders(items, large_orders, min_support, block_size)

    product_lookup = products.select("product", struct("productcode", "orders"))
    a = least("one", "other")
    b = greatest("one", "other")
    n_both = col("n_both")
    return (
        pairs.filter(n_both >= min_support)
        .join(product_lookup.toDF("low", "one"), "low")
        .join(product_lookup.toDF("high", "other"), "high")
        .select(
            a["productcode"].alias("product_a"),
            b["productcode"].alias("product_b"),
            n_both,
            a["orders"].alias("n_a"),
            b["orders"].alias("n_b"),
            (n_both / a["orders"] * n_orders / b["orders"]).alias("lift"),
        )
    )


def _count_pairs_by_tile(items: DataFrame) -> DataFrame:
    """Compute ``n_both`` per pair. The ``blocks`` column holds each order's number of blocks."""
    n_tasks = _estimate_pair_tasks(items)
    block = pmod(xxhash64("product"), col("blocks"))
    other_block = col("other")
    tiles = (
        items.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"i": least(block, other_block), "j": greatest(block, other_block)}
        )
        .withColumn("task", pmod(F.hash(*TILE_KEY), lit(n_tasks)))
        .repartitionById(n_tasks, "task")
        .groupBy("task", *TILE_KEY)
        .agg(
            collect_list(when(block <= other_block, col("product"))).alias("rows"),
            collect_list(when(block > other_block, col("product"))).alias("columns"),
        )
    )
    is_diagonal = col("i") == col("j")
    return (
        tiles.withColumn("a", explode("rows"))
        .withColumn(
            "b", explode(when(is_diagonal, col("rows")).otherwise(col("columns")))
        )
        .filter(~is_diagonal | (col("a") < col("b")))
        .groupBy("task", least("a", "b").alias("low"), greatest("a", "b").alias("high"))
        .agg(count("*").alias("n_both"))
        .repartition(n_tasks, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("n_both").alias("n_both"))
    )


def _estimate_pair_tasks(items: DataFrame) -> int:
    """Return a task count of at least one per core, targeting ``PAIRS_PER_TASK`` pairs and items."""
    size = col("count")
    (total_work,) = (
        items.groupBy("ordernumber")
        .count()
        .select(F.sum(size / 2 * (size + 1)))
        .first()
    )
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil((total_work or 0) / PAIRS_PER_TASK))


def _count_with_large_orders(
    items: DataFrame, large_orders: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Compute ``n_both`` for a superset of the pairs that reach ``min_support``."""
    largest_first = Window.partitionBy("product").orderBy(desc("size"), "ordernumber")
    excluded_items = materialized(
        items.join(large_orders, "ordernumber")
        .withColumn("rank", row_number().over(largest_first))
        .filter(col("rank") < min_support)
    )
    prefix_items = items.join(excluded_items, ITEM_KEY, "left_anti").join(
        large_orders, "ordernumber", "left"
    )
    n_blocks = coalesce(ceil(col("size") / block_size), lit(1))
    partial_counts = _count_pairs_by_tile(prefix_items.withColumn("blocks", n_blocks))

    # A partial count only misses shared large orders that were excluded for either product. The
    # shorter exclusion list bounds the undercount, unless both lists are full, in which case the
    # pair passes the filter anyway.
    excluded_orders = excluded_items.groupBy("product").agg(
        collect_list("ordernumber").alias("orders")
    )
    excluded_orders = broadcast_if_small(materialized(excluded_orders))
    max_undercount = least(
        *(zeroifnull(array_size(name)) for name in ("by_low", "by_high"))
    )
    orders_to_verify = array_union("by_low", "by_high")
    candidates = materialized(
        partial_counts.join(excluded_orders.toDF("low", "by_low"), "low", "left")
        .join(excluded_orders.toDF("high", "by_high"), "high", "left")
        .filter(col("n_both") + max_undercount >= min_support)
        .select(*PAIR_KEY, "n_both", orders_to_verify.alias("to_look_up"))
    )

    large_order_items = items.join(large_orders, "ordernumber").select(*ITEM_KEY)
    uncounted = candidates.select(*PAIR_KEY, explode("to_look_up").alias("ordernumber"))
    for column in PAIR_KEY:
        uncounted = uncounted.join(
            large_order_items.toDF(ITEM_KEY[0], column),
            [ITEM_KEY[0], column],
            "left_semi",
        )
    return (
        candidates.select(*PAIR_KEY, "n_both")
        .union(uncounted.select(*PAIR_KEY, lit(1)))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("n_both").alias("n_both"))
    )
