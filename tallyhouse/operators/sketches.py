"""Approximate aggregations using mergeable, bounded-size sketches. Only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions.dates import utc_date, year_and_month
from tallyhouse.functions.numbers import is_finite
from tallyhouse.schema import GOLD_KEY, ORDER_COLUMNS

# 2**14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct customers per product line, year and month."""
    return (
        lines.dropna(subset=["productline", "orderdate", "customername"])
        .groupBy("productline", *year_and_month("orderdate"))
        .agg(
            count("*").alias("row_count"),
            _distinct_sketch("customername").alias("customers"),
        )
    )


def customers_by_grain(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers at month, year and all-time grain."""
    grains = [GOLD_KEY, GOLD_KEY[:2], GOLD_KEY[:1]]
    grain = lit(["month", "year", "all"])[bit_count(grouping_id())]
    estimates = sketches.groupingSets(grains, *GOLD_KEY).agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("n_customers"),
    )
    return estimates.select("grain", *GOLD_KEY, "row_count", "n_customers")


def sales_quantiles(lines: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate line amount quantiles per product line and year, within relative ``rank_error``."""
    estimates = percentile_approx(
        "sales", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        lines.filter(is_finite(col("sales")))
        .groupBy("productline", year("orderdate").alias("year"))
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the products that appear on at least ``min_share`` of each territory's order lines.

    False positives are possible, but never below half of ``min_share``. A frequent-items sketch
    with m counters overestimates by at most 3.5/m of the lines. It is sized for an error under an
    eighth of ``min_share``, and estimates are filtered at three quarters of ``min_share``.
    """
    num_counters = math.ceil(3.5 * 8 / min_share)
    k = math.ceil(2 / min_share)
    top_k = call_function("approx_top_k", col("productcode"), lit(k), lit(num_counters))
    return (
        lines.filter(col("productcode").isNotNull())
        .groupBy("territory")
        .agg(top_k.alias("top"), count("*").alias("territory_lines"))
        .select(
            "territory",
            inline("top").alias("productcode", "est_lines"),
            "territory_lines",
        )
        .filter(col("est_lines") >= 0.75 * min_share * col("territory_lines"))
    )


def profile_loads(
    bronze_df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the exact null count and approximate distinct count per load date and column."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            hll_sketch_estimate(_distinct_sketch(name)).alias("estimate"),
        )
        for name in columns
    ]
    loads = bronze_df.groupBy(utc_date("ingestion_time").alias("load_date")).agg(
        count("*").alias("row_count"), array(*profiles).alias("profiles")
    )
    return loads.select("load_date", "row_count", inline("profiles")).select(
        "load_date",
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        least("estimate", "filled").alias("distinct_estimate"),
    )


def _distinct_sketch(name: str) -> Column:
    """Build a HyperLogLog sketch of a column, hashing first so empty strings aren't skipped."""
    return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), REGISTER_BITS)
