"""Mergeable quantile sketches with bounded relative error (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a table of ``keys, bucket, n``. Bucket widths grow geometrically, so a group has a few
hundred rows regardless of how many values it holds. Sketches are merged by summing counts, so
results do not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log,
    when,
)

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch each group's non-negative values. Nulls are ignored; zeros go in the null bucket."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        df.filter(col(value_col) >= 0).groupBy(*keys, bucket).agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one per ``keys`` group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and one column per named quantile for each ``keys`` group."""
    window = Window.partitionBy(*keys)
    cumulative_counts = merge(sketches, keys).withColumns(
        {
            "value": coalesce(
                2
                * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
                / (_BUCKET_GROWTH_FACTOR + 1),
                lit(0.0),
            ),
            "reached": F.sum("n").over(window.orderBy(asc_nulls_first("bucket"))),
            "total": F.sum("n").over(window),
        }
    )
    estimates = (
        F.min(when(col("reached") >= probability * col("total"), col("value"))).alias(
            name
        )
        for name, probability in probabilities.items()
    )
    return cumulative_counts.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
