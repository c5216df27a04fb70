"""A linear model, pooled across all series, that predicts each month from the previous twelve.

Pooling captures dynamics that short, noisy series can't reveal individually. The target is a
month's deviation from the mean of the preceding year. All features are sales amounts, so the
same coefficients apply to products at any scale.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    col,
    element_at,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from tallyhouse.functions.dates import MONTHS_PER_YEAR
from tallyhouse.functions.numbers import REPORTED_PLACES

RECENT_SPANS = (1, 3, 6)
SHARED_TERMS = (*(f"last_{months}_months" for months in RECENT_SPANS), "year_ago")
# Pooled seasonality: the trailing-year mean has a separate coefficient for each calendar month.
TERMS = (*SHARED_TERMS, *(f"month_{month}" for month in range(1, MONTHS_PER_YEAR + 1)))


class RobustnessConfig(NamedTuple):
    """Outlier handling for one-off bulk orders or returns. ``actual`` is never modified.

    Features are winsorized by clipping the year's ``tamed_months`` highest and lowest months to the
    next-ranked value. During fitting, the target deviation is clipped to ``max_deviation`` times
    the example's scale. Use 0 and None, respectively, for plain least squares.
    """

    tamed_months: int = 1
    max_deviation: float | None = 0.5


def build_training_examples(
    histories: DataFrame, robustness: RobustnessConfig
) -> DataFrame:
    """Build one row with ``actual`` and lag features for each month with a year of history."""
    t = col("t")
    year_mean = col("year_mean")
    rank = robustness.tamed_months + 1
    lower_bound = element_at("ranked", rank)
    upper_bound = element_at("ranked", -rank)
    lags = {
        f"lag_{lag}": least(greatest(get("y", t - lag), lower_bound), upper_bound)
        for lag in range(1, MONTHS_PER_YEAR + 1)
    }
    lag_cols = [col(name) for name in lags]
    levels = [
        *(sum(lag_cols[:months]) / months for months in RECENT_SPANS),
        lag_cols[-1],
    ]
    return (
        histories.select("*", posexplode_outer("y").alias("t", "actual"))
        .filter(t >= MONTHS_PER_YEAR)
        .withColumn(
            "ranked", sort_array(F.slice("y", t - MONTHS_PER_YEAR + 1, MONTHS_PER_YEAR))
        )
        .withColumns(lags)
        .withColumn("year_mean", sum(lag_cols) / MONTHS_PER_YEAR)
        .select(
            "series",
            add_months("first_ds", t).alias("ds"),
            "actual",
            get("y", t - 1).alias("previous"),
            year_mean,
            *(
                (level - year_mean).alias(name)
                for name, level in zip(SHARED_TERMS, levels)
            ),
        )
    )


def fit_pooled(examples: DataFrame, robustness: RobustnessConfig) -> DataFrame:
    """Fit by least squares and return a ``coefficient`` per ``term``, all 0 for empty input.

    A single aggregation sums the normal equations per calendar month, so at most twelve rows are
    collected regardless of input size. Examples are weighted by the inverse of their scale so that
    the largest products don't dominate the fit.
    """
    features = [col(name) for name in (*SHARED_TERMS, "year_mean")]
    scale, target = col("size"), col("target")
    deviation = col("actual") - col("year_mean")
    if (limit := robustness.max_deviation) is not None:
        deviation = least(greatest(deviation, -limit * scale), limit * scale)
    by_month = (
        examples.withColumn("size", sum(map(F.abs, features)))
        .withColumns(
            {"target": deviation, "weight": when(scale > 0, 1 / scale).otherwise(0.0)}
        )
        .groupBy(F.month("ds"))
    )
    weighted_features = [feature * col("weight") for feature in features]
    cross_products = [
        array(*(F.sum(a * b) for b in (*features, target))) for a in weighted_features
    ]

    normal_equations = np.zeros((len(TERMS), len(TERMS) + 1))
    for month, partial_sums in by_month.agg(array(*cross_products)).collect():
        term_indices = [*range(len(SHARED_TERMS)), TERMS.index(f"month_{month}")]
        normal_equations[np.ix_(term_indices, [*term_indices, -1])] += partial_sums
    solution = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0]
    # Round so that the coefficients don't depend on floating-point summation order.
    coefficients = solution.round(REPORTED_PLACES).tolist()
    rows = arrays_zip(
        lit(list(TERMS)).alias("term"), lit(coefficients).alias("coefficient")
    )
    return examples.sparkSession.range(1, numPartitions=1).select(inline(rows))


def predict_pooled(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each example's prediction ``yhat`` with its ``actual`` and ``previous`` month values."""
    coefficients = dict(model.select("term", "coefficient").take(len(TERMS)))
    seasonal_coefficients = lit(
        [coefficients[name] for name in TERMS[len(SHARED_TERMS) :]]
    )
    yhat = col("year_mean") * (1 + element_at(seasonal_coefficients, F.month("ds")))
    yhat += sum(coefficients[name] * col(name) for name in SHARED_TERMS)
    return examples.select("series", "ds", "actual", "previous", yhat.alias("yhat"))
