"""Linear trends that are robust to outliers such as bulk orders and returns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from tallyhouse.forecasting.batching import solve_in_batches

MIN_OBSERVED_MONTHS = 6
BISECTION_STEPS = 56


def fit_robust_trend(histories: DataFrame) -> DataFrame:
    """Fit a least absolute deviations line to each series over its zero-based month index."""
    field_types = dict.fromkeys(("intercept", "slope", "abs_error"), "double")
    return (
        histories.filter(col("n_obs") >= MIN_OBSERVED_MONTHS)
        .withColumn("fit", solve_in_batches(col("y"), least_absolute_line, field_types))
        .select("series", size("y").alias("n_months"), "fit.*")
    )


def least_absolute_line(y: np.ndarray) -> dict[str, np.ndarray]:
    """Fit each row of ``y`` by bisection on the slope.

    For a given slope the optimal intercept is the median residual, and the error is convex in the
    slope. The slope is too small if the months above the line come later than those below it.
    """
    t = np.arange(y.shape[1])
    half_length = y.shape[1] // 2
    diffs = np.diff(y, axis=1)
    low, high = diffs.min(axis=1), diffs.max(axis=1)
    for _ in range(BISECTION_STEPS):
        slope = (low + high) / 2
        months_by_residual = np.argsort(y - np.outer(slope, t), axis=1)
        slope_too_small = months_by_residual[:, -half_length:].sum(
            axis=1
        ) > months_by_residual[:, :half_length].sum(axis=1)
        low = np.where(slope_too_small, slope, low)
        high = np.where(slope_too_small, high, slope)

    residuals = y - np.outer(high, t)
    intercept = np.median(residuals, axis=1)
    abs_error = np.abs(residuals - intercept[:, None]).sum(axis=1)
    return {"intercept": intercept, "slope": high, "abs_error": abs_error}
