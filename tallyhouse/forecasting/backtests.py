"""Out-of-sample backtests against a seasonal naive baseline."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    col,
    count,
    element_at,
    explode,
    lit,
    sequence,
    size,
)

from tallyhouse.forecasting.families import TRAINERS
from tallyhouse.forecasting.forecasts import expand_forecast_steps
from tallyhouse.forecasting.series import MIN_SEASONAL_MONTHS
from tallyhouse.forecasting.smoothing import DEFAULT_WEIGHTS, compute_monthly_states
from tallyhouse.functions.dates import MONTHS_PER_YEAR
from tallyhouse.functions.numbers import round_for_reporting
from tallyhouse.functions.seasons import rotate_season_to_january
from tallyhouse.functions.smoothing import SmoothingWeights, predict

BASELINE = "seasonal_naive"


def holdout_forecasts(histories: DataFrame, holdout_months: int = 6) -> DataFrame:
    """Forecast each series' last ``holdout_months`` with every family, training on earlier months.

    Only series with at least two years of observations left after the holdout are included.
    """
    train_months = size("y") - holdout_months
    train_df = histories.filter(
        col("n_obs") >= MIN_SEASONAL_MONTHS + holdout_months
    ).select(
        "series",
        "first_ds",
        add_months("last_ds", -holdout_months).alias("last_ds"),
        (col("n_obs") - holdout_months).alias("n_obs"),
        F.slice("y", 1, train_months).alias("y"),
        F.slice("y", train_months + 1, holdout_months).alias("hidden"),
    )
    actual = element_at("hidden", col("step")).alias("actual")
    forecasts = [
        expand_forecast_steps(fit(train_df), holdout_months).select(
            "series", lit(family).alias("family"), "ds", actual, "yhat"
        )
        for family, fit in (TRAINERS | {BASELINE: _fit_seasonal_naive}).items()
    ]
    return reduce(DataFrame.union, forecasts)


def compute_mae_by_family(holdout_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of each model family's holdout forecasts."""
    return holdout_df.groupBy("family").agg(
        count("*").alias("n_forecasts"),
        avg(F.abs(col("yhat") - col("actual"))).alias("mae"),
    )


def compute_rolling_origin_errors(
    histories: DataFrame, horizon: int = 6, weights: SmoothingWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute MAE per series and step, with a monthly rolling origin starting after two years.

    A single pass of the recurrence yields the state at every origin, so no refitting is needed.
    """
    eligible_df = histories.filter(col("n_obs") >= MIN_SEASONAL_MONTHS + horizon)
    y = col("nearby")
    origin = col("t")
    step = col("step")
    target_index = MONTHS_PER_YEAR + step - 1
    lag_years = ceil(step / MONTHS_PER_YEAR).cast("int")
    naive_forecast = y[target_index - MONTHS_PER_YEAR * lag_years]
    return (
        compute_monthly_states(
            eligible_df, weights, before=MONTHS_PER_YEAR, ahead=horizon
        )
        .filter(origin >= MIN_SEASONAL_MONTHS)
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .filter(target_index < size(y))
        .groupBy("series", "step")
        .agg(
            count("*").cast("int").alias("n_origins"),
            round_for_reporting(
                avg(F.abs(y[target_index] - predict(col("state"), step)))
            ).alias("mae"),
            round_for_reporting(avg(F.abs(y[target_index] - naive_forecast))).alias(
                "naive_mae"
            ),
        )
    )


def _fit_seasonal_naive(histories: DataFrame) -> DataFrame:
    """Build the baseline model: zero level and trend, with the last twelve values as the season."""
    last_year = F.slice("y", -MONTHS_PER_YEAR, MONTHS_PER_YEAR)
    season = rotate_season_to_january(last_year, add_months("last_ds", 1))
    return histories.withColumns(
        {"level": lit(0.0), "trend": lit(0.0), "season": season}
    )
