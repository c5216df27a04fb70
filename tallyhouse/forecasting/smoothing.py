"""Exponential smoothing with fixed weights. Everything here runs in the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    avg,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from tallyhouse.forecasting.forecasts import (
    NORMAL_90TH_PERCENTILE,
    expand_forecast_steps,
)
from tallyhouse.forecasting.series import (
    MIN_SEASONAL_MONTHS,
    MIN_TREND_MONTHS,
    build_monthly_histories,
)
from tallyhouse.functions.dates import MONTHS_PER_YEAR, month_number, month_start
from tallyhouse.functions.numbers import finite_or_zero, is_finite, round_for_reporting
from tallyhouse.functions.seasons import (
    rotate_season_to_january,
    rotate_season_to_month,
)
from tallyhouse.functions.smoothing import (
    SmoothingWeights,
    all_states,
    final_state,
    predict,
    initial_seasonal_state,
    smoothing_state,
    initial_trend_state,
)
from tallyhouse.operators.orders import latest_order_date

DEFAULT_WEIGHTS = SmoothingWeights()
CENT = 0.01


def fit_holt_winters(
    histories: DataFrame, weights: SmoothingWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Fit an additive Holt-Winters model to each series with at least two observed years."""
    eligible = histories.filter(col("n_obs") >= MIN_SEASONAL_MONTHS)
    return _with_state_columns(
        eligible, final_state(col("y"), initial_seasonal_state(col("y")), weights)
    )


def fit_holt(
    histories: DataFrame, weights: SmoothingWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Fit Holt's linear trend model to each series with at least two observed months."""
    eligible = histories.filter(col("n_obs") >= MIN_TREND_MONTHS)
    state = final_state(
        col("y"), initial_trend_state(col("y")), weights._replace(gamma=0.0)
    )
    return _with_state_columns(eligible, state)


def prediction_intervals(
    histories: DataFrame, horizon: int = 12, weights: SmoothingWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return seasonal forecasts with 80% prediction intervals (Hyndman et al., 2008, section 6.3).

    Errors propagate to every later forecast through the level and trend, and at whole-year lags
    through the seasonal component, so the intervals widen with the forecast step.
    """
    error_coefs = [
        weights.alpha * (1 + lag * weights.beta)
        + weights.gamma * (lag % MONTHS_PER_YEAR == 0)
        for lag in range(1, horizon)
    ]
    variance_factors = lit(
        [1.0 + sum(coef**2 for coef in error_coefs[:lags]) for lags in range(horizon)]
    )
    margin = NORMAL_90TH_PERCENTILE * sqrt(
        col("sse") / size("y") * variance_factors[col("step") - 1]
    )
    return expand_forecast_steps(fit_holt_winters(histories, weights), horizon).select(
        "series",
        "ds",
        "step",
        round_for_reporting("yhat").alias("yhat"),
        round_for_reporting(col("yhat") - margin).alias("yhat_lower"),
        round_for_reporting(col("yhat") + margin).alias("yhat_upper"),
    )


def compute_monthly_states(
    histories: DataFrame,
    weights: SmoothingWeights = DEFAULT_WEIGHTS,
    before: int = 0,
    ahead: int = 1,
) -> DataFrame:
    """Explode seasonal histories into one row per month, with its index ``t`` and prior ``state``.

    ``nearby`` holds up to ``before`` preceding values and ``ahead`` values starting at that month.
    The full history is dropped, since copying it into each row would take quadratic time.
    """
    y = col("y")

    def build_month_struct(state: Column, t: Column) -> Column:
        window_start = greatest(t - before, lit(0))
        window_values = F.slice(y, window_start + 1, t - window_start + ahead)
        return struct(state.alias("state"), window_values.alias("nearby"))

    months = transform(
        F.slice(all_states(y, initial_seasonal_state(y), weights), 1, size(y)),
        build_month_struct,
    )
    return (
        histories.filter(col("n_obs") >= MIN_SEASONAL_MONTHS)
        .select("series", "first_ds", posexplode(months).alias("t", "month"))
        .select("series", "first_ds", "t", "month.*")
    )


def find_anomalies(
    histories: DataFrame,
    threshold: float = 3.0,
    weights: SmoothingWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return months whose absolute one-step error exceeds ``threshold`` times the series' RMSE.

    Errors of a cent or less are ignored, so a series that is fitted exactly has no anomalies.
    """
    months = compute_monthly_states(histories, weights).select(
        "series",
        add_months("first_ds", col("t")).alias("ds"),
        col("nearby")[0].alias("y"),
        predict(col("state")).alias("expected"),
    )
    error = col("y") - col("expected")
    rmse = col("scale")
    return (
        months.withColumn(
            "scale", sqrt(avg(error * error).over(Window.partitionBy("series")))
        )
        .filter(F.abs(error) > greatest(threshold * rmse, lit(CENT)))
        .select(
            "series",
            "ds",
            "y",
            round_for_reporting("expected").alias("expected"),
            round_for_reporting(error / rmse).alias("score"),
        )
    )


def can_roll_forward() -> Column:
    """Check whether a stored model has the state and weights needed for an incremental update."""
    is_updatable = col("last_ds").isNotNull()
    for col_name in ("level", "trend", "alpha", "beta"):
        is_updatable &= is_finite(col(col_name))
    return is_updatable


def roll_forward(
    models: DataFrame, order_lines: DataFrame, key_col: str = "productcode"
) -> DataFrame:
    """Incrementally update each model with the months since its ``last_ds``, keeping its weights.

    Models advance to the month of the latest order; months without sales are treated as 0.
    ``rolled_months`` counts the months applied since training, while ``n_obs`` and ``sse`` keep
    their training values. Models that can't be updated are returned unchanged.
    """
    updatable = models.filter(can_roll_forward())
    min_last_ds = updatable.select(F.min("last_ds")).scalar()
    recent_histories = build_monthly_histories(
        order_lines.filter(col("orderdate") > min_last_ds), key_col
    ).select("series", "y", month_number("first_ds").alias("first_month"))
    last_month = month_number("last_ds")
    pending_months = greatest(
        month_number(latest_order_date(order_lines)) - last_month, lit(0)
    )
    joined = updatable.join(recent_histories, "series", "left").withColumn(
        "pending", pending_months
    )

    new_values = transform(
        array_repeat(lit(0.0), col("pending")),
        lambda zero, i: coalesce(
            get("y", last_month + 1 + i - col("first_month")), zero
        ),
    )
    season = rotate_season_to_month("season", add_months("last_ds", 1))
    init_state = smoothing_state(col("level"), col("trend"), season)
    weights = SmoothingWeights(col("alpha"), col("beta"), finite_or_zero(col("gamma")))
    rolled = joined.withColumn(
        "rolled", final_state(new_values, init_state, weights)
    ).withColumns(
        {
            "last_ds": add_months(month_start("last_ds"), col("pending")),
            "rolled_months": zeroifnull("rolled_months") + col("pending"),
        }
    )
    updated = _with_state_columns(rolled, col("rolled").withField("sse", col("sse")))
    return updated.select(*models.columns).union(models.filter(~can_roll_forward()))


def _with_state_columns(df: DataFrame, state: Column) -> DataFrame:
    """Flatten the state struct as of ``last_ds`` into the columns of a stored model."""
    return (
        df.withColumn("state", state)
        .withColumns(
            {
                "level": col("state.level"),
                "trend": col("state.trend"),
                "season": rotate_season_to_january(
                    col("state.season"), add_months("last_ds", 1)
                ),
                "sse": col("state.sse"),
            }
        )
        .drop("state")
    )
