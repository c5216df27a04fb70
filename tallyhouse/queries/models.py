"""Queries that fit, store and update forecasting models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.forecasting.families import SMOOTHING, TREND_SEASONALITY
from tallyhouse.forecasting.forecasts import forecast_at
from tallyhouse.forecasting.series import build_monthly_histories
from tallyhouse.forecasting.smoothing import fit_holt, fit_holt_winters
from tallyhouse.forecasting.smoothing_search import fit_smoothing
from tallyhouse.forecasting.trend_seasonality import (
    compute_components,
    fit_trend_seasonality,
)
from tallyhouse.functions.numbers import round_for_reporting
from tallyhouse.plans.gold import build_features
from tallyhouse.plans.training import (
    product_line_histories,
    run_training,
    train_product_lines,
    train_products,
    update_models,
)
from tallyhouse.queries.inputs import order_lines, order_lines_table, read_input
from tallyhouse.queries.sql_parts import filled_months_cte, smoothed_states_cte
from tallyhouse.sources.warehouse import Warehouse

SMOOTHING_COLUMNS = (
    *("series", "method", "n_obs", "last_ds", "alpha", "beta", "gamma"),
    *("start_level", "start_trend", "start_season", "level", "trend", "season", "sse"),
)
_FINAL_STATES = """
    SELECT series, n_obs, round(l, 8) AS level, round(b, 8) AS trend, round(sse, 8) AS sse,
           round(l + b + s[n % 12 + 1], 8) AS next_yhat
    FROM states WHERE t = n
"""


def holt_winters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt-Winters with default smoothing parameters to each product with enough history."""
    return _final_states(
        fit_holt_winters(build_monthly_histories(order_lines(spark, data_dir)))
    )


HOLT_WINTERS_STATES_SQL = smoothed_states_cte() + _FINAL_STATES


def holt_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt's linear trend model with default smoothing parameters to each product."""
    return _final_states(
        fit_holt(build_monthly_histories(order_lines(spark, data_dir)))
    )


HOLT_STATES_SQL = smoothed_states_cte(seasonal=False) + _FINAL_STATES


def smoothing_fit_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fitting smoothing model for each product without storing it."""
    return fit_smoothing(build_monthly_histories(order_lines(spark, data_dir))).select(
        *SMOOTHING_COLUMNS
    )


def trend_seasonality_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's trend, changepoints and seasonality without storing the model."""
    return fit_trend_seasonality(
        build_monthly_histories(order_lines(spark, data_dir))
    ).drop("y")


def smoothing_train(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build features, then fit, store and return a smoothing model per product line."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_features(warehouse, order_lines(spark, data_dir))
    models = train_product_lines(warehouse, SMOOTHING).select(*SMOOTHING_COLUMNS)
    return models.withColumnRenamed("series", "productline")


def product_smoothing_train(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit, store and return a smoothing model per product."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = train_products(warehouse, SMOOTHING, order_lines(spark, data_dir))
    return models.select(*SMOOTHING_COLUMNS)


def trend_seasonality_train(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and store a trend-seasonality model per product line; return its monthly components."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_features(warehouse, order_lines(spark, data_dir))
    components = compute_components(
        train_product_lines(warehouse, TREND_SEASONALITY),
        product_line_histories(warehouse),
    )
    return components.drop("yhat").withColumnRenamed("series", "productline")


def training_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train both families per product line; list the stored models with next month's forecast."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return run_training(warehouse, order_lines_table(warehouse, data_dir).name).select(
        "family",
        col("series").alias("productline"),
        *("method", "n_obs", "first_ds", "last_ds", "sse"),
        forecast_at(1).alias("next_yhat"),
    )


def model_store(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert models from earlier runs, keeping and returning the latest per family and series."""
    store = (warehouse or Warehouse.scratch(spark)).product_models
    models = read_input(spark, data_dir, "stored_models")
    store.upsert(models)
    return store.load().select(*models.columns)


CURRENT_MODELS_SQL = """
    SELECT * FROM stored_models
    QUALIFY row_number() OVER (
        PARTITION BY family, series ORDER BY trained_at DESC, model_id DESC) = 1
"""


def model_store_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    second_save_from: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Save the older models, upsert the newer ones and return the current model states."""
    store = (warehouse or Warehouse.scratch(spark)).product_models
    models = read_input(spark, data_dir, "stored_models")
    store.upsert(models.filter(col("trained_at") < second_save_from))
    store.upsert(models.filter(col("trained_at") >= second_save_from))
    return store.load().select(*_STATE_COLUMNS)


_STATE_COLUMNS = (
    *("family", "series", "model_id", "trained_at"),
    *("method", "last_ds", "level", "trend", "season"),
)
CURRENT_STATES_SQL = f"SELECT {', '.join(_STATE_COLUMNS)} FROM ({CURRENT_MODELS_SQL})"


def model_roll_forward(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the stored smoothing models with the ``n_new`` months since they were trained."""
    store = (warehouse or Warehouse.scratch(spark)).product_models
    store.upsert(read_input(spark, data_dir, "stored_models"))
    models = update_models(store, order_lines(spark, data_dir))
    return models.filter(col("rolled_months").isNotNull()).select(
        "series",
        "model_id",
        col("rolled_months").alias("n_new"),
        "last_ds",
        round_for_reporting("level").alias("level"),
        round_for_reporting("trend").alias("trend"),
        round_for_reporting(forecast_at(1)).alias("next_yhat"),
    )


ROLLED_MODELS_SQL = f"""
    WITH RECURSIVE {filled_months_cte()},
    states AS (
        SELECT series, model_id, alpha, beta, if(isfinite(gamma), gamma, 0) AS g, 0 AS n_new,
               date_trunc('month', last_ds)::DATE AS covered, level AS l, trend AS b,
               [if(isfinite(season[i]), season[i], 0) FOR i IN range(1, 13)] AS s
        FROM ({CURRENT_MODELS_SQL})
        WHERE family = 'smoothing' AND last_ds IS NOT NULL
          AND isfinite(level) AND isfinite(trend) AND isfinite(alpha) AND isfinite(beta)
        UNION ALL
        SELECT series, model_id, alpha, beta, g, n_new + 1, ds, l + b + alpha * e,
               b + alpha * beta * e, [s[i] + if(i = month(ds), g * e, 0) FOR i IN range(1, 13)]
        FROM (SELECT *, coalesce(y, 0) - (l + b + s[month(ds)]) AS e
              FROM (SELECT *, (covered + INTERVAL 1 MONTH)::DATE AS ds FROM states)
              LEFT JOIN months USING (series, ds)
              WHERE ds <= (SELECT max(orderdate) FROM order_lines)))
    SELECT series, model_id, n_new, covered AS last_ds, round(l, 8) AS level, round(b, 8) AS trend,
           round(l + b + s[month(covered) % 12 + 1], 8) AS next_yhat
    FROM states QUALIFY n_new = max(n_new) OVER (PARTITION BY series)
"""


def _final_states(models: DataFrame) -> DataFrame:
    return models.select(
        "series",
        "n_obs",
        *(round_for_reporting(name).alias(name) for name in ("level", "trend", "sse")),
        round_for_reporting(forecast_at(1)).alias("next_yhat"),
    )
