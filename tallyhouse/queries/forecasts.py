"""Queries for sales forecasting and forecast evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.forecasting.backtests import compute_rolling_origin_errors
from tallyhouse.forecasting.bands import compute_uncertainty_bands
from tallyhouse.forecasting.daily import build_daily_histories, forecast_days
from tallyhouse.forecasting.families import TRAINERS
from tallyhouse.forecasting.scoring import (
    compute_accuracy_metrics,
    select_best_families,
    compare_with_actuals,
)
from tallyhouse.forecasting.series import build_monthly_histories
from tallyhouse.forecasting.smoothing import (
    find_anomalies,
    fit_holt_winters,
    prediction_intervals,
)
from tallyhouse.forecasting.top_down import allocate_to_products
from tallyhouse.forecasting.trend_seasonality import fit_trend_seasonality
from tallyhouse.plans.issues import issue_forecasts, score_issues
from tallyhouse.plans.silver import publish_silver
from tallyhouse.plans.training import (
    evaluate_on_holdout,
    publish_bands,
    publish_forecasts,
    publish_product_components,
    run_training,
    train_and_test_pooled,
    train_products,
)
from tallyhouse.queries.inputs import order_lines, order_lines_table, read_input
from tallyhouse.queries.models import CURRENT_MODELS_SQL
from tallyhouse.queries.sql_parts import (
    ORDER_MONTH,
    SALES_CENTS,
    SALES_TOTAL,
    smoothed_states_cte,
)
from tallyhouse.sources.warehouse import Warehouse

HOLDOUT_DAYS = 91
ISSUE_TIMES = tuple(datetime(2024, month, 1, 12, tzinfo=UTC) for month in (1, 4, 7, 10))

_STEP_MONTH = "(first_ds + to_months((t + step - 1)::INT))::DATE"
_STEP_FORECAST = "(l + step * b + s[(t + step - 1) % 12 + 1])"


def forecast_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish and return 12-month forecasts for every current stored model."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return publish_forecasts(warehouse, read_input(spark, data_dir, "stored_models"))


STORED_MODEL_FORECASTS_SQL = f"""
    SELECT family, series, (date_trunc('month', last_ds) + to_months(step::INT))::DATE AS ds,
           step::INT AS step,
           round(level + step * trend + if(isfinite(season[month(ds)]), season[month(ds)], 0), 8)
               AS yhat
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({CURRENT_MODELS_SQL}))
    WHERE last_ds IS NOT NULL AND isfinite(level) AND isfinite(trend)
"""


def product_line_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train both model families per product line and publish their 12-month forecasts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = run_training(warehouse, order_lines_table(warehouse, data_dir).name)
    return publish_forecasts(warehouse, models, "productline")


def product_trend_seasonality_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each product's fitted trend and seasonality for its history plus 12 months."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return publish_product_components(warehouse, order_lines(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month smoothing forecasts per product, with 80% prediction intervals."""
    return prediction_intervals(build_monthly_histories(order_lines(spark, data_dir)))


FORECAST_INTERVALS_SQL = f"""
    {smoothed_states_cte()},
    steps AS (
        SELECT *, 1.281552 * sqrt(sse / n * list_sum(
                   [if(j = 0, 1, 0.3 * (1 + j * 0.1))::DOUBLE ** 2 FOR j IN range(step)])) AS margin
        FROM (SELECT *, unnest(range(1, 13)) AS step FROM states WHERE t = n))
    SELECT series, {_STEP_MONTH} AS ds, step::INT AS step, round({_STEP_FORECAST}, 8) AS yhat,
           round({_STEP_FORECAST} - margin, 8) AS yhat_lower,
           round({_STEP_FORECAST} + margin, 8) AS yhat_upper
    FROM steps
"""


def trend_uncertainty_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month trend-seasonality forecasts per product, with 80% uncertainty bands."""
    models = fit_trend_seasonality(
        build_monthly_histories(order_lines(spark, data_dir))
    )
    return compute_uncertainty_bands(models).drop("family")


def product_forecast_bands(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train both model families per product and publish forecasts with 80% uncertainty bands."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for family in TRAINERS:
        train_products(warehouse, family, order_lines(spark, data_dir))
    return publish_bands(warehouse, warehouse.product_models.load())


def forecast_issue_cycle(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish silver, then issue and score product line forecasts for each quarter of 2024."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_silver(warehouse, order_lines(spark, data_dir))
    for issued_at in ISSUE_TIMES:
        issue_forecasts(warehouse, issued_at)
    return score_issues(warehouse).withColumnRenamed("series", "productline")


def top_down_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each product line's six-month forecast to its products by recent sales share."""
    lines = order_lines(spark, data_dir)
    return allocate_to_products(
        fit_holt_winters(build_monthly_histories(lines, "productline")), lines
    )


TOP_DOWN_FORECASTS_SQL = f"""
    {smoothed_states_cte("productline")},
    shares AS (
        SELECT series, productcode,
               {SALES_CENTS} / sum({SALES_CENTS}) OVER (PARTITION BY series) AS share
        FROM order_lines JOIN months ON productline = series AND {ORDER_MONTH} = ds
        WHERE productcode IS NOT NULL AND t > n - 12
        GROUP BY series, productcode HAVING {SALES_CENTS} > 0)
    SELECT series AS productline, productcode, {_STEP_MONTH} AS ds, share,
           round({_STEP_FORECAST}, 8) AS line_yhat, round(share * {_STEP_FORECAST}, 8) AS yhat
    FROM (SELECT *, unnest(range(1, 7)) AS step FROM states WHERE t = n) JOIN shares USING (series)
"""


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales per product line over a holdout of the last 13 weeks."""
    forecasts = forecast_days(
        build_daily_histories(order_lines(spark, data_dir)), HOLDOUT_DAYS, HOLDOUT_DAYS
    )
    return forecasts.withColumnRenamed("series", "productline")


def pooled_sales_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and store a pooled model for all products, and evaluate it on the last six months."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return train_and_test_pooled(warehouse, order_lines(spark, data_dir))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous monthly sales per product from the smoothing model's residuals."""
    return find_anomalies(build_monthly_histories(order_lines(spark, data_dir)))


ANOMALIES_SQL = f"""
    {smoothed_states_cte()}
    SELECT series, (first_ds + to_months(t - 1))::DATE AS ds, ys[t] AS y,
           round(ys[t] - e, 8) AS expected, round(e / scale, 8) AS score
    FROM (SELECT *, sqrt(max(sse) OVER (PARTITION BY series) / n) AS scale FROM states)
    WHERE abs(e) > 3 * scale AND abs(e) > 0.01
"""


def holdout_evaluation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Evaluate both families and a seasonal naive baseline on each product's last six months."""
    return evaluate_on_holdout(
        warehouse or Warehouse.scratch(spark), order_lines(spark, data_dir)
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's smoothing forecasts at horizons of one to six months."""
    return compute_rolling_origin_errors(
        build_monthly_histories(order_lines(spark, data_dir))
    )


ERRORS_BY_STEP_SQL = f"""
    {smoothed_states_cte()}
    SELECT series, step::INT AS step, count(*)::INT AS n_origins,
           round(avg(abs(ys[t + step] - {_STEP_FORECAST})), 8) AS mae,
           round(avg(abs(ys[t + step] - ys[t + step - 12])), 8) AS naive_mae
    FROM (SELECT *, unnest(range(1, 7)) AS step FROM states WHERE n_obs >= 30 AND t >= 24)
    WHERE t + step <= n GROUP BY series, step
"""


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's latest issued forecast with the product's actual sales."""
    return compare_with_actuals(
        read_input(spark, data_dir, "issued_forecasts"), order_lines(spark, data_dir)
    )


FORECASTS_WITH_SALES_SQL = f"""
    SELECT *
    FROM (SELECT family, series, date_trunc('month', ds)::DATE AS ds,
                 last(yhat ORDER BY issued_at, yhat) AS yhat
          FROM issued_forecasts WHERE isfinite(yhat) GROUP BY ALL)
    LEFT JOIN (SELECT productcode AS series, {ORDER_MONTH} AS ds, {SALES_TOTAL} AS sold
               FROM order_lines GROUP BY ALL) USING (series, ds)
"""
FORECAST_ERRORS_SQL = f"""
    SELECT family, series, ds, yhat, coalesce(sold, 0) AS actual, round(yhat - actual, 8) AS error,
           abs(error) / nullif(abs(actual), 0) AS ape
    FROM ({FORECASTS_WITH_SALES_SQL}) WHERE ds <= (SELECT max(orderdate) FROM order_lines)
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics for the issued forecasts per model family and product."""
    return compute_accuracy_metrics(forecast_vs_actual(spark, data_dir))


FORECAST_ACCURACY_SQL = f"""
    SELECT family, series, count(*)::INT AS n_months, round(avg(abs(error)), 8) AS mae,
           round(sqrt(avg(error * error)), 8) AS rmse, round(avg(error), 8) AS bias,
           round(avg(ape), 8) AS mape
    FROM ({FORECAST_ERRORS_SQL}) GROUP BY ALL
"""


def best_family_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model family whose issued forecasts have the lowest MAE for each product."""
    return select_best_families(forecast_vs_actual(spark, data_dir))


BEST_FAMILIES_SQL = f"""
    WITH shared AS (
        FROM ({FORECAST_ERRORS_SQL})
        QUALIFY count(*) OVER (PARTITION BY series, ds)
                = count(DISTINCT family) OVER (PARTITION BY series))
    SELECT series, family AS best_family, count(*) OVER (PARTITION BY series)::INT AS n_families,
           n_months, mae AS best_mae, lead(mae) OVER best AS runner_up_mae
    FROM (SELECT series, family, count(*)::INT AS n_months, round(avg(abs(error)), 8) AS mae
          FROM shared GROUP BY ALL)
    WINDOW best AS (PARTITION BY series ORDER BY mae, family) QUALIFY row_number() OVER best = 1
"""
