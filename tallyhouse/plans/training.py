"""Train, store and update models, and publish their forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, trunc

from tallyhouse.forecasting.backtests import compute_mae_by_family, holdout_forecasts
from tallyhouse.forecasting.bands import compute_uncertainty_bands
from tallyhouse.forecasting.families import SMOOTHING, TRAINERS, TREND_SEASONALITY
from tallyhouse.forecasting.forecasts import forecast
from tallyhouse.forecasting.pooled import (
    RobustnessConfig,
    fit_pooled,
    predict_pooled,
    build_training_examples,
)
from tallyhouse.forecasting.series import (
    features_to_totals,
    build_monthly_histories,
    aggregate_series_totals,
    to_histories,
)
from tallyhouse.forecasting.shapes import cluster_shapes, compute_seasonal_shapes
from tallyhouse.forecasting.smoothing import roll_forward
from tallyhouse.forecasting.trend_seasonality import compute_components
from tallyhouse.operators.versions import current_models
from tallyhouse.plans.gold import build_features
from tallyhouse.session import materialized, scratch_copy
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.model_store import ModelStore
from tallyhouse.sources.warehouse import Warehouse


def product_line_histories(warehouse: Warehouse) -> DataFrame:
    """Build each product line's history from the stored features."""
    return to_histories(
        features_to_totals(read_dataset(warehouse.spark, warehouse.features))
    )


def train(store: ModelStore, family: str, histories: DataFrame) -> DataFrame:
    """Fit and save one model of the given family per series, and return the stored models."""
    store.save_trained(family, TRAINERS[family](histories))
    return store.load(family)


def train_product_lines(warehouse: Warehouse, family: str) -> DataFrame:
    """Train one model family for every product line in the stored features."""
    return train(warehouse.line_models, family, product_line_histories(warehouse))


def train_products(warehouse: Warehouse, family: str, lines: DataFrame) -> DataFrame:
    """Train one model family for every product."""
    return train(warehouse.product_models, family, build_monthly_histories(lines))


def run_training(warehouse: Warehouse, table: str) -> DataFrame:
    """Build features from a catalog table of order lines, then train and store every family."""
    build_features(warehouse, warehouse.spark.table(table))
    for family in TRAINERS:
        train_product_lines(warehouse, family)
    return warehouse.line_models.load()


def update_models(
    store: ModelStore, lines: DataFrame, key: str = "productcode"
) -> DataFrame:
    """Roll the stored smoothing models forward to the latest order month, and return them."""
    store.update(SMOOTHING, lambda models: roll_forward(models, lines, key))
    return store.load(SMOOTHING)


def publish_forecasts(
    warehouse: Warehouse, models: DataFrame, key: str = "productcode", horizon: int = 12
) -> DataFrame:
    """Overwrite the forecast table for ``key`` using each series' current models."""
    table = warehouse.table(f"{key}_forecasts")
    table.replace(forecast(current_models(models), horizon))
    return table.read()


def publish_bands(
    warehouse: Warehouse, models: DataFrame, key: str = "productcode", horizon: int = 12
) -> DataFrame:
    """Overwrite the bands table for ``key`` with forecasts and their 80% prediction intervals."""
    table = warehouse.table(f"{key}_forecast_bands")
    table.replace(compute_uncertainty_bands(models, horizon))
    return table.read()


def publish_product_components(
    warehouse: Warehouse, lines: DataFrame, horizon: int = 12
) -> DataFrame:
    """Train trend-seasonality models per product and publish historical and forecast components."""
    table = warehouse.table("product_components")
    with scratch_copy(build_monthly_histories(lines)) as histories:
        models = train(warehouse.product_models, TREND_SEASONALITY, histories)
        table.replace(compute_components(models, histories, horizon))
    return table.read()


def evaluate_on_holdout(
    warehouse: Warehouse, lines: DataFrame, months: int = 6
) -> DataFrame:
    """Publish per-product holdout forecasts for the last ``months``, and print MAE per family."""
    table = warehouse.table("holdout_forecasts")
    with scratch_copy(build_monthly_histories(lines)) as histories:
        table.replace(holdout_forecasts(histories, months))
    compute_mae_by_family(table.read()).orderBy("mae").show(truncate=False)
    return table.read()


def publish_seasonal_clusters(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store each seasonal cluster's centroid and size, and return the product assignments."""
    assignments, clusters = cluster_shapes(
        compute_seasonal_shapes(aggregate_series_totals(lines, "productcode"))
    )
    warehouse.table("seasonal_patterns").replace(clusters)
    return assignments


def train_and_test_pooled(
    warehouse: Warehouse,
    lines: DataFrame,
    months: int = 6,
    robustness: RobustnessConfig = RobustnessConfig(),
) -> DataFrame:
    """Train and store a pooled model with the last ``months`` held out, then predict them."""
    histories = materialized(build_monthly_histories(lines))
    max_order_date = lines.select(F.max("orderdate")).first()[0]
    test_start = add_months(
        trunc(lit(max_order_date).cast("date"), "month"), 1 - months
    )
    examples = build_training_examples(histories, robustness)

    table = warehouse.table("pooled_model")
    table.replace(fit_pooled(examples.filter(col("ds") < test_start), robustness))
    return predict_pooled(table.read(), examples.filter(col("ds") >= test_start))
