"""Top-down allocation of product line forecasts to products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, last_day

from tallyhouse.forecasting.forecasts import expand_forecast_steps
from tallyhouse.functions.dates import MONTHS_PER_YEAR
from tallyhouse.functions.money import cents_sum
from tallyhouse.functions.numbers import ratio, round_for_reporting
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialized


def allocate_to_products(
    line_models: DataFrame, order_lines: DataFrame, horizon: int = 6
) -> DataFrame:
    """Allocate each product line's forecast by product sales share over its last twelve months.

    Products without positive total sales in that window are excluded.
    """
    states = line_models.select("series", "last_ds", "level", "trend", "season")
    models = broadcast_if_small(
        materialized(states.withColumnRenamed("series", "productline"))
    )
    window_start = add_months("last_ds", 1 - MONTHS_PER_YEAR)
    min_window_start = models.select(F.min(window_start)).scalar()
    weights = materialized(
        order_lines.filter(
            col("productcode").isNotNull() & (col("orderdate") >= min_window_start)
        )
        .join(models.select("productline", "last_ds"), "productline")
        .filter(col("orderdate").between(window_start, last_day("last_ds")))
        .groupBy("productline", "productcode")
        .agg(cents_sum("sales").alias("weight"))
        .filter(col("weight") > 0)
    )
    line_totals = weights.groupBy("productline").agg(F.sum("weight").alias("overall"))
    line_forecasts = materialized(
        line_totals.join(expand_forecast_steps(models, horizon), "productline")
    )
    share = ratio(col("weight"), col("overall"))
    return weights.join(broadcast_if_small(line_forecasts), "productline").select(
        "productline",
        "productcode",
        "ds",
        share.alias("share"),
        round_for_reporting("yhat").alias("line_yhat"),
        round_for_reporting(share * col("yhat")).alias("yhat"),
    )
