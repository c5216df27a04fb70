"""Evaluate issued forecasts against actual sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.forecasting.series import aggregate_series_totals
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import is_finite, ratio, round_for_reporting
from tallyhouse.operators.orders import latest_order_date
from tallyhouse.operators.versions import deduplicate_by_max

FORECAST_KEY = ("family", "series", "ds")


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The last issued finite ``yhat`` per family, series and month; the greater wins a tie."""
    valid_df = forecasts.filter(is_finite(col("yhat"))).select(
        "family", "series", month_start("ds").alias("ds"), "issued_at", "yhat"
    )
    return deduplicate_by_max(valid_df, FORECAST_KEY, ["issued_at"]).drop("issued_at")


def compare_with_actuals(
    forecasts: DataFrame, order_lines: DataFrame, key: str = "productcode"
) -> DataFrame:
    """Join the latest forecasts to monthly ``actual`` sales, adding ``error`` and ``ape``.

    Months after the latest order are excluded; earlier months without sales count as 0. Order
    lines before the first forecast month are not read.
    """
    scorable_df = get_latest_forecasts(forecasts).filter(
        col("ds") <= latest_order_date(order_lines)
    )
    first_month = forecasts.select(month_start(F.min("ds"))).scalar()
    actuals = aggregate_series_totals(
        order_lines.filter(col("orderdate") >= first_month), key
    )
    actual = coalesce("y", lit(0.0))
    return (
        scorable_df.join(actuals, ["series", "ds"], "left")
        .select(*FORECAST_KEY, "yhat", actual.alias("actual"))
        .withColumn("error", round_for_reporting(col("yhat") - col("actual")))
        .withColumn("ape", ratio(F.abs("error"), F.abs("actual")))
    )


def compute_accuracy_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, bias and MAPE per family and series."""
    error = col("error")
    return scored_df.groupBy("family", "series").agg(
        count("*").cast("int").alias("n_months"),
        round_for_reporting(avg(F.abs(error))).alias("mae"),
        round_for_reporting(sqrt(avg(error * error))).alias("rmse"),
        round_for_reporting(avg(error)).alias("bias"),
        round_for_reporting(avg("ape")).alias("mape"),
    )


def select_best_families(scored_df: DataFrame) -> DataFrame:
    """Select the family with the lowest MAE per series, and report the runner-up's MAE.

    Only months forecast by all of a series' families are compared, so that a family can't rank
    higher by omitting difficult months.
    """
    n_families = size(collect_set("family").over(Window.partitionBy("series")))
    scores = (
        scored_df.withColumn("families", n_families)
        .withColumn("forecasts", count("*").over(Window.partitionBy("series", "ds")))
        .filter(col("forecasts") == col("families"))
        .groupBy("series", "family")
        .agg(
            round_for_reporting(avg(F.abs("error"))).alias("mae"),
            count("*").alias("n_months"),
        )
    )
    ranking = sort_array(collect_list(struct("mae", "family")))
    return scores.groupBy("series").agg(
        ranking[0]["family"].alias("best_family"),
        count("*").cast("int").alias("n_families"),
        F.max("n_months").cast("int").alias("n_months"),
        ranking[0]["mae"].alias("best_mae"),
        get(ranking, 1)["mae"].alias("runner_up_mae"),
    )


def attainment(forecasts: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Compute the ratio of month-to-date sales to forecast, and flag forecasts that are exceeded."""
    actual, yhat = col("y"), col("yhat")
    return forecasts.join(monthly_totals, ["series", "ds"]).select(
        *FORECAST_KEY,
        "yhat",
        actual.alias("actual"),
        when(yhat > 0, actual / yhat).alias("attainment"),
        (actual > yhat).alias("exceeded"),
    )


def score_history(
    forecast_history: DataFrame, order_lines: DataFrame, key: str
) -> DataFrame:
    """Add ``actual``, ``error`` and an ``is_latest`` flag to every issued forecast.

    Months without sales count as 0. Months after the latest order have a null actual and error.
    """
    is_scorable = col("ds") <= latest_order_date(order_lines)
    latest_issued_at = F.max("issued_at").over(Window.partitionBy(*FORECAST_KEY))
    return (
        forecast_history.join(
            aggregate_series_totals(order_lines, key), ["series", "ds"], "left"
        )
        .select(
            *forecast_history.columns,
            when(is_scorable, zeroifnull("y")).alias("actual"),
        )
        .withColumn("error", round_for_reporting(col("yhat") - col("actual")))
        .withColumn("is_latest", col("issued_at") == latest_issued_at)
    )


def compute_mae_by_step(scored_df: DataFrame) -> DataFrame:
    """Compute MAE per family and step, ignoring forecasts that can't be scored."""
    return scored_df.groupBy("family", "step").agg(
        count("error").alias("n_scored"),
        round_for_reporting(avg(F.abs("error"))).alias("mae"),
    )
