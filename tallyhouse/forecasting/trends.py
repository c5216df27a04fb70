"""Descriptive statistics for monthly series: growth, running totals and seasonality.

Each function takes monthly totals. Windows are partitioned by series, with one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    month,
    when,
    year,
)

from tallyhouse.forecasting.series import MIN_SEASONAL_MONTHS, fill_gaps
from tallyhouse.functions.dates import MONTHS_PER_YEAR
from tallyhouse.functions.numbers import ratio, round_for_reporting


def sales_trend(totals: DataFrame) -> DataFrame:
    """Return monthly sales with month-over-month and year-over-year change and growth."""
    ordered_window = Window.partitionBy("series").orderBy("t")
    total = col("total")
    lags = {
        "month": lag(total, 1).over(ordered_window),
        "year": lag(total, MONTHS_PER_YEAR).over(ordered_window),
    }
    return fill_gaps(totals, "total").select(
        "series",
        "ds",
        total.cast("double").alias("total_sales"),
        *(
            (total - prev).cast("double").alias(f"{period}_change")
            for period, prev in lags.items()
        ),
        *(
            ratio(total - prev, F.abs(prev)).alias(f"{period}_growth")
            for period, prev in lags.items()
        ),
    )


def running_sales(totals: DataFrame) -> DataFrame:
    """Return year-to-date, trailing twelve-month and prior year-to-date sales for each month."""
    ordered_window = Window.partitionBy("series").orderBy("t")
    ytd_window = Window.partitionBy("series", year("ds")).orderBy("t")

    def lag_one_year(col_name: str) -> Column:
        return lag(col_name, MONTHS_PER_YEAR).over(ordered_window)

    running_totals = fill_gaps(totals, "total").withColumns(
        {
            "ytd": F.sum("total").over(ytd_window),
            "lifetime": F.sum("total").over(ordered_window),
        }
    )
    trailing_sales = col("lifetime") - coalesce(lag_one_year("lifetime"), lit(0))
    return running_totals.select(
        "series",
        "ds",
        col("total").cast("double").alias("y"),
        col("ytd").cast("double").alias("ytd_sales"),
        trailing_sales.cast("double").alias("trailing_sales"),
        lag_one_year("ytd").cast("double").alias("prior_ytd_sales"),
    )


def seasonal_indexes(totals: DataFrame) -> DataFrame:
    """Return each calendar month's mean sales and its ratio to the series' overall monthly mean."""
    monthly_stats = (
        fill_gaps(totals, "total")
        .groupBy("series", month("ds").alias("month"))
        .agg(count("*").cast("int").alias("n_years"), F.sum("total").alias("total"))
    )
    series_window = Window.partitionBy("series")
    mean_sales = ratio(col("total"), col("n_years"))
    series_mean = ratio(
        F.sum("total").over(series_window), F.sum("n_years").over(series_window)
    )
    return monthly_stats.select(
        "series",
        "month",
        "n_years",
        mean_sales.alias("mean_sales"),
        ratio(mean_sales, series_mean).alias("seasonal_index"),
    )


def decompose(totals: DataFrame) -> DataFrame:
    """Apply classical additive decomposition to each series with at least two observed years.

    The trend is a centred twelve-month moving average, so it is null for six months at either end.
    """
    series_window = Window.partitionBy("series")
    ordered_window = series_window.orderBy("t")
    half_year = MONTHS_PER_YEAR // 2
    y = col("y")
    trend = col("trend")
    effect = col("effect")

    endpoint_sum = lag(y, half_year).over(ordered_window) + lead(y, half_year).over(
        ordered_window
    )
    year_sum = (
        F.sum(y).over(ordered_window.rowsBetween(-half_year, half_year))
        - endpoint_sum / 2
    )
    seasonal = effect - avg(when(col("t") < MONTHS_PER_YEAR, effect)).over(
        series_window
    )
    return (
        fill_gaps(totals)
        .filter(col("n_obs") >= MIN_SEASONAL_MONTHS)
        .withColumn("trend", year_sum / MONTHS_PER_YEAR)
        .withColumn(
            "effect", avg(y - trend).over(Window.partitionBy("series", month("ds")))
        )
        .withColumn("seasonal", seasonal)
        .select(
            "series",
            "ds",
            "y",
            round_for_reporting(trend).alias("trend"),
            round_for_reporting("seasonal").alias("seasonal"),
            round_for_reporting(y - col("seasonal")).alias("adjusted"),
            round_for_reporting(y - trend - col("seasonal")).alias("remainder"),
        )
    )
