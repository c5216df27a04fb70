"""Queries that build monthly sales time series and analyse their trend and seasonality."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.forecasting.robust_trend import fit_robust_trend
from tallyhouse.forecasting.series import (
    choose_methods,
    features_to_totals,
    build_monthly_histories,
    aggregate_series_totals,
    to_series,
)
from tallyhouse.forecasting.trends import (
    decompose,
    running_sales,
    sales_trend,
    seasonal_indexes,
)
from tallyhouse.operators.totals import to_features, monthly_totals
from tallyhouse.plans.training import publish_seasonal_clusters
from tallyhouse.queries.inputs import order_lines
from tallyhouse.queries.sql_parts import filled_months_cte
from tallyhouse.sources.warehouse import Warehouse


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly sales from its first to its last month, zero-filling gaps."""
    return to_series(
        aggregate_series_totals(order_lines(spark, data_dir), "productcode")
    )


PRODUCT_SERIES_SQL = (
    f"WITH {filled_months_cte()} SELECT series, ds, y, observed FROM months"
)


def series_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly product line features to gap-filled time series for training."""
    return to_series(
        features_to_totals(to_features(monthly_totals(order_lines(spark, data_dir))))
    )


LINE_SERIES_SQL = f"WITH {filled_months_cte('productline')} SELECT series, ds, y, observed FROM months"


def series_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a seasonal model, a trend model or none for each product by observation count."""
    return choose_methods(
        aggregate_series_totals(order_lines(spark, data_dir), "productcode")
    )


MODEL_CHOICE_SQL = f"""
    WITH {filled_months_cte()}
    SELECT DISTINCT series, n_obs, n::INT AS n_months,
           CASE WHEN n_obs >= 24 THEN 'seasonal' WHEN n_obs >= 2 THEN 'trend'
                ELSE 'too_short' END AS method
    FROM months
"""


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per product line, with month-over-month and year-over-year changes."""
    totals = aggregate_series_totals(order_lines(spark, data_dir), "productline")
    return sales_trend(totals).withColumnRenamed("series", "productline")


SALES_TREND_SQL = f"""
    WITH {filled_months_cte("productline")}
    SELECT series AS productline, ds, y AS total_sales,
           (cents - lag(cents) OVER w)::DOUBLE AS month_change,
           (cents - lag(cents, 12) OVER w)::DOUBLE AS year_change,
           month_change / nullif(abs(lag(y) OVER w), 0) AS month_growth,
           year_change / nullif(abs(lag(y, 12) OVER w), 0) AS year_growth
    FROM months WINDOW w AS (PARTITION BY series ORDER BY ds)
"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's seasonal index relative to the product line's monthly mean."""
    totals = aggregate_series_totals(order_lines(spark, data_dir), "productline")
    return seasonal_indexes(totals).withColumnRenamed("series", "productline")


SEASONAL_PROFILE_SQL = f"""
    WITH {filled_months_cte("productline")}
    SELECT series AS productline, month(ds)::INT AS month, count(*)::INT AS n_years,
           sum(cents) / count(*) AS mean_sales, mean_sales / nullif(overall, 0) AS seasonal_index
    FROM (SELECT *, sum(cents) OVER (PARTITION BY series) / n AS overall FROM months)
    GROUP BY series, month(ds), overall
"""


def running_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date, prior year-to-date and trailing 12-month sales per product."""
    return running_sales(
        aggregate_series_totals(order_lines(spark, data_dir), "productcode")
    )


RUNNING_SALES_SQL = f"""
    WITH {filled_months_cte()}
    SELECT *, lag(ytd_sales, 12) OVER (PARTITION BY series ORDER BY ds) AS prior_ytd_sales
    FROM (SELECT series, ds, y,
                 sum(cents) OVER (PARTITION BY series, year(ds) ORDER BY ds)::DOUBLE AS ytd_sales,
                 sum(cents) OVER (PARTITION BY series ORDER BY ds ROWS 11 PRECEDING)::DOUBLE
                     AS trailing_sales
          FROM months)
"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product series with enough history into trend, seasonality and remainder."""
    return decompose(
        aggregate_series_totals(order_lines(spark, data_dir), "productcode")
    )


DECOMPOSITION_SQL = f"""
    WITH {filled_months_cte()},
    trends AS (
        SELECT series, ds, month(ds) AS month, y,
               if(t > 6 AND t <= n - 6,
                  (avg(y) OVER (w ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                   + avg(y) OVER (w ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2, NULL) AS middle
        FROM months WHERE n_obs >= 24 WINDOW w AS (PARTITION BY series ORDER BY ds)),
    effects AS (
        SELECT series, month, avg(y - middle) - avg(avg(y - middle)) OVER (PARTITION BY series) AS s
        FROM trends GROUP BY series, month)
    SELECT series, ds, y, round(middle, 8) AS trend, round(s, 8) AS seasonal,
           round(y - s, 8) AS adjusted, round(y - middle - s, 8) AS remainder
    FROM trends JOIN effects USING (series, month)
"""


def robust_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per product that is robust to outliers such as bulk orders and returns."""
    return fit_robust_trend(build_monthly_histories(order_lines(spark, data_dir)))


def seasonal_shape_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster products into six seasonal profiles and publish the profiles as a table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return publish_seasonal_clusters(warehouse, order_lines(spark, data_dir))
