"""From order lines to gap-free series.

Two shapes are used throughout the package:

* *Totals* have one row per ``series`` and observed period ``ds``, with its sales ``y``.
* *Histories* have one row per ``series``: ``first_ds``, ``last_ds``, the number of observed
  periods ``n_obs``, and the array ``y`` of all periods' values, with 0 in the gaps.

Order lines are summed before they are gathered, so the calendar bounds a history's size, however
many lines a product has. Models then work on one row per series and need no further shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    make_date,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallyhouse.functions.dates import MONTHS_PER_YEAR, month_number, month_start
from tallyhouse.functions.money import cents_sum, money_sum

SEASONAL = "seasonal"
TREND = "trend"
TOO_SHORT = "too_short"
MIN_TREND_MONTHS = 2
MIN_SEASONAL_MONTHS = 2 * MONTHS_PER_YEAR


def aggregate_series_totals(
    lines: DataFrame, key: str, period: Callable[[str], Column] = month_start
) -> DataFrame:
    """Sales per value of ``key`` and period. Lines lacking either are skipped.

    They come as the double ``y`` and as the decimal ``total``; only what is used gets computed.
    """
    return (
        lines.filter(col(key).isNotNull() & col("orderdate").isNotNull())
        .groupBy(col(key).alias("series"), period("orderdate").alias("ds"))
        .agg(money_sum("sales").alias("y"), cents_sum("sales").alias("total"))
    )


def features_to_totals(features: DataFrame) -> DataFrame:
    """The monthly features of the product lines as totals."""
    return features.dropna(subset=["productline", "year", "month"]).select(
        col("productline").alias("series"),
        make_date("year", "month", lit(1)).alias("ds"),
        col("monthly_sales").alias("y"),
    )


def to_histories(
    totals: DataFrame, number: Callable[[str], Column] = month_number
) -> DataFrame:
    """Gather totals into histories. ``number`` counts the periods, such as months or days."""
    return _collect_series_arrays(totals, "y", number, gap=lit(0.0))


def build_monthly_histories(lines: DataFrame, key: str = "productcode") -> DataFrame:
    """The history of monthly sales of each value of ``key``."""
    return to_histories(aggregate_series_totals(lines, key))


def fill_gaps(totals: DataFrame, value: str = "y") -> DataFrame:
    """One column of monthly totals, with a row of 0 for each gap, flagged by ``observed``.

    ``t`` numbers a series' months from 0 and ``n_obs`` counts its observed ones. The rows stay
    partitioned by series, so windows over a series add no shuffle.
    """
    months = _collect_series_arrays(totals, value, month_number, gap=lit(None)).select(
        "series", "first_ds", "n_obs", posexplode_outer(value).alias("t", "sold")
    )
    return months.select(
        "series",
        "n_obs",
        "t",
        add_months("first_ds", col("t")).alias("ds"),
        coalesce("sold", lit(0)).alias(value),
        col("sold").isNotNull().alias("observed"),
    )


def to_series(totals: DataFrame) -> DataFrame:
    """Gap-free monthly series as plain rows: ``series``, ``ds``, ``y`` and ``observed``."""
    return fill_gaps(totals).select("series", "ds", "y", "observed")


def select_method(n_obs: Column, has_season: Column | None = None) -> Column:
    """The kind of model a series can carry. By default a season takes two observed years."""
    has_season = n_obs >= MIN_SEASONAL_MONTHS if has_season is None else has_season
    return (
        when(n_obs < MIN_TREND_MONTHS, TOO_SHORT)
        .when(has_season, SEASONAL)
        .otherwise(TREND)
    )


def choose_methods(totals: DataFrame) -> DataFrame:
    """Per series: its observed months, its span with gaps, and the smoothing method that suits."""
    n_obs = count("*").cast("int")
    return totals.groupBy("series").agg(
        n_obs.alias("n_obs"),
        (month_number(F.max("ds")) - month_number(F.min("ds")) + 1).alias("n_months"),
        select_method(n_obs).alias("method"),
    )


def _collect_series_arrays(
    totals: DataFrame, value: str, number: Callable[[str], Column], gap: Column
) -> DataFrame:
    """One row per series, in which ``value`` is an array that has ``gap`` for each gap."""
    entries = sort_array(collect_list(struct(number("ds").alias("period"), value)))
    # Gathering before the shuffle as well would sort the rows without making them fewer.
    by_series = (
        totals.select("series", "ds", value).repartition("series").groupBy("series")
    )
    gathered = by_series.agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        count("*").cast("int").alias("n_obs"),
        entries.alias("entries"),
    )
    earlier = array_prepend(col("entries.period"), number("first_ds") - 1)

    def after_gap(entry: Column, previous: Column) -> Column:
        return concat(
            array_repeat(gap, entry["period"] - previous - 1), array(entry[value])
        )

    runs = zip_with("entries", F.slice(earlier, 1, col("n_obs")), after_gap)
    return gathered.withColumn(value, flatten(runs)).drop("entries")
