"""Period-over-period analysis: cohort retention and the price-volume sales bridge."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lit,
    sequence,
    signum,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import month_number, month_start
from tallyhouse.functions.money import (
    add_exact,
    cents_sum,
    exact_sum,
    sum_or_zero,
    to_cents,
)
from tallyhouse.session import materialized


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Return customer retention and sales by first-order month and months since that month.

    Every cohort extends through the latest order month, including months with no activity. Lines
    with a null customer or date are dropped. Sales are pre-aggregated by customer and month, so
    each customer's window partition has at most one row per month.
    """
    customer_months = (
        lines.dropna(subset=["customername", "orderdate"])
        .groupBy("customername", month_start("orderdate").alias("month"))
        .agg(exact_sum("sales").alias("exact"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customername"))
        )
    )
    activity = materialized(
        customer_months.groupBy("cohort_month", "month")
        .agg(count("*").alias("customers"), add_exact("exact").alias("exact"))
        .select("cohort_month", "month", "customers", to_cents("exact").alias("sales"))
    )
    cohort_age = month_number(activity.select(F.max("month")).scalar()) - month_number(
        "cohort_month"
    )
    month_spine = (
        activity.filter(col("month") == col("cohort_month"))
        .select(
            "cohort_month",
            col("customers").alias("cohort_size"),
            cohort_age.alias("age"),
        )
        .withColumn("months_since", explode(sequence(lit(0), "age")))
        .withColumn("month", add_months("cohort_month", col("months_since")))
    )
    customers = zeroifnull("customers")
    sales = zeroifnull("sales")
    size = col("cohort_size")
    cumulative_sales = F.sum(sales).over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return month_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        size,
        customers.alias("active_customers"),
        (customers / size).alias("retention"),
        sales.cast("double").alias("total_sales"),
        (cumulative_sales.cast("double") / size).alias("cumulative_sales_per_customer"),
    )


def sales_bridge(
    base_df: DataFrame, period_df: DataFrame, key: str = "productcode"
) -> DataFrame:
    """Decompose the sales change per ``key`` between two periods into volume and price effects.

    The volume effect is the quantity change times the base period's average price. Unless both
    periods have a positive quantity, the entire change is attributed to volume. The price effect is
    the residual, so the bridge reconciles to the cent.
    """

    def aggregate(lines: DataFrame, prefix: str) -> DataFrame:
        return lines.groupBy(key).agg(
            cents_sum("sales").alias(f"{prefix}_sales"),
            F.sum("quantityordered").alias(f"{prefix}_quantity"),
        )

    measures = ["base_sales", "period_sales", "base_quantity", "period_quantity"]
    totals = aggregate(base_df, "base").unionByName(
        aggregate(period_df, "period"), allowMissingColumns=True
    )
    base_sales, period_sales, base_quantity, period_quantity = map(col, measures)
    volume_effect = when(
        (base_quantity > 0) & (period_quantity > 0),
        _prorate_to_cents(base_sales, period_quantity - base_quantity, base_quantity),
    ).otherwise(period_sales - base_sales)
    return (
        totals.groupBy(key)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .select(
            key,
            base_sales.cast("double"),
            period_sales.cast("double"),
            base_quantity,
            period_quantity,
            volume_effect.cast("double").alias("volume_effect"),
            (period_sales - base_sales - volume_effect)
            .cast("double")
            .alias("price_effect"),
        )
    )


def _prorate_to_cents(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator`` rounded to cents.

    Uses integer arithmetic because decimal division would round twice.
    """
    int_type = "decimal(38, 0)"
    product = (amount * 100).cast(int_type) * numerator
    divisor = 2 * denominator.cast(int_type)
    dividend = 2 * F.abs(product) + denominator
    cents = ((dividend - dividend % divisor) / divisor).cast(int_type) * signum(
        product
    ).cast("int")
    return cents * Decimal("0.01")
