"""Customer-level and order-level aggregations of order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, struct, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import add_exact, as_money, exact_sum, money_sum
from tallyhouse.operators.ranking import with_running_sums


def latest_order_date(lines: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery."""
    return lines.select(F.max("orderdate")).scalar()


def customer_summary(lines: DataFrame) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics and the top product line per customer."""
    customer_lines = lines.filter(col("customername").isNotNull())
    by_product_line = customer_lines.groupBy("customername", "productline").agg(
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
        exact_sum("sales").alias("exact"),
    )
    sort_key = struct(-as_money("exact"), "productline")
    top_product_line = F.min(when(col("productline").isNotNull(), sort_key))
    by_customer = by_product_line.groupBy("customername").agg(
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        add_exact("exact").alias("exact"),
        top_product_line["productline"].alias("top_productline"),
    )
    order_counts = customer_lines.groupBy("customername").agg(
        count_distinct("ordernumber").alias("n_orders")
    )
    return by_customer.join(order_counts, "customername").select(
        "customername",
        "first_order",
        "last_order",
        datediff(latest_order_date(lines), "last_order").alias("idle_days"),
        "n_orders",
        as_money("exact").alias("total_sales"),
        "top_productline",
    )


def order_values_by_month(lines: DataFrame) -> DataFrame:
    """Return the order count and the mean, exact median and maximum order value per month.

    Each order is assigned to the month of its earliest date. The median is computed from running
    counts because Spark's built-in ``median`` would collect all of a month's values in one task.
    """
    orders = (
        lines.filter(col("ordernumber").isNotNull())
        .groupBy("ordernumber")
        .agg(
            month_start(F.min("orderdate")).alias("order_month"),
            money_sum("sales").alias("value"),
            count("*").alias("lines"),
        )
    )
    value_counts = orders.groupBy("order_month", "value").agg(
        count("*").alias("orders"), F.sum("lines").alias("lines")
    )
    running_counts = with_running_sums(
        value_counts, ["orders"], ["value"], group_by=["order_month"]
    )

    doubled_running_count = col("running_orders") * 2
    total_count = col("overall_orders")
    lower_median = F.min(when(doubled_running_count >= total_count, col("value")))
    upper_median = F.min(when(doubled_running_count > total_count, col("value")))
    return running_counts.groupBy("order_month").agg(
        F.sum("orders").alias("n_orders"),
        (F.sum(col("value") * col("orders")) / F.sum("orders")).alias("mean_value"),
        ((lower_median + upper_median) / 2).alias("median_value"),
        F.max("value").alias("max_value"),
        (F.sum("lines") / F.sum("orders")).alias("mean_lines"),
    )
