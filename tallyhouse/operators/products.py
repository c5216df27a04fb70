"""Product and product line sales rankings, and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, row_number, when, year

from tallyhouse.functions.money import add_exact, as_money, cents_sum, exact_sum
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.ranking import top_rows, with_running_sums


def top_categories(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top product lines with their ``share`` of total sales, breaking ties by name."""
    totals = lines.groupBy("productline").agg(exact_sum("sales").alias("exact"))
    grand_total = (
        totals.agg(add_exact("exact").alias("exact")).select(as_money("exact")).scalar()
    )
    top_df = top_rows(
        totals.select("productline", as_money("exact").alias("total_sales")),
        top_n,
        [desc("total_sales"), asc_nulls_last("productline")],
    )
    return top_df.withColumn("share", ratio(col("total_sales"), grand_total))


def top_products(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products per product line and year, with their ``share`` of the group's sales.

    Group totals are joined after ranking. A rank-only window lets each task keep just its top
    products before the shuffle, whereas summing in the same window would shuffle all of them.
    """
    group_cols = ["productline", "year"]
    totals = (
        lines.dropna(subset=["productline", "productcode", "orderdate"])
        .groupBy("productline", year("orderdate").alias("year"), "productcode")
        .agg(exact_sum("sales").alias("exact"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_sales"), "productcode"
    )
    top_df = (
        totals.withColumn("total_sales", as_money("exact"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    group_totals = totals.groupBy(*group_cols).agg(add_exact("exact").alias("overall"))
    return top_df.join(group_totals, group_cols).select(
        *group_cols,
        "position",
        "productcode",
        "total_sales",
        ratio(col("total_sales"), as_money("overall")).alias("share"),
    )


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative share.

    A product is class A if higher-ranked products account for less than ``a_percent`` of sales,
    class B if they account for less than ``b_percent``, and class C otherwise.
    """
    totals = (
        lines.filter(col("productcode").isNotNull())
        .groupBy("productcode")
        .agg(cents_sum("sales").alias("sales"), lit(1).alias("products"))
        .filter(col("sales") > 0)
    )
    ranked_df = with_running_sums(
        totals, ["sales", "products"], [desc("sales"), "productcode"]
    )
    preceding_sales = col("running_sales") - col("sales")
    grand_total = col("overall_sales")
    return ranked_df.select(
        "productcode",
        col("running_products").alias("position"),
        col("sales").cast("double").alias("total_sales"),
        ratio(col("running_sales"), grand_total).alias("cumulative_share"),
        when(preceding_sales * 100 < grand_total * a_percent, "A")
        .when(preceding_sales * 100 < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
