"""Data quality reports for source files and the bronze, silver and gold layers."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    month,
    quarter,
    struct,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions.csv_text import field_count, is_blank, is_header
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.parsing import is_unreadable
from tallyhouse.operators.cleaning import has_unparseable_value
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schema import GOLD_KEY, LINE_KEY, ORDER_COLUMNS, ORDER_TYPES
from tallyhouse.session import materialized

AMOUNT_TOLERANCE = Decimal("0.01")


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate the header and count the malformed lines of each CSV file.

    ``lines`` must have ``file_name``, ``line_no`` and ``line_text``. Repeated headers are detected
    by joining on both file name and line text, which distributes a very large file across tasks.
    Blank lines can't be headers and are salted to avoid skew.
    """
    text = col("line_text")
    expected_fields = len(ORDER_COLUMNS)
    headers = materialized(
        lines.filter(~is_blank(text))
        .groupBy("file_name")
        .agg(min_by("line_text", "line_no").alias("line_text"))
        .withColumns({"header_ok": is_header(text, ORDER_COLUMNS), "salt": lit(0)})
    )
    salted_df = lines.withColumn(
        "salt", when(is_blank(text), F.hash("line_no")).otherwise(0)
    )
    join_keys = ["file_name", "line_text", "salt"]
    line_checks = salted_df.join(headers, join_keys, "left").select(
        "file_name",
        "header_ok",
        when(~is_blank(text), field_count(text)).alias("fields"),
    )
    num_fields = col("fields")
    equals_header = col("header_ok").isNotNull()

    def count_data_lines(condition: Column) -> Column:
        header_count = (count_if(condition & equals_header) > 0).cast("bigint")
        return count_if(condition) - header_count

    return line_checks.groupBy("file_name").agg(
        (count_if("header_ok") > 0).alias("header_ok"),
        count_data_lines(num_fields.isNotNull()).alias("data_lines"),
        count_if(num_fields.isNull()).alias("blank_lines"),
        count_data_lines(num_fields < expected_fields).alias("short_lines"),
        count_data_lines(num_fields > expected_fields).alias("long_lines"),
        count_data_lines(equals_header).alias("repeated_headers"),
    )


def profile_columns(
    raw_df: DataFrame, types: Mapping[str, str] = ORDER_TYPES
) -> DataFrame:
    """Return the row, null, unparseable and exact distinct counts for each raw column.

    Value counts are computed in a single scan, so each distinct value is parsed only once.
    """
    unpivoted_df = raw_df.unpivot([], list(types), "column_name", "text")
    value_counts = unpivoted_df.groupBy("column_name", "text").count()
    zero_counts = raw_df.sparkSession.range(1).select(
        explode(lit(list(types))), lit(None), lit(0)
    )
    name = col("column_name")
    text = col("text")
    count = col("count")
    is_unparseable = lit(False)
    for data_type in dict.fromkeys(types.values()):
        has_type = name.isin([column for column in types if types[column] == data_type])
        is_unparseable |= has_type & is_unreadable(text, data_type)
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(text.isNull(), count)).alias("null_count"),
            sum_or_zero(when(is_unparseable, count)).alias("unreadable_count"),
            F.count(text).alias("distinct_count"),
        )
    )


def monitor_loads(
    bronze_df: DataFrame, lookback: int = 6, alert_factor: int = 2
) -> DataFrame:
    """Compare each load date's share of unparseable rows with the previous ``lookback`` loads.

    ``alert`` is set when the share exceeds ``alert_factor`` times the prior share. The
    unpartitioned window is safe because its input has at most one row per day.
    """
    loads = bronze_df.groupBy(utc_date("ingestion_time").alias("load_date")).agg(
        F.count("*").alias("row_count"),
        count_if(has_unparseable_value()).alias("bad_rows"),
    )
    window = Window.orderBy("load_date").rowsBetween(-lookback, -1)
    prior_bad = F.sum("bad_rows").over(window)
    prior_rows = F.sum("row_count").over(window)
    bad_rows = col("bad_rows")
    row_count = col("row_count")
    wide_type = "decimal(19,0)"
    exceeds_threshold = (
        bad_rows.cast(wide_type) * prior_rows
        > row_count.cast(wide_type) * prior_bad * alert_factor
    )
    return loads.select(
        "*",
        (bad_rows / row_count).alias("bad_share"),
        (prior_bad / prior_rows).alias("prior_share"),
        coalesce(exceeds_threshold, lit(False)).alias("alert"),
    )


def audit_consistency(lines: DataFrame) -> DataFrame:
    """Return the number of ``checked`` and ``failed`` silver rows for each consistency rule.

    Four rules share one aggregation by line key, rolled up by order: ``amount``, ``calendar``,
    ``line_key`` (line keys are unique) and ``order_status`` (each order has one status).
    ``product_line`` requires a second scan.
    """
    row_rules = {
        "amount": _violates_amount_rule(),
        "calendar": _violates_calendar_rule(),
    }
    row_counts = {f"{rule}_checked": F.count(rule) for rule in row_rules}
    row_counts |= {f"{rule}_failed": count_if(rule) for rule in row_rules}
    by_line = (
        lines.withColumns(row_rules)
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count("status").alias("statuses"),
            F.min("status").alias("least_status"),
            F.max("status").alias("greatest_status"),
            *(count.alias(name) for name, count in row_counts.items()),
        )
    )
    has_order = isnotnull("ordernumber")
    row_count = col("rows")
    keyed_row_count = when(has_order & isnotnull("orderlinenumber"), row_count)
    status_count = when(has_order, F.sum("statuses"))
    has_mixed_status = F.min("least_status") != F.max("greatest_status")
    by_order = by_line.groupBy("ordernumber").agg(
        F.sum(keyed_row_count).alias("line_key_checked"),
        F.sum(when(row_count > 1, keyed_row_count)).alias("line_key_failed"),
        status_count.alias("order_status_checked"),
        when(has_mixed_status, status_count).alias("order_status_failed"),
        *(F.sum(name).alias(name) for name in row_counts),
    )
    results = _unpivot_rule_results(by_order, *row_rules, "line_key", "order_status")
    return results.union(
        _unpivot_rule_results(_audit_product_line_rule(lines), "product_line")
    )


def reconcile_gold(published_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the monthly totals in ``current_df`` that are missing or differ in ``published_df``."""

    def add_prefix(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.withColumnsRenamed(
            {"total_sales": f"{prefix}_sales", "total_quantity": f"{prefix}_quantity"}
        )

    joined_df = null_safe_join(
        add_prefix(current_df, "current"),
        add_prefix(published_df, "published"),
        GOLD_KEY,
        "left",
    )
    old_sales = col("published_sales")
    new_sales = col("current_sales")
    has_changed = (old_sales != new_sales) | (
        col("published_quantity") != col("current_quantity")
    )
    money_type = "decimal(30,2)"
    return joined_df.filter(old_sales.isNull() | has_changed).select(
        *GOLD_KEY,
        when(old_sales.isNull(), "missing").otherwise("changed").alias("finding"),
        "published_sales",
        "current_sales",
        "published_quantity",
        "current_quantity",
        (new_sales.cast(money_type) - zeroifnull(old_sales).cast(money_type))
        .cast("double")
        .alias("sales_gap"),
    )


def _unpivot_rule_results(df: DataFrame, *rules: str) -> DataFrame:
    """Sum the ``<rule>_checked`` and ``<rule>_failed`` columns and unpivot to one row per rule."""

    def build_result(rule: str) -> Column:
        counts = (
            sum_or_zero(f"{rule}_{metric}").alias(metric)
            for metric in ("checked", "failed")
        )
        return struct(lit(rule).alias("rule"), *counts)

    return df.agg(array(*map(build_result, rules)).alias("verdicts")).select(
        inline("verdicts")
    )


def _violates_amount_rule() -> Column:
    """Flag rows where sales differs from quantity times price by more than the tolerance.

    Returns null if the row can't be checked. Borderline cases use decimal arithmetic to avoid
    floating-point error.
    """
    sales = col("sales")
    quantity = col("quantityordered")
    price = col("priceeach")
    excess = F.abs(sales - quantity * price) - float(AMOUNT_TOLERANCE)
    is_borderline = F.abs(excess) <= 1e-12 * (F.abs(sales) + 1)
    exact_diff = sales.try_cast("decimal(37,17)") - quantity * price.try_cast(
        "decimal(26,17)"
    )
    is_violation = coalesce(
        when(is_borderline, F.abs(exact_diff) > AMOUNT_TOLERANCE), excess > 0
    )
    return when(is_finite(sales) & is_finite(price), is_violation)


def _violates_calendar_rule() -> Column:
    """Flag rows whose booking period doesn't match the order date; null if any input is null."""
    periods = {"year_id": year, "qtr_id": quarter, "month_id": month}
    return (
        sum(
            (col(name) != part("orderdate")).cast("int")
            for name, part in periods.items()
        )
        > 0
    )


def _audit_product_line_rule(lines: DataFrame) -> DataFrame:
    """Count rows per product, failing those outside the product's most frequent product line."""
    group_cols = ["productcode", "productline"]
    return (
        lines.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .count()
        .groupBy("productcode")
        .agg(
            F.sum("count").alias("product_line_checked"),
            (F.sum("count") - F.max("count")).alias("product_line_failed"),
        )
    )
