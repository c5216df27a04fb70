"""Tests for cohort retention and the period-over-period sales bridge, using hand-computed cases."""

from tallyhouse.operators.periods import cohort_retention, sales_bridge
from tests.building import create_input_df, month, collect_sorted_rows


def test_cohort_retention_includes_inactive_months(spark):
    orders = [
        ("a", 0, 4),
        ("a", 0, 2),
        ("A", 0, 0),
        ("a", 2, 3),
        ("b", 2, None),
        (None, 5, 9),
    ]
    lines = [
        {"customername": name, "orderdate": month(offset), "sales": sales}
        for name, offset, sales in orders
    ]
    assert collect_sorted_rows(
        cohort_retention(create_input_df(spark, "order_lines", lines))
    ) == [
        (month(0), 0, 2, 2, 1.0, 6.0, 3.0),
        (month(0), 1, 2, 0, 0.0, 0.0, 3.0),
        (month(0), 2, 2, 1, 0.5, 3.0, 4.5),
        (month(2), 0, 1, 1, 1.0, 0.0, 0.0),
    ]


def test_sales_bridge_rounds_half_away_from_zero_and_reconciles(spark):
    def create_lines_df(*rows):
        columns = ("productcode", "quantityordered", "sales")
        return create_input_df(
            spark, "order_lines", [dict(zip(columns, row)) for row in rows]
        )

    base_df = create_lines_df(
        ("up", 2, 0.05),
        ("down", 2, 0.05),
        ("gone", 1, 3),
        ("near", 2 * 10**9 + 1, 0.01),
    )
    period_df = create_lines_df(
        ("up", 3, 1.0), ("down", 1, 1.0), (None, None, 2.0), ("near", 10**9 + 1, 0.01)
    )
    assert collect_sorted_rows(
        sales_bridge(base_df, period_df), "productcode", "volume_effect", "price_effect"
    ) == [
        (None, 2.0, 0.0),
        ("down", -0.03, 0.98),
        ("gone", -3.0, 0.0),
        ("near", 0.0, 0.0),
        ("up", 0.03, 0.92),
    ]
