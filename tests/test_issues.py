"""Tests for issuing point-in-time forecasts and scoring them against actuals."""

from datetime import UTC, datetime, time

from pyspark.sql.functions import col
from pytest import approx

from tallyhouse.functions.dates import utc_date
from tallyhouse.plans.issues import issue_forecasts, score_issues
from tallyhouse.plans.silver import publish_silver
from tallyhouse.queries.forecasts import (
    ISSUE_TIMES,
    forecast_issue_cycle,
    product_line_forecast,
)
from tallyhouse.queries.inputs import order_lines
from tests.building import create_input_df, month, collect_sorted_rows, make_order_lines


def get_month_start_noon(offset: int) -> datetime:
    return datetime.combine(month(offset), time(12), UTC)


def test_issued_forecast_uses_only_past_data_and_is_scored_on_all_sales(
    spark, warehouse, capsys
):
    lines = make_order_lines({"Kites": [10, 20, 30, 40, None, 60]})
    lines = [line | {"ingestion_time": get_month_start_noon(0)} for line in lines]
    late_lines = [
        line | {"ingestion_time": get_month_start_noon(5), "sales": 2.0}
        for line in lines[2:4]
    ]
    publish_silver(warehouse, create_input_df(spark, "order_lines", lines + late_lines))
    for offset in (3, 4, 3):
        issue_forecasts(warehouse, get_month_start_noon(offset), horizon=3)

    scored_df = score_issues(warehouse).withColumn("issued_at", utc_date("issued_at"))
    expected = [
        (month(3), month(3), 1, 40, 42, -2, True),
        (month(3), month(4), 2, 50, 0, 50, False),
        (month(3), month(5), 3, 60, 60, 0, False),
        (month(4), month(4), 1, 50, 0, 50, True),
        (month(4), month(5), 2, 60, 60, 0, True),
        (month(4), month(6), 3, 70, None, None, True),
    ]
    assert collect_sorted_rows(scored_df.drop("family", "series")) == [
        row for row in expected for _ in range(2)
    ]
    assert "mae" in capsys.readouterr().out


def test_issued_forecast_matches_forecast_on_point_in_time_snapshot(
    spark, odd_dir, tmp_path
):
    issued_at = ISSUE_TIMES[2]
    as_of_filter = (col("ingestion_time") < issued_at) & (
        col("orderdate") < issued_at.date()
    )
    order_lines(spark, odd_dir).filter(as_of_filter).write.parquet(
        str(tmp_path / "order_lines.parquet")
    )
    baseline_df = product_line_forecast(spark, str(tmp_path)).filter(
        col("ds") >= issued_at.date()
    )
    issued_df = forecast_issue_cycle(spark, odd_dir).filter(
        col("issued_at") == issued_at
    )
    expected = [(*row[:4], approx(row[4])) for row in collect_sorted_rows(baseline_df)]
    assert (
        expected
        and collect_sorted_rows(
            issued_df, "family", "productline", "ds", "step", "yhat"
        )
        == expected
    )


def test_empty_input_issues_no_forecasts(spark, empty_dir):
    assert forecast_issue_cycle(spark, empty_dir).isEmpty()
