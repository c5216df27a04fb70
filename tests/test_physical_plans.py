"""Tests for physical plan properties that determine job performance at scale."""

import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tallyhouse.forecasting.series import build_monthly_histories
from tallyhouse.forecasting.smoothing import compute_monthly_states
from tallyhouse.operators import joins
from tallyhouse.operators.cleaning import with_order_month
from tallyhouse.plans.bronze import store_by_ingestion_date
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.maintenance import backfill, refresh_gold
from tallyhouse.plans.silver import publish_silver, silver_lines
from tallyhouse.plans.sql import bridge_between, daily_sales, run_sql
from tallyhouse.queries import (
    forecasts,
    maintenance,
    models,
    quality,
    reports,
    series,
    totals,
)
from tests.building import (
    get_parquet_mtimes,
    create_input_df,
    month,
    get_physical_plan,
    collect_sorted_rows,
    make_order_lines,
)
from tests.comparing import assert_matches_sql
from tests.test_queries_against_sql import SQL_BY_QUERY

EXPECTED_SHUFFLE_COUNTS = {
    totals.product_monthly_sales: 1,
    totals.price_realization: 1,
    maintenance.latest_line_versions: 1,
    reports.word_count: 1,
    quality.data_quality_report: 2,
    series.monthly_series: 2,
    series.running_product_sales: 2,
    series.seasonal_decomposition: 2,
    series.seasonal_profile: 2,
    models.holt_winters_fit: 2,
    models.holt_trend_fit: 2,
    forecasts.forecast_intervals: 2,
    forecasts.sales_anomalies: 2,
    forecasts.rolling_origin_backtest: 2,
}


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def corrupt_files_outside_partition(base_dir: str, partition_prefix: str) -> None:
    """Corrupt all Parquet files outside the partition so that any query reading them fails."""
    for relative_path in get_parquet_mtimes(base_dir):
        if not relative_path.startswith(partition_prefix):
            with open(f"{base_dir}/{relative_path}", "w") as file:
                file.write("not Parquet")


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_has_expected_shuffles_partial_aggregation_and_no_python_udfs(
    spark, small_dir, query
):
    operators = get_plan_operators(query(spark, small_dir))
    assert operators.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[query]
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not [
        operator for operator in operators if re.search("Python|Pandas|Arrow", operator)
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.smoothing_fit_auto,
        forecasts.trend_uncertainty_intervals,
        forecasts.daily_sales_forecast,
    ],
    ids=lambda query: query.__name__,
)
def test_model_fitting_udf_runs_once_after_aggregation(spark, small_dir, query):
    operators = get_plan_operators(query(spark, small_dir))
    assert operators.count("ArrowEvalPython") == 1
    assert operators.index("ArrowEvalPython") > operators.index("ObjectHashAggregate")


@pytest.mark.parametrize(
    "query",
    [
        reports.top_product_categories,
        reports.customer_sales_summary,
        reports.product_abc_classes,
        reports.products_ordered_together,
        forecasts.best_family_per_product,
        forecasts.top_down_product_forecast,
        quality.gold_reconciliation,
        quality.csv_file_audit,
        maintenance.latest_line_versions,
    ],
    ids=lambda query: query.__name__,
)
def test_query_does_not_require_broadcast_joins(spark, odd_dir, query, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result_df = query(spark, odd_dir)
        assert not re.search("Broadcast|Cartesian", get_physical_plan(result_df))
        assert_matches_sql(result_df, SQL_BY_QUERY[query], odd_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    monthly_sales_plan = get_physical_plan(
        totals.sorted_monthly_sales(spark, small_dir)
    )
    assert (
        "struct<quantityordered:int,sales:double,orderdate:date,productline:string>"
        in monthly_sales_plan
    )
    price_plan = get_physical_plan(totals.price_realization(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(quantityordered,0\)", price_plan)


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_dir):
    operators = get_plan_operators(reports.top_products_per_line(spark, small_dir))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_silver_filters_prune_partitions(spark, warehouse):
    rows = [
        {"productline": name, "orderdate": month(offset)}
        for name in "ab"
        for offset in range(3)
    ]
    publish_silver(warehouse, create_input_df(spark, "order_lines", rows))
    silver = warehouse.silver

    corrupt_files_outside_partition(silver.path, "productline_key=a")
    assert spark.table(warehouse.sales_view).where("productline = 'a'").count() == 3
    assert silver_lines(warehouse).where("productline = 'a'").count() == 3
    corrupt_files_outside_partition(
        silver.path, f"productline_key=a/order_month={month(1)}"
    )
    assert daily_sales(silver, "a", month(1), month(1).replace(day=28)).count() == 1
    assert silver.read([("a", str(month(1)))]).count() == 1


def test_date_filters_alone_prune_month_partitions_for_all_readers(spark, warehouse):
    rows = [
        {"productline": "a", "orderdate": month(offset), "sales": 2.0}
        for offset in range(3)
    ]
    publish_silver(warehouse, create_input_df(spark, "order_lines", rows))
    build_gold(warehouse, silver_lines(warehouse).limit(0))
    corrupt_files_outside_partition(
        warehouse.silver.path, f"productline_key=a/order_month={month(1)}"
    )
    date_range = month(1), month(1).replace(day=20)

    assert collect_sorted_rows(silver_lines(warehouse, *date_range), "sales") == [
        (2.0,)
    ]
    statement = f"SELECT sales FROM {warehouse.sales_between}(:first, :last)"
    assert collect_sorted_rows(
        run_sql(spark, statement, first=date_range[0], last=date_range[1])
    ) == [(2.0,)]
    assert collect_sorted_rows(
        bridge_between(warehouse.silver, date_range, date_range), "period_sales"
    ) == [(2.0,)]
    affected_df = with_order_month(create_input_df(spark, "order_lines", rows[1:2]))
    refresh_gold(
        warehouse.gold,
        warehouse.silver,
        affected_df,
        create_input_df(spark, "line_corrections", []),
    )
    assert collect_sorted_rows(warehouse.gold.read(), "month", "total_sales") == [
        (month(1).month, 2.0)
    ]


def test_backfill_refreshes_gold_from_affected_months_only(spark, warehouse):
    order_dates = [None, month(0), month(1), month(1).replace(day=25), month(2)]
    rows = [
        {"productline": "a", "orderdate": order_date, "sales": 2.0}
        for order_date in order_dates
    ]
    rows.append({"productline": "emptied", "orderdate": month(1), "sales": 2.0})
    publish_silver(warehouse, create_input_df(spark, "order_lines", rows))
    build_gold(warehouse, silver_lines(warehouse))
    corrupt_files_outside_partition(
        f"{warehouse.silver.path}/productline_key=a", f"order_month={month(1)}"
    )

    backfill_row = {
        "productline": "a",
        "orderdate": f"{month(1):%m/%d/%Y} 0:00",
        "sales": "5",
    }
    bronze_df = create_input_df(spark, "bronze_lines", [backfill_row])
    backfill(
        warehouse.silver, bronze_df, month(1), month(1).replace(day=20), warehouse.gold
    )
    gold_rows = collect_sorted_rows(
        warehouse.gold.read(), "productline", "month", "total_sales"
    )
    assert gold_rows == [("a", None, 2.0), ("a", 5, 2.0), ("a", 6, 7.0), ("a", 7, 2.0)]


def test_consistency_audit_scans_twice(spark, small_dir):
    assert (
        get_plan_operators(quality.line_consistency_audit(spark, small_dir)).count(
            "Scan"
        )
        == 2
    )


def test_outlier_year_does_not_copy_full_history_into_each_monthly_row(spark):
    lines = make_order_lines({"s": range(48)})
    lines.append(lines[0] | {"orderdate": date(9999, 1, 1)})
    states_df = compute_monthly_states(
        build_monthly_histories(create_input_df(spark, "order_lines", lines)), before=2
    )
    assert "y" not in states_df.columns
    assert states_df.agg(count("*"), F.max(size("nearby"))).first() == (95_745, 3)


def test_ingestion_date_filter_prunes_bronze_partitions(spark, tmp_path):
    rows = [{"ingestion_time": datetime(2024, 1, day, tzinfo=UTC)} for day in (1, 2)]
    bronze_df = store_by_ingestion_date(
        create_input_df(spark, "bronze_lines", rows), str(tmp_path / "bronze")
    )
    corrupt_files_outside_partition(
        str(tmp_path / "bronze"), "ingestion_date=2024-01-02"
    )
    assert bronze_df.where(col("ingestion_date") == date(2024, 1, 2)).count() == 1
