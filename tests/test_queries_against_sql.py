"""Tests comparing every exact query with DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries import (
    cleaning,
    forecasts,
    inputs,
    maintenance,
    models,
    quality,
    reports,
    series,
    tables,
    totals,
)
from tests.comparing import assert_matches_sql, run_duckdb

SQL_BY_QUERY = {
    cleaning.bronze_partitioned: cleaning.LINES_BY_INGESTION_DATE_SQL,
    cleaning.schema_enforce: cleaning.TYPED_LINES_SQL,
    cleaning.fill_numeric_nulls: cleaning.FILLED_LINES_SQL,
    cleaning.parse_order_date: cleaning.DATED_LINES_SQL,
    cleaning.calendar_parts: cleaning.LINES_WITH_YEAR_AND_MONTH_SQL,
    cleaning.silver_transform: cleaning.CLEANED_LINES_SQL,
    cleaning.silver_quarantine: cleaning.QUARANTINED_LINES_SQL,
    inputs.order_lines: tables.ALL_ORDER_LINES_SQL,
    tables.parquet_overwrite: tables.ALL_ORDER_LINES_SQL,
    tables.table_scan: tables.ALL_ORDER_LINES_SQL,
    tables.table_replace: tables.ALL_ORDER_LINES_SQL,
    tables.table_replace_partitioned: tables.ALL_ORDER_LINES_SQL,
    tables.table_lifecycle: totals.MONTHLY_SALES_SQL,
    tables.table_register: tables.PARTITION_TOTALS_SQL,
    tables.sql_sales_scan: tables.ALL_ORDER_LINES_SQL,
    tables.sql_month_of_year_sales: tables.MONTH_OF_YEAR_SALES_SQL,
    tables.sql_date_range_sales: tables.DATE_RANGE_SALES_SQL,
    tables.period_sales_bridge: tables.SALES_BRIDGE_SQL,
    maintenance.latest_line_versions: maintenance.LATEST_LINE_VERSIONS_SQL,
    maintenance.corrections_merge: maintenance.CORRECTED_LINES_SQL,
    maintenance.gold_incremental_refresh: maintenance.REFRESHED_GOLD_SQL,
    maintenance.silver_month_backfill: maintenance.BACKFILLED_TOTALS_SQL,
    maintenance.silver_compaction: maintenance.COMPACTED_TOTALS_SQL,
    totals.gold_monthly_sales: totals.MONTHLY_SALES_SQL,
    totals.sorted_monthly_sales: totals.SORTED_MONTHLY_SALES_SQL,
    totals.monthly_features: totals.MONTHLY_FEATURES_SQL,
    totals.product_monthly_sales: totals.PRODUCT_MONTHLY_SALES_SQL,
    totals.order_totals: totals.ORDER_TOTALS_SQL,
    totals.dashboard_sales_cube: totals.SALES_CUBE_SQL,
    totals.territory_rollup: totals.TERRITORY_ROLLUP_SQL,
    totals.price_realization: totals.PRICE_REALIZATION_SQL,
    reports.word_count: reports.WORD_COUNT_SQL,
    reports.distinct_product_lines: reports.PRODUCT_LINES_SQL,
    reports.distinct_filter_values: reports.FILTER_VALUES_SQL,
    reports.table_preview: reports.NEWEST_LINES_SQL,
    reports.top_product_categories: reports.TOP_CATEGORIES_SQL,
    reports.top_products_per_line: reports.TOP_PRODUCTS_SQL,
    reports.product_abc_classes: reports.ABC_CLASSES_SQL,
    reports.customer_sales_summary: reports.CUSTOMER_SUMMARY_SQL,
    reports.customer_cohort_retention: reports.COHORT_RETENTION_SQL,
    reports.monthly_order_values: reports.ORDER_VALUES_SQL,
    reports.products_ordered_together: reports.PRODUCT_PAIRS_SQL,
    quality.csv_file_audit: quality.FILE_AUDIT_SQL,
    quality.data_quality_report: quality.COLUMN_PROFILE_SQL,
    quality.load_quality_monitor: quality.LOAD_QUALITY_SQL,
    quality.line_consistency_audit: quality.CONSISTENCY_AUDIT_SQL,
    quality.gold_reconciliation: quality.GOLD_DIFFERENCES_SQL,
    series.monthly_series: series.PRODUCT_SERIES_SQL,
    series.series_prepare: series.LINE_SERIES_SQL,
    series.series_model_choice: series.MODEL_CHOICE_SQL,
    series.monthly_sales_trend: series.SALES_TREND_SQL,
    series.seasonal_profile: series.SEASONAL_PROFILE_SQL,
    series.running_product_sales: series.RUNNING_SALES_SQL,
    series.seasonal_decomposition: series.DECOMPOSITION_SQL,
    models.holt_winters_fit: models.HOLT_WINTERS_STATES_SQL,
    models.holt_trend_fit: models.HOLT_STATES_SQL,
    models.model_store: models.CURRENT_MODELS_SQL,
    models.model_store_upsert: models.CURRENT_STATES_SQL,
    models.model_roll_forward: models.ROLLED_MODELS_SQL,
    forecasts.forecast_table: forecasts.STORED_MODEL_FORECASTS_SQL,
    forecasts.forecast_intervals: forecasts.FORECAST_INTERVALS_SQL,
    forecasts.top_down_product_forecast: forecasts.TOP_DOWN_FORECASTS_SQL,
    forecasts.sales_anomalies: forecasts.ANOMALIES_SQL,
    forecasts.rolling_origin_backtest: forecasts.ERRORS_BY_STEP_SQL,
    forecasts.forecast_vs_actual: forecasts.FORECAST_ERRORS_SQL,
    forecasts.forecast_accuracy: forecasts.FORECAST_ACCURACY_SQL,
    forecasts.best_family_per_product: forecasts.BEST_FAMILIES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each uses barely one core."""

    def run_comparison(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, folder): pool.submit(
            run_comparison, query, request.getfixturevalue(folder)
        )
        for query, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, folder):
    comparisons[query, folder].result()


def test_sorted_monthly_sales_is_ordered_with_nulls_first(spark, odd_dir):
    expected = run_duckdb(totals.SORTED_MONTHLY_SALES_SQL, odd_dir)
    actual = totals.sorted_monthly_sales(spark, odd_dir).toArrow()
    sort_keys = ["productline", "year", "month"]
    assert (
        actual.select(sort_keys).to_pylist() == expected.select(sort_keys).to_pylist()
    )
