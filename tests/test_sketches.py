"""Tests comparing sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.queries import estimates
from tallyhouse.schema import ORDER_COLUMNS
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write tables whose cardinality is too high for any sketch to represent exactly."""
    rng, num_rows = np.random.default_rng(0), 60_000
    shares = [0.33, 0.0105, 0.0045]
    products = np.repeat([-1, -2, -3], [int(share * num_rows) for share in shares])
    products = rng.permutation(
        np.concatenate([products, np.arange(num_rows - len(products))])
    )
    bronze_rows = [
        {
            "productline": "Kites",
            "productcode": str(product),
            "customername": str(rng.integers(40_000)),
            "ingestion_time": datetime(2024, 1, 1, tzinfo=UTC),
        }
        for product in products
    ]
    lines = [
        row
        | {"orderdate": date(2023 + n % 2, 1 + n % 3, 1), "sales": rng.lognormal(5, 2)}
        for n, row in enumerate(bronze_rows)
    ]
    tables = {"order_lines": lines, "bronze_lines": bronze_rows}
    return write_tables(tmp_path_factory.mktemp("varied"), tables)


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir", "varied_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read(data_dir: str, table: str, *columns: str):
    return zip(
        *pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pydict()
        .values()
    )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_customers_is_within_tolerance_at_every_grain(spark, data_dir):
    customers_by_group = defaultdict(list)
    input_rows = read(
        data_dir, "order_lines", "productline", "orderdate", "customername"
    )
    for product_line, order_date, customer in input_rows:
        if None not in (product_line, order_date, customer):
            customers_by_group[
                "month", product_line, order_date.year, order_date.month
            ].append(customer)
            customers_by_group["year", product_line, order_date.year, None].append(
                customer
            )
            customers_by_group["all", product_line, None, None].append(customer)
    rows = estimates.approx_distinct_customers(spark, data_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(customers_by_group.keys())
    for row in rows:
        customers = customers_by_group[row[:4]]
        assert row.row_count == len(customers) and is_within_tolerance(
            row.n_customers, len(set(customers))
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sales_by_group = defaultdict(list)
    for product_line, order_date, sales in read(
        data_dir, "order_lines", "productline", "orderdate", "sales"
    ):
        if sales is not None and np.isfinite(sales):
            sales_by_group[product_line, order_date and order_date.year].append(sales)
    rows = estimates.approx_sales_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(sales_by_group.keys())
    for row in rows:
        values = np.array(sales_by_group[row[:2]])
        assert row.row_count == len(values)
        assert values.min() <= row.p50 <= row.p90 <= row.p99 <= values.max()
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_approx_frequent_products_finds_all_heavy_hitters_and_no_rare_products(
    spark, data_dir
):
    input_rows = read(data_dir, "order_lines", "territory", "productcode")
    exact_counts = Counter(pair for pair in input_rows if pair[1] is not None)
    territory_counts = Counter(territory for territory, _ in exact_counts.elements())
    rows = estimates.approx_frequent_products(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        k for k, n in exact_counts.items() if n >= 0.01 * territory_counts[k[0]]
    }
    for row in rows:
        assert row.territory_lines == territory_counts[row.territory]
        assert (
            abs(row.est_lines - exact_counts[row[:2]])
            <= 0.005 * row.territory_lines
            <= exact_counts[row[:2]]
        )


def test_load_profile_has_exact_null_counts_and_approx_distinct_counts(spark, data_dir):
    values_by_group = defaultdict(list)
    for ingestion_time, *values in read(
        data_dir, "bronze_lines", "ingestion_time", *ORDER_COLUMNS
    ):
        for column, value in zip(ORDER_COLUMNS, values):
            values_by_group[ingestion_time.date(), column].append(value)
    rows = estimates.approx_load_profile(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(values_by_group.keys())
    for row in rows:
        values = values_by_group[row[:2]]
        non_null_count = row.row_count - row.null_count
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert is_within_tolerance(row.distinct_estimate, len(set(values) - {None}))
        assert min(non_null_count, 1) <= row.distinct_estimate <= non_null_count
