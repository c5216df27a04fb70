"""Tests for merging, backfilling, compacting and Z-ordering stored order lines."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.cleaning import with_order_month
from tallyhouse.operators.layout import file_stats, interleave_bits, sort_by_zorder
from tallyhouse.operators.totals import monthly_totals, partition_totals
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.maintenance import (
    backfill,
    compact,
    merge_corrections,
    write_zordered,
)
from tallyhouse.plans.silver import publish_silver, silver_lines
from tallyhouse.queries import maintenance
from tallyhouse.queries.inputs import order_lines
from tallyhouse.queries.maintenance import (
    COMPACTED_TOTALS_SQL,
    silver_compaction,
    zorder_write,
)
from tallyhouse.queries.tables import ALL_ORDER_LINES_SQL
from tallyhouse.sources import concatenation
from tests.building import (
    get_parquet_mtimes,
    create_input_df,
    month,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.comparing import assert_matches_sql
from tests.measuring import measured
from tests.odd_tables import write_tables


def line(
    order_number: int | None,
    order_date: date | None,
    sales: float = 1.0,
    name: str = "Kites",
) -> dict:
    key = {"ordernumber": order_number, "orderlinenumber": 1}
    return key | {"orderdate": order_date, "sales": sales, "productline": name}


def make_correction(
    change_id: int, hour: int, values: dict, is_delete: bool = False
) -> dict:
    changed_at = datetime(2025, 1, 1, hour, tzinfo=UTC)
    return values | {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_delete": is_delete,
    }


def get_unchanged_partitions(mtimes_before: dict, path: str) -> set[str]:
    return {
        str(Path(name).parent)
        for name, _ in mtimes_before.items() & get_parquet_mtimes(path).items()
    }


def create_order_lines_df(
    spark, order_numbers: range, order_date: date | None, name: str = "Kites"
):
    order_number_col = explode(
        sequence(lit(order_numbers[0]).cast("bigint"), lit(order_numbers[-1]))
    )
    return create_input_df(
        spark, "order_lines", [line(0, order_date, name=name)]
    ).withColumn("ordernumber", order_number_col)


def test_merge_applies_upserts_and_deletes_and_keeps_gold_in_sync(spark, warehouse):
    lines = [
        line(1, month(0)),
        line(1, month(1)),
        line(2, month(2)),
        line(None, month(3)),
    ]
    publish_silver(warehouse, create_input_df(spark, "order_lines", lines))
    build_gold(warehouse, silver_lines(warehouse))
    mtimes_before = get_parquet_mtimes(warehouse.silver.path)
    changes = [
        make_correction(1, 9, line(1, month(4), 5.0, "Robots")),
        make_correction(2, 8, line(1, month(0), 6.0)),
        make_correction(3, 8, line(2, month(2), 7.0)),
        make_correction(4, 8, line(2, month(3)), is_delete=True),
        make_correction(5, 8, line(3, None, 8.0)),
        make_correction(6, 8, line(None, month(3)), is_delete=True),
    ]
    for _ in range(2):
        corrections_df = create_input_df(spark, "line_corrections", changes)
        merge_corrections(warehouse.silver, corrections_df, warehouse.gold)
        merged_df = silver_lines(warehouse)
        assert collect_sorted_rows(
            merged_df, "ordernumber", "orderdate", "sales", "source_file"
        ) == [
            (None, month(3), 1.0, None),
            (1, month(4), 5.0, "correction:1"),
            (3, None, 8.0, "correction:5"),
        ]
        assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
            monthly_totals(merged_df)
        )
    unchanged_partitions = get_unchanged_partitions(
        mtimes_before, warehouse.silver.path
    )
    assert unchanged_partitions == {f"productline_key=Kites/order_month={month(3)}"}


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse, tmp_path):
    publish_silver(warehouse, create_order_lines_df(spark, range(5000), month(0)))
    changes = [
        make_correction(1, 8, line(0, month(0), 5.0)),
        make_correction(2, 8, line(1, None), is_delete=True),
    ]
    with measured(spark, tmp_path) as metrics:
        merge_corrections(
            warehouse.silver, create_input_df(spark, "line_corrections", changes)
        )
    merged_rows = collect_sorted_rows(silver_lines(warehouse), "ordernumber", "sales")
    assert merged_rows == [
        (0, 5.0),
        *((order_number, 1.0) for order_number in range(2, 5000)),
    ]
    assert 0 < metrics.shuffled_rows < 100


def test_merge_skips_files_by_order_number(spark, warehouse, tmp_path):
    older_df = create_order_lines_df(spark, range(5000), month(0))
    publish_silver(
        warehouse,
        older_df.union(create_order_lines_df(spark, range(5000, 5003), month(1))),
    )
    changes = [
        make_correction(order_number, 8, line(order_number, None), is_delete=True)
        for order_number in (5000, 5002)
    ]
    with measured(spark, tmp_path) as metrics:
        merge_corrections(
            warehouse.silver, create_input_df(spark, "line_corrections", changes)
        )
    assert collect_sorted_rows(silver_lines(warehouse), "ordernumber") == [
        (n,) for n in (*range(5000), 5001)
    ]
    assert 0 < metrics.read_rows < 100


def test_merge_skips_key_lookup_in_upsert_target_partitions(spark, warehouse, tmp_path):
    publish_silver(warehouse, create_order_lines_df(spark, range(5000), month(0)))
    changes = [make_correction(1, 8, line(7, month(0), 5.0))]
    with measured(spark, tmp_path) as metrics:
        merge_corrections(
            warehouse.silver, create_input_df(spark, "line_corrections", changes)
        )
    assert Counter(collect_sorted_rows(silver_lines(warehouse), "sales")) == {
        (1.0,): 4999,
        (5.0,): 1,
    }
    assert 0 < metrics.read_rows < 2 * 5000 + 100


def test_merge_matches_duplicates_in_partitions_with_null_keys(spark, warehouse):
    partitions = [
        (None, "Kites"),
        (month(0), None),
        (None, None),
        (month(0), ""),
        (month(0), "Kites"),
    ]
    lines = [
        line(order_number, order_date, name=name)
        for order_date, name in partitions
        for order_number in (1, 1, None)
    ]
    publish_silver(warehouse, create_input_df(spark, "order_lines", lines))
    mtimes_before = get_parquet_mtimes(warehouse.silver.path)
    merge_corrections(warehouse.silver, create_input_df(spark, "line_corrections", []))
    assert get_parquet_mtimes(warehouse.silver.path) == mtimes_before

    changes = [make_correction(1, 8, line(1, month(0), 5.0))] * 2
    merge_corrections(
        warehouse.silver, create_input_df(spark, "line_corrections", changes)
    )
    merged_rows = collect_sorted_rows(silver_lines(warehouse), "ordernumber", "sales")
    assert merged_rows == [(None, 1.0)] * len(partitions) + [(1, 5.0)]


def test_backfill_replaces_only_rows_in_date_range(spark, warehouse):
    order_dates = [
        date(2024, 1, 14),
        date(2024, 1, 15),
        date(2024, 2, 1),
        date(2024, 3, 1),
        None,
    ]
    publish_silver(
        warehouse,
        create_input_df(
            spark, "order_lines", [line(1, order_date) for order_date in order_dates]
        ),
    )
    mtimes_before = get_parquet_mtimes(warehouse.silver.path)
    raw_dates = ["1/14/2024 0:00", "2/29/2024 0:00", "3/1/2024 0:00", None]
    bronze_df = create_input_df(
        spark,
        "bronze_lines",
        [{"ordernumber": "2", "orderdate": raw_date} for raw_date in raw_dates],
    )
    for _ in range(2):
        backfill(warehouse.silver, bronze_df, date(2024, 1, 15), date(2024, 2, 29))
        assert collect_sorted_rows(
            silver_lines(warehouse), "ordernumber", "orderdate"
        ) == [
            (1, None),
            (1, order_dates[0]),
            (1, order_dates[3]),
            (2, date(2024, 2, 29)),
        ]
    assert len(get_unchanged_partitions(mtimes_before, warehouse.silver.path)) == 2
    with pytest.raises(ValueError, match="after its end"):
        backfill(warehouse.silver, bronze_df, order_dates[3], order_dates[0])


def test_compaction_minimizes_file_count_and_skips_compact_partitions(spark, warehouse):
    silver = warehouse.silver
    first_batch = {"big": 17, "small": 2, "tidy": 10, "oversized": 11}
    for batch in (first_batch, {"big": 9, "small": 3}, {"big": 19}):
        lines = [
            line(n, None, name=name)
            for name, count in batch.items()
            for n in range(count)
        ]
        silver.append(with_order_month(create_input_df(spark, "order_lines", lines)))
    rows_before = collect_sorted_rows(silver.read())
    mtimes_before = get_parquet_mtimes(silver.path)

    assert len(compact(silver, rows_per_file=10)) == 3
    file_counts = Counter(
        (
            Path(name).parts[0].partition("=")[2],
            pq.read_metadata(Path(silver.path, name)).num_rows,
        )
        for name in get_parquet_mtimes(silver.path)
    )
    assert file_counts == {("big", 10): 4} | dict.fromkeys(
        [("big", 5), ("small", 5), ("tidy", 10), ("oversized", 10), ("oversized", 1)], 1
    )
    assert collect_sorted_rows(silver.read()) == rows_before
    assert len(get_unchanged_partitions(mtimes_before, silver.path)) == 1
    assert compact(silver, rows_per_file=10) == []


def test_large_partitions_are_compacted_without_a_shuffle(spark, warehouse, tmp_path):
    silver = warehouse.silver
    for start in range(0, 110_000, 27_500):
        order_numbers = range(start, start + 27_500)
        large_df = create_order_lines_df(
            spark, order_numbers, month(0), "Dés, 50%/[a]+{b}* "
        )
        null_keys_df = create_order_lines_df(spark, order_numbers[:15_000], None, None)
        small_df = create_order_lines_df(spark, order_numbers[:2], month(0))
        silver.append(with_order_month(large_df.union(null_keys_df).union(small_df)))
    checksum_exprs = F.count("*"), F.sum(F.hash(*silver.read().columns))
    checksums_before = collect_sorted_rows(
        silver.read().groupBy(*silver.partition_by).agg(*checksum_exprs)
    )

    with measured(spark, tmp_path) as metrics:
        assert len(compact(silver, rows_per_file=50_000)) == 3
    row_counts = [
        pq.read_metadata(Path(silver.path, name)).num_rows
        for name in get_parquet_mtimes(silver.path)
    ]
    assert sorted(row_counts) == [8, 10_000, 10_000, 50_000, 50_000, 50_000]
    assert (
        collect_sorted_rows(
            silver.read().groupBy(*silver.partition_by).agg(*checksum_exprs)
        )
        == checksums_before
    )
    assert 0 < metrics.shuffled_rows < 200
    assert compact(silver, rows_per_file=50_000) == []


def test_failed_file_concatenation_leaves_table_unchanged(
    spark, warehouse, monkeypatch
):
    silver = warehouse.silver
    for _ in range(2):
        silver.append(
            with_order_month(create_order_lines_df(spark, range(30_000), month(0)))
        )
    mtimes_before = get_parquet_mtimes(silver.path)

    def raise_disk_error(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(concatenation, "_read_stretches", raise_disk_error)
        compact(silver)
    assert get_parquet_mtimes(silver.path) == mtimes_before
    assert len(compact(silver)) == len(get_parquet_mtimes(silver.path)) == 1
    assert silver.read().count() == 60_000


def test_compaction_report_computes_totals_and_file_counts_in_one_scan(
    spark, tmp_path, monkeypatch
):
    lines = [line(1, month(0), 0.005)] * 1001 + [line(None, None, None, None)] * 2
    ingestion_metadata = {"ingestion_time": datetime(2025, 1, 1, tzinfo=UTC)}
    input_dir = write_tables(
        tmp_path / "in", {"order_lines": [row | ingestion_metadata for row in lines]}
    )
    # Stub out compaction: it is a no-op for a single load, and its scan must not be counted.
    monkeypatch.setattr(maintenance, "compact", lambda table: [])
    with measured(spark, tmp_path) as metrics:
        report_df = silver_compaction(spark, input_dir)
        report_df.collect()
    assert_matches_sql(report_df, COMPACTED_TOTALS_SQL, input_dir)
    ingestion_rows_read = 2 * len(lines)
    assert 0 < metrics.read_rows - ingestion_rows_read < len(lines) + 100


def test_file_totals_are_rounded_once_per_partition(spark, warehouse):
    silver = warehouse.silver
    lines = [
        line(1, month(0), 0.004),
        line(None, None, float("nan"), None),
        line(1, None, None),
    ]
    for _ in range(2):
        silver.append(with_order_month(create_input_df(spark, "order_lines", lines)))
    file_stats_df = file_stats(
        silver.read(), silver.partition_by, exact_sum("sales").alias("sales")
    )
    expected = [
        (None, None, 2, 0.0),
        ("Kites", None, 2, 0.0),
        ("Kites", month(0), 2, 0.01),
    ]
    assert (
        collect_sorted_rows(partition_totals(file_stats_df, counted_in="rows"))
        == expected
    )
    assert collect_sorted_rows(partition_totals(silver.read())) == expected


def test_zorder_write_preserves_all_rows(spark, data_dir):
    assert_matches_sql(
        zorder_write(spark, data_dir).drop("file_no"), ALL_ORDER_LINES_SQL, data_dir
    )


def test_interleave_bits_starts_at_least_significant_bit(spark):
    zorder_key = interleave_bits([lit(0b101), lit(0b011)], bits=3)
    assert spark.range(1).select(zorder_key).first()[0] == 0b01_10_11


def test_zorder_sort_honors_min_tasks_and_keeps_plan_small(spark, small_dir):
    lines_df = order_lines(spark, small_dir)
    plan = get_physical_plan(
        sort_by_zorder(lines_df, ["orderdate", "productcode"], 1, min_tasks=1_000_000)
    )
    assert ", 1000000)" in plan and len(plan) < 100_000


def test_zorder_write_refuses_to_overwrite_its_input(spark, warehouse):
    publish_silver(
        warehouse, create_input_df(spark, "order_lines", [line(1, month(0))])
    )
    with pytest.raises(ValueError, match="would delete"):
        write_zordered(silver_lines(warehouse), warehouse.silver.path)
    assert silver_lines(warehouse).count() == 1


@pytest.fixture
def crowded_dir(tmp_path) -> str:
    """Write a skewed table in which duplicates of one row make up 40% of the data."""
    lines = [
        {"orderdate": month(n % 61), "productcode": f"P{n % 67}"} for n in range(3000)
    ]
    return write_tables(
        tmp_path / "crowded", {"order_lines": lines + lines[30:31] * 2000}
    )


@pytest.mark.parametrize("folder", ["small_dir", "crowded_dir"])
def test_filter_on_either_zorder_column_skips_most_files(spark, request, folder):
    zordered_df = zorder_write(spark, request.getfixturevalue(folder))
    zordered_pdf = (
        zordered_df.select("orderdate", "productcode", "file_no").toArrow().to_pandas()
    )
    rows_per_file = zordered_pdf.file_no.value_counts()
    assert len(rows_per_file) >= 32 and rows_per_file.max() <= len(zordered_pdf) / 16
    for column in ("orderdate", "productcode"):
        non_null_pdf = zordered_pdf.dropna(subset=column)
        file_ranges = non_null_pdf.groupby("file_no")[column].agg(["min", "max"])
        file_hits = sum(
            non_null_pdf[column].between(*bounds, "neither").sum()
            for bounds in file_ranges.values
        )
        assert file_hits / len(non_null_pdf) / len(rows_per_file) < 0.35
