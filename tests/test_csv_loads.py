"""Tests for loading CSV files from disk. All rows, including the corrupt ones, are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.quality import audit_files
from tallyhouse.plans.bronze import extract
from tallyhouse.plans.full_run import run_etl
from tallyhouse.plans.silver import (
    load_directly,
    silver_lines,
    transform_with_quarantine,
)
from tallyhouse.schema import ORDER_COLUMNS, SILVER_COLUMNS
from tallyhouse.sources.csv_files import read_lines, read_raw
from tests.building import get_parquet_mtimes, collect_sorted_rows, write_csv

HEADER = ",".join(ORDER_COLUMNS)
DIRTY_COLUMNS = ("ordernumber", "quantityordered", "sales", "orderdate", "productline")
DIRTY_LINES = [
    ("1", "2", "10.25", "2/24/2003 0:00", "Kites"),
    ("2", "", "5.50", "02/04/2003 13:05", "Kites"),
    ("3", "abc", "NaN", "2/1/2004 0:00", "Kites"),
    ("4", "1", "7.00", "2/30/2003 0:00", "Kites"),
    ("5", " 3 ", "1.005", "3/1/2003 0:00", '"Toys, A/B"'),
    ("6", "4", "-2.00", "3/1/2003 0:00", ""),
]
DIRTY_GOLD = [
    (None, 2003, 3, -2.0, 4),
    ("Kites", None, None, 7.0, 1),
    ("Kites", 2003, 2, 15.75, 2),
    ("Kites", 2004, 2, 0.0, 0),
    ("Toys, A/B", 2003, 3, 1.01, 3),
]


@pytest.fixture
def dirty_csv(tmp_path) -> str:
    rows = [dict(zip(DIRTY_COLUMNS, line)) for line in DIRTY_LINES]
    return write_csv(tmp_path / "in" / "dirty.csv", rows)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 400)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_maps_fields_by_position_and_preserves_raw_text(spark, tmp_path):
    lines = ["", "  ", "any,header", r'"a,\"b\"", x ,""', r'NA,"c\\d",#']
    lines += ["any,header", "1" + ",2" * 30]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    assert collect_sorted_rows(read_raw(spark, str(tmp_path)), *ORDER_COLUMNS[:3]) == [
        ("1", "2", "2"),
        ("NA", r"c\\d", "#"),
        ('a,"b"', " x ", None),
        ("any", "header", None),
    ]


def test_bronze_records_source_file_and_one_ingestion_time_per_run(
    warehouse, dirty_csv
):
    start_time = datetime.now(UTC).timestamp()
    extract(warehouse, dirty_csv, datetime(2020, 1, 1, tzinfo=UTC))
    bronze_df = extract(warehouse, dirty_csv)
    lineage_df = bronze_df.groupBy(
        col("ingestion_time").cast("double"), "source_file"
    ).count()
    [(ingestion_time, source_file, row_count)] = lineage_df.collect()
    assert start_time <= ingestion_time <= datetime.now(UTC).timestamp()
    assert (source_file, row_count) == (f"file:{dirty_csv}", len(DIRTY_LINES))
    assert all(
        name.endswith(".snappy.parquet")
        for name in get_parquet_mtimes(warehouse.bronze)
    )


def test_full_load_is_idempotent(spark, warehouse, dirty_csv):
    for _ in range(2):
        assert collect_sorted_rows(run_etl(warehouse, dirty_csv)) == [
            row + row[3:] for row in DIRTY_GOLD
        ]
        view_df = spark.sql(f"SELECT * FROM {warehouse.sales_view.upper()}")
        assert (tuple(view_df.columns), view_df.count()) == (
            SILVER_COLUMNS,
            len(DIRTY_LINES),
        )
    assert Path(
        warehouse.silver.path, "productline_key=Kites", "order_month=2003-02-01"
    ).is_dir()


def test_direct_load_matches_load_via_bronze(warehouse, dirty_csv, capsys):
    direct_df = load_directly(warehouse, dirty_csv)
    assert "orderdate: date" in capsys.readouterr().out
    run_etl(warehouse, dirty_csv)
    assert collect_sorted_rows(direct_df) == collect_sorted_rows(
        warehouse.table("sales_direct").read()
    )
    assert collect_sorted_rows(direct_df) == collect_sorted_rows(
        silver_lines(warehouse), *ORDER_COLUMNS
    )


def test_routes_each_row_to_silver_or_quarantine(warehouse, dirty_csv):
    quarantine_df = transform_with_quarantine(warehouse, extract(warehouse, dirty_csv))
    assert collect_sorted_rows(quarantine_df, "ordernumber", "bad_columns") == [
        ("3", "quantityordered,sales"),
        ("4", "orderdate"),
    ]
    assert collect_sorted_rows(silver_lines(warehouse), "ordernumber") == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]


def test_header_is_skipped_once_across_input_splits(spark, tmp_path, tiny_splits):
    lines = ["", HEADER, *["1" + "," * 24] * 100, "short", "," * 25, HEADER, " "]
    (tmp_path / "big.csv").write_text("\n".join(lines))
    [audit] = audit_files(read_lines(spark, str(tmp_path))).drop("file_name").collect()
    assert tuple(audit) == (True, 103, 2, 1, 1, 1)
    assert read_raw(spark, str(tmp_path)).count() == audit.data_lines


def test_keeps_lines_with_only_tabs_or_control_characters(spark, tmp_path, tiny_splits):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *["1", "\t", " ", "\x1a "] * 200])
    )
    (tmp_path / "b.csv").write_text("\n".join([" ", "\t", "2", "\t"]))
    counts_df = read_raw(spark, str(tmp_path)).groupBy("ordernumber").count()
    assert collect_sorted_rows(counts_df) == [
        ("\t", 201),
        ("\x1a ", 200),
        ("1", 200),
        ("2", 1),
    ]
    assert collect_sorted_rows(
        audit_files(read_lines(spark, str(tmp_path))), "data_lines"
    ) == [(2,), (600,)]
