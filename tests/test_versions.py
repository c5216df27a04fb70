"""Tests for deduplicating order lines to their latest version."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, sha2, timestamp_seconds, unix_seconds

from tallyhouse.operators import key_filter
from tallyhouse.operators.key_filter import split_by_keys
from tallyhouse.operators.versions import current_lines
from tests.building import create_input_df, collect_sorted_rows
from tests.measuring import measured


def test_single_version_lines_avoid_full_row_shuffle(spark, tmp_path):
    lines_df = spark.range(20_100).select(
        (col("id") % 20_000).alias("ordernumber"),
        lit(1).alias("orderlinenumber"),
        timestamp_seconds("id").alias("ingestion_time"),
        sha2(col("id").cast("string"), 512).alias("source_file"),
    )
    with measured(spark, tmp_path) as metrics:
        ingestion_seconds = unix_seconds("ingestion_time")
        actual = collect_sorted_rows(
            current_lines(lines_df).select("ordernumber", ingestion_seconds, "versions")
        )
    assert actual == [
        (n, n + 20_000, 2) if n < 100 else (n, n, 1) for n in range(20_000)
    ]
    assert 0 < metrics.shuffled_bytes < 30 * 20_000


@pytest.mark.parametrize("max_blocks", [1, 10, 1000])
def test_deduplication_is_exact_regardless_of_key_filter_saturation(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    ingestion_time = datetime(2024, 1, 1, tzinfo=UTC)
    lines = [
        {
            "ordernumber": n,
            "orderlinenumber": line_number,
            "sales": sales,
            "ingestion_time": ingestion_time,
        }
        for n in range(1500)
        for line_number in (1, None)
        for sales in (1.0, 2.0, 2.0)[: n % 3 + 1]
    ]
    current_df = current_lines(create_input_df(spark, "order_lines", lines))
    assert collect_sorted_rows(current_df, "ordernumber", "sales", "versions") == [
        (n, 2.0 if n % 3 else 1.0, n % 3 + 1) for n in range(1500)
    ]


def test_split_by_keys_matches_keys_of_narrower_type(spark):
    keys_df = spark.range(0, 1000, 10).select(col("id").cast("int"))
    candidates, unmatched = (
        set(collect_sorted_rows(df)) for df in split_by_keys(spark.range(1000), keys_df)
    )
    assert set(collect_sorted_rows(keys_df)) <= candidates and len(candidates) < 110
    assert sorted([*candidates, *unmatched]) == collect_sorted_rows(spark.range(1000))
