"""Tests for table writes, catalog registration and crash recovery."""

from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.plans.silver import product_lines, publish_silver, silver_lines
from tallyhouse.plans.sql import daily_sales, restore_catalog
from tallyhouse.sources import files, partitions, staging
from tallyhouse.sources.appends import append_idempotently
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.partitions import collect_partitions
from tallyhouse.sources.rewrite import rewrite_partitions, upsert
from tallyhouse.sources.table import Table, UnfinishedWriteError
from tests.building import get_parquet_mtimes, create_input_df, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_NAMES, create_arrow_table


def pairs(spark, *rows):
    records = [{"value": value, "name": name} for name, value in rows]
    return spark.createDataFrame(
        create_arrow_table(records, {"value": "int", "name": "string"})
    )


def content(table):
    return collect_sorted_rows(table.read(), "name", "value")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("pairs", "name")
    table.replace(pairs(spark, ("a", 1), ("b", 2), (None, 3)))
    return table


def simulate_crash_during_publish(monkeypatch, table, df, target_partitions, moves=0):
    """Start a partition rewrite and interrupt it after `moves` folders have been moved."""
    original_move, move_counter = files.move, count()

    def move_or_crash(*args):
        if next(move_counter) == moves:
            raise KeyboardInterrupt
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", move_or_crash)
        rewrite_partitions(table, df, target_partitions)


def with_failing_column(df):
    value = when(col("value") < 9, col("value")).otherwise(raise_error("disk lost"))
    return df.withColumn("value", value)


def test_replace_overwrites_schema_and_all_rows_in_dynamic_overwrite_mode(spark, table):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.replace(pairs(spark, ("c", 4)).withColumn("extra", lit(True)))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert collect_sorted_rows(table.read(), "name", "value", "extra") == [
        ("c", 4, True)
    ]


def test_edge_case_partition_values_round_trip_and_can_be_deleted(spark, table):
    df = pairs(spark, *((name, index) for index, name in enumerate(EDGE_CASE_NAMES)))
    table.replace(df)
    assert content(table) == collect_sorted_rows(df, "name", "value")
    rewrite_partitions(table, df.limit(0), collect_partitions(df, ["name"]))
    table.append(df)
    assert content(table) == collect_sorted_rows(df, "name", "value")
    rewrite_partitions(table, df.limit(0), collect_partitions(df, ["name"]))
    table.unregister()
    assert (content(table), get_parquet_mtimes(table.path)) == ([], {})


def test_registration_is_idempotent_and_preserves_files_and_types(spark, table):
    table.replace(pairs(spark, ("007", 1), ("12", 2)))
    mtimes_before = get_parquet_mtimes(table.path)
    table.unregister()
    table.unregister()
    assert not spark.catalog.tableExists(table.name)
    table.register()
    table.register()
    assert (content(table), get_parquet_mtimes(table.path)) == (
        [("007", 1), ("12", 2)],
        mtimes_before,
    )


def test_external_partitioned_dataset_can_be_attached(spark, warehouse, tmp_path):
    pairs(spark, ("x/y", 1), (None, 2)).write.partitionBy("name").parquet(
        str(tmp_path / "other")
    )
    assert content(warehouse.attach("other", str(tmp_path / "other"), "name")) == [
        (None, 2),
        ("x/y", 1),
    ]


def test_drop_namespace_preserves_warehouse_and_attached_files(
    spark, warehouse, tmp_path
):
    pairs(spark, ("a", 1)).write.parquet(str(tmp_path / "other"))
    warehouse.table("copy").replace(
        warehouse.attach("other", str(tmp_path / "other")).read()
    )
    mtimes_before = get_parquet_mtimes(str(tmp_path))
    spark.sql(f"DROP NAMESPACE {warehouse.namespace} CASCADE")
    assert get_parquet_mtimes(str(tmp_path)) == mtimes_before


def test_partially_written_table_is_not_registered(spark, warehouse):
    table = warehouse.table("half")
    pairs(spark, ("a", 1)).write.parquet(table.path)
    Path(table.path, "_temporary").mkdir()
    with pytest.raises(UnfinishedWriteError):
        table.read()


def test_read_rejects_table_registered_at_another_location(table, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        replace(table, path=str(tmp_path / "elsewhere")).read()


def test_replace_repoints_external_table_but_rejects_managed_table(
    spark, warehouse, table
):
    relocated_table = replace(table, path=warehouse.folder("elsewhere"))
    mtimes_before = get_parquet_mtimes(table.path)
    relocated_table.replace(pairs(spark, ("c", 4)))
    assert (content(relocated_table), get_parquet_mtimes(table.path)) == (
        [("c", 4)],
        mtimes_before,
    )

    managed_table = warehouse.table("managed")
    pairs(spark, ("a", 1)).write.saveAsTable(managed_table.name)
    with pytest.raises(ValueError, match="managed table"):
        managed_table.replace(pairs(spark, ("b", 2)))
    assert collect_sorted_rows(spark.table(managed_table.name)) == [(1, "a")]


def test_restore_catalog_registers_tables_from_warehouse_folders(
    spark, warehouse, table
):
    publish_silver(
        warehouse, create_input_df(spark, "order_lines", [{"productline": ""}])
    )
    new_warehouse = replace(warehouse, namespace=f"{warehouse.namespace}_new")
    assert restore_catalog(new_warehouse) == [
        f"{new_warehouse.namespace}.pairs",
        new_warehouse.silver.name,
    ]
    assert collect_sorted_rows(
        spark.table(new_warehouse.sales_view), "productline"
    ) == [("",)]


def test_query_parameters_are_treated_as_literals(spark, warehouse):
    # The last name simulates a SQL injection attempt.
    names = ["", "__", "O'Neil \\", "${env:HOME}", "x' OR '1'='1"]
    day = date(2024, 2, 29)
    rows = [
        {"productline": name, "orderdate": day, "sales": n}
        for n, name in enumerate(names)
    ]
    publish_silver(warehouse, create_input_df(spark, "order_lines", rows))
    for index, name in enumerate(names):
        assert collect_sorted_rows(daily_sales(warehouse.silver, name, day, day)) == [
            (day, 1, index, 0)
        ]


def test_upsert_rewrites_only_affected_partitions_and_cleans_up_staging(spark, table):
    mtimes_before = get_parquet_mtimes(table.path)
    upsert(table, pairs(spark, (None, 30), ("c", 4)), ["name"])
    assert content(table) == [(None, 30), ("a", 1), ("b", 2), ("c", 4)]
    assert len(mtimes_before.items() & get_parquet_mtimes(table.path).items()) == 2
    assert not any(Path(staging.staging_folder(table.path)).iterdir())


def test_rewrite_rejects_unlisted_partitions_and_schema_mismatch(spark, table):
    target_partitions = [("a",)]
    rows_before = content(table)
    with pytest.raises(ValueError, match="outside"):
        rewrite_partitions(table, pairs(spark, ("b", 9)), target_partitions)
    with pytest.raises(ValueError, match="has the columns"):
        rewrite_partitions(
            table,
            pairs(spark, ("a", 9)).withColumn("value", lit("9")),
            target_partitions,
        )
    assert content(table) == rows_before


@pytest.mark.parametrize(
    ("partition_by", "moves"),
    [*((("name",), moves) for moves in (0, 2, 5)), ((), 1), ((), 2)],
)
def test_interrupted_publish_recovers_without_data_loss(
    spark, warehouse, monkeypatch, partition_by, moves
):
    table = warehouse.table("pairs", *partition_by)
    table.replace(pairs(spark, ("a", 1), ("b", 2), (None, 3)))
    target_partitions = (
        collect_partitions(table.read(), partition_by) if partition_by else None
    )
    new_df = table.read().filter("value > 1").withColumn("value", col("value") * 10)
    simulate_crash_during_publish(monkeypatch, table, new_df, target_partitions, moves)

    with pytest.raises(UnfinishedWriteError):
        table.read()
    table.publish()
    assert content(table) == [(None, 30), ("b", 20)]
    upsert(table, pairs(spark, ("b", 5)), ["name"])
    table.publish()
    assert content(table) == [(None, 30), ("b", 5)]


def test_replace_discards_interrupted_rewrite(spark, table, monkeypatch):
    target_partitions = [("a",)]
    simulate_crash_during_publish(
        monkeypatch, table, pairs(spark, ("a", 9)), target_partitions
    )
    table.replace(pairs(spark, ("a", 7)))
    table.publish()
    assert content(table) == [("a", 7)]


def test_idempotent_append_completes_partial_batch_and_skips_committed_batch(
    spark, table, monkeypatch
):
    batch_df = pairs(spark, ("a", 1), ("a", 1), ("c", 4))
    rows_before = content(table)
    original_append = Table.append

    def append_one_row_then_crash(self, df, prefix):
        original_append(self, df.limit(1), prefix)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", append_one_row_then_crash)
        append_idempotently(table, batch_df, "sender", 0)
    with pytest.raises(UnfinishedWriteError):
        upsert(table, batch_df, ["name"])
    for _ in range(2):
        append_idempotently(table, batch_df, "sender", 0)
        assert Counter(content(table)) - Counter(rows_before) == {
            ("a", 1): 2,
            ("c", 4): 1,
        }
        rewrite_partitions(
            table, table.read(), collect_partitions(table.read(), ["name"])
        )


def test_append_does_not_commit_orphaned_files_from_failed_job(spark, table):
    orphaned_task_dir = f"{table.path}/_temporary/0/task_1_0001_m_000000"
    pairs(spark, ("lost", 9)).write.partitionBy("name").parquet(orphaned_task_dir)
    table.append(pairs(spark, ("c", 4)))
    assert content(table) == [(None, 3), ("a", 1), ("b", 2), ("c", 4)]


@pytest.mark.parametrize("partition_by", [("name",), ()])
def test_failed_replace_preserves_existing_rows(spark, warehouse, partition_by):
    table = warehouse.table("pairs", *partition_by)
    new_df = pairs(spark, ("b", 2), ("c", 9))
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="disk lost"):
        table.replace(with_failing_column(new_df))
    assert (
        collect_sorted_rows(spark.table(table.name), "name", "value")
        == content(table)
        == [("a", 1)]
    )
    table.replace(new_df)
    assert content(table) == [("b", 2), ("c", 9)]
    assert get_parquet_mtimes(staging.retired_folder(table.path))


def test_failed_dataset_write_preserves_existing_rows(spark, tmp_path):
    path = str(tmp_path / "pairs")
    write_dataset(pairs(spark, ("a", 1)), path)
    with pytest.raises(Exception, match="disk lost"):
        write_dataset(with_failing_column(pairs(spark, ("b", 2), ("c", 9))), path)
    doubled_df = read_dataset(spark, path).withColumn("value", col("value") * 2)
    assert collect_sorted_rows(write_dataset(doubled_df, path)) == [(2, "a")]


def test_product_line_names_of_any_length_round_trip_and_are_listed(spark, warehouse):
    names = [None, "", "\0", "${a}", "/" * 64, "x" * 300, "x" * 300 + "y", "é" * 5000]
    publish_silver(
        warehouse,
        create_input_df(spark, "order_lines", [{"productline": n} for n in names]),
    )
    assert [
        name for (name,) in collect_sorted_rows(silver_lines(warehouse), "productline")
    ] == names
    assert product_lines(warehouse.silver) == names
    assert (
        spark.table(warehouse.sales_view)
        .filter(col("productline") == "x" * 300)
        .count()
        == 1
    )


def test_incremental_writes_reuse_staged_files_and_skip_partition_discovery(
    spark, table, monkeypatch
):
    staged_files = []

    def commit_spy(spark, staging_dir, *folders, original_commit=staging.commit):
        staged_files.extend(get_parquet_mtimes(f"{staging_dir}/new").items())
        original_commit(spark, staging_dir, *folders)

    monkeypatch.setattr(staging, "commit", commit_spy)
    monkeypatch.delattr(type(spark.catalog), "recoverPartitions")
    upsert(table, pairs(spark, ("a", 5), ("c", 6)), ["name"])
    table.append(pairs(spark, ("d", 7)))
    assert (
        len(staged_files) == 2
        and set(staged_files) < get_parquet_mtimes(table.path).items()
    )
    assert content(table) == [(None, 3), ("a", 5), ("b", 2), ("c", 6), ("d", 7)]


def test_exceeding_partition_limit_raises_instead_of_truncating(table, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_LISTED_PARTITIONS", 2)
    with pytest.raises(ValueError, match="over 2 partitions"):
        collect_partitions(table.read(), ["name"])
