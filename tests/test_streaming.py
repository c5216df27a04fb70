"""Tests for streaming jobs across restarts and micro-batch replays."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.cleaning import with_order_month
from tallyhouse.plans.bronze import extract
from tallyhouse.plans.gold import build_gold
from tallyhouse.plans.maintenance import compact
from tallyhouse.plans.silver import publish_silver, silver_lines
from tallyhouse.session import default_settings
from tallyhouse.sources.datasets import read_dataset, stream_dataset
from tallyhouse.streaming.loads import append_silver, apply_corrections, ingest_csv
from tallyhouse.streaming.sinks import STATE_STORE_SETTING
from tallyhouse.streaming.totals import (
    keep_daily_sales_current,
    keep_gold_current,
    track_forecasts,
)
from tests.building import create_input_df, month, collect_sorted_rows, write_csv
from tests.measuring import measured
from tests.odd_tables import TABLE_TYPES, create_arrow_table

DAY = date(2024, 2, 29)


def run_and_replay(warehouse, start_query: Callable) -> None:
    """Run a streaming query, then rerun it as if it had crashed before committing its last batch."""
    start_query().awaitTermination()
    commits = Path(warehouse.folder("checkpoints")).glob("*/commits/[0-9]")
    last_commit = max(commits, key=lambda path: path.name)
    for commit_file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        commit_file.unlink()
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == int(last_commit.name)


def feed(warehouse, table: str, job: Callable, batches: list[list[dict]]) -> None:
    """Write each batch to the source folder, then restart the job and replay that batch."""
    source_dir = Path(warehouse.folder("arrivals"))
    column_types = TABLE_TYPES[table]
    source_dir.mkdir(parents=True)
    stream_df = stream_dataset(warehouse.spark, str(source_dir), column_types)
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            create_arrow_table(rows, column_types), source_dir / f"{batch_id}.parquet"
        )
        run_and_replay(warehouse, lambda: job(warehouse, stream_df))


def append_and_replay_silver_batches(
    warehouse, job: Callable, batches: list[list[dict]]
) -> None:
    """Append each batch to the silver table, then restart the job and replay that batch."""
    for rows in batches:
        warehouse.silver.append(
            with_order_month(create_input_df(warehouse.spark, "order_lines", rows))
        )
        run_and_replay(warehouse, lambda: job(warehouse))


def test_csv_files_are_ingested_once_per_path(spark, warehouse, tmp_path):
    for name in ("a.csv", "b [1].csv"):
        with open(
            write_csv(tmp_path / "in" / name, [{"ordernumber": 1}] * 2), "a"
        ) as file:
            file.write("\n\t")
        run_and_replay(warehouse, lambda: ingest_csv(warehouse, str(tmp_path / "in")))
    bronze_df = read_dataset(spark, warehouse.bronze).filter(
        "ingestion_time IS NOT NULL"
    )
    source_files = [
        unquote(Path(source).name)
        for (source,) in collect_sorted_rows(bronze_df, "source_file")
    ]
    assert source_files == ["a.csv"] * 3 + ["b [1].csv"] * 3


def test_stream_rejects_output_folder_written_by_batch_job(warehouse, tmp_path):
    extract(warehouse, write_csv(tmp_path / "in" / "a.csv", [{"ordernumber": 1}]))
    with pytest.raises(ValueError, match="batch job"):
        ingest_csv(warehouse, str(tmp_path / "in"))


def test_late_and_null_date_rows_are_appended_to_silver_exactly_once(spark, warehouse):
    publish_silver(
        warehouse, create_input_df(spark, "order_lines", [{"productline": "Kites"}])
    )
    recent = {"orderdate": "2/29/2024 0:00"}
    late = {"orderdate": "1/1/1999 0:00"}
    undated = {"productline": "__"}
    feed(warehouse, "bronze_lines", append_silver, [[recent], [recent, late, undated]])
    assert len(compact(warehouse.silver)) == 1
    assert collect_sorted_rows(silver_lines(warehouse), "productline", "orderdate") == [
        (None, date(1999, 1, 1)),
        (None, DAY),
        (None, DAY),
        ("Kites", None),
        ("__", None),
    ]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(warehouse):
    feed(warehouse, "bronze_lines", append_silver, [[{"ordernumber": "1"}]])
    for name in ("checkpoints", "arrivals"):
        Path(warehouse.folder(name)).rename(warehouse.folder(f"earlier_{name}"))
    feed(warehouse, "bronze_lines", append_silver, [[{"ordernumber": "2"}]])
    assert collect_sorted_rows(silver_lines(warehouse), "ordernumber") == [(1,), (2,)]


def test_gold_totals_are_rounded_once_not_per_batch(warehouse):
    sub_cent_sale = {"orderdate": DAY, "sales": 0.004, "quantityordered": 1}
    append_and_replay_silver_batches(
        warehouse, keep_gold_current, [[sub_cent_sale, {"sales": 2.0}], [sub_cent_sale]]
    )
    assert collect_sorted_rows(warehouse.gold.read()) == [
        (None, None, None, 2.0, 0),
        (None, 2024, 2, 0.01, 2),
    ]


def test_gold_stream_updates_batch_built_table_and_handles_compaction(spark, warehouse):
    publish_silver(
        warehouse,
        create_input_df(spark, "order_lines", [{"orderdate": DAY, "sales": 1000.0}]),
    )
    build_gold(warehouse, silver_lines(warehouse))
    append_and_replay_silver_batches(
        warehouse, keep_gold_current, [[{"orderdate": DAY, "sales": 5.0}]]
    )
    assert collect_sorted_rows(warehouse.gold.read(), "total_sales") == [(1005,)]

    unprocessed_df = create_input_df(
        spark, "order_lines", [{"orderdate": DAY, "sales": 2.0}]
    )
    warehouse.silver.append(with_order_month(unprocessed_df))
    assert compact(warehouse.silver)
    keep_gold_current(warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.gold.read(), "total_sales") == [(1007,)]


def test_daily_sales_deduplicates_redelivered_lines_but_counts_changed_lines(
    spark, warehouse
):
    line = {"orderdate": DAY, "sales": 5.0, "priceeach": 0.0, "source_file": "a"}
    nan_price_line = line | {"priceeach": float("nan")}
    second_batch = [
        line | {"source_file": "b", "priceeach": -0.0},
        nan_price_line,
        line | {"city": ""},
    ]
    feed(
        warehouse,
        "order_lines",
        keep_daily_sales_current,
        [[line, nan_price_line, {}], second_batch],
    )
    assert collect_sorted_rows(warehouse.daily_sales.read()) == [(None, DAY, 3, 15.0)]
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("order_lines", keep_daily_sales_current),
        ("line_corrections", apply_corrections),
    ],
)
def test_state_from_previous_batches_is_not_held_in_memory(
    spark, warehouse, table, job
):
    session = spark.newSession()
    source_dir = warehouse.folder("arrivals")
    n_rows = 200_000
    session.conf.set("spark.sql.shuffle.partitions", "2")
    warehouse = replace(warehouse, spark=session)
    publish_silver(warehouse, create_input_df(session, "order_lines", []))
    line = {"orderdate": DAY, "orderlinenumber": 1, "sales": 1.0}
    if table == "line_corrections":
        line |= {
            "change_id": 1,
            "changed_at": datetime(2025, 1, 1, tzinfo=UTC),
            "is_delete": True,
        }
    for start, end in ((0, n_rows), (n_rows - 1, n_rows + 1)):
        lines_df = session.range(start, end).crossJoin(
            create_input_df(session, table, [line])
        )
        lines_df.withColumn("ordernumber", col("id")).drop("id").write.parquet(
            source_dir, "append"
        )
        query = job(warehouse, stream_dataset(session, source_dir, TABLE_TYPES[table]))
        query.awaitTermination()
    largest_state = max(
        query.lastProgress.stateOperators, key=lambda state: state.numRowsTotal
    )
    assert largest_state.numRowsTotal == n_rows + 1
    assert 0 < largest_state.memoryUsedBytes < n_rows * 32


def test_deduplication_state_is_restored_from_changelog_checkpoint(spark, warehouse):
    line = {"orderdate": DAY, "sales": 5.0}
    source_dir = warehouse.folder("arrivals")
    changelog_conf = {
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
    }
    with default_settings(spark, changelog_conf):
        feed(warehouse, "order_lines", keep_daily_sales_current, [[line]])
    assert any(Path(warehouse.folder("checkpoints")).rglob("*.changelog"))
    create_input_df(spark, "order_lines", [line, line | {"sales": 2.0}]).write.parquet(
        source_dir, "append"
    )
    stream_df = stream_dataset(spark, source_dir, TABLE_TYPES["order_lines"])
    run_and_replay(warehouse, lambda: keep_daily_sales_current(warehouse, stream_df))
    assert collect_sorted_rows(warehouse.daily_sales.read()) == [(None, DAY, 2, 7.0)]


def test_stale_corrections_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, warehouse
):
    def make_line(order_number: int, sales: float) -> dict:
        return {"ordernumber": order_number, "orderlinenumber": 1, "sales": sales}

    def make_correction(day: int, values: dict, is_delete: bool = False) -> dict:
        changed_at = datetime(2025, 1, day, tzinfo=UTC)
        return values | {
            "change_id": -day,
            "changed_at": changed_at,
            "is_delete": is_delete,
        }

    publish_silver(
        warehouse,
        create_input_df(
            spark, "order_lines", [make_line(n, 1.0) for n in (1, 2, 2, 3)]
        ),
    )
    newer = [
        make_correction(9, make_line(1, 0.0), is_delete=True),
        make_correction(8, make_line(2, 8.0)),
    ]
    older = [
        make_correction(2, make_line(1, 2.0)),
        make_correction(3, make_line(2, 3.0)),
        make_correction(4, make_line(4, 4.0)),
    ]
    feed(warehouse, "line_corrections", apply_corrections, [newer, older])
    assert collect_sorted_rows(silver_lines(warehouse), "ordernumber", "sales") == [
        (2, 8),
        (3, 1),
        (4, 4),
    ]


def test_sales_are_tracked_against_the_latest_forecast(spark, warehouse):
    def make_forecast(family: str, day: int, yhat: float) -> dict:
        issued_at = datetime(2024, 1, day, tzinfo=UTC)
        return {
            "family": family,
            "series": "P",
            "ds": DAY,
            "issued_at": issued_at,
            "yhat": yhat,
        }

    forecasts = [
        make_forecast("a", 1, 99.0),
        make_forecast("a", 2, 8.0),
        make_forecast("b", 1, 0.0),
        make_forecast("c", 1, 10.0),
    ]
    forecasts_df = create_input_df(spark, "issued_forecasts", forecasts)
    sale = {"productcode": "P", "orderdate": DAY, "sales": 5.0}
    batches = [[sale], [sale, sale | {"productcode": "Q"}]]
    append_and_replay_silver_batches(
        warehouse, lambda wh: track_forecasts(wh, forecasts_df), batches
    )
    assert compact(warehouse.silver)
    track_forecasts(warehouse, forecasts_df).awaitTermination()
    tracking_rows = collect_sorted_rows(
        warehouse.forecast_tracking.read(), "family", "attainment", "exceeded"
    )
    assert tracking_rows == [("a", 1.25, True), ("b", None, True), ("c", 1.0, False)]


def create_forecasts_df(spark, *dates: date | None):
    forecast = {
        "family": "a",
        "series": "P",
        "issued_at": datetime(2020, 1, 1, tzinfo=UTC),
    }
    return create_input_df(
        spark,
        "issued_forecasts",
        [forecast | {"ds": day, "yhat": 1.0} for day in dates],
    )


def create_sales_df(spark, *dates: date | None, name: str | None = None):
    sale = {"productcode": "P", "productline": name, "sales": 1.0}
    return with_order_month(
        create_input_df(spark, "order_lines", [sale | {"orderdate": d} for d in dates])
    )


def test_tracking_skips_files_for_months_without_forecasts(spark, warehouse, tmp_path):
    month_start = DAY.replace(day=1)
    excluded_dates = [date(2024, 1, 31), date(2024, 3, 1), None] * 1000
    warehouse.silver.append(
        create_sales_df(spark, month_start, DAY, DAY, *excluded_dates)
    )
    with measured(spark, tmp_path) as metrics:
        track_forecasts(
            warehouse, create_forecasts_df(spark, DAY, DAY, None)
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.forecast_tracking.read(), "ds", "actual") == [
        (month_start, 3.0)
    ]
    assert 0 < metrics.read_rows < 100


def test_newly_forecast_month_includes_earlier_sales_from_another_writer(
    spark, warehouse
):
    silver = warehouse.silver
    earlier_sales_df = create_sales_df(spark, month(0), name="Kites")
    silver.open(earlier_sales_df.schema)
    replace(silver, name=f"{silver.name}_elsewhere").append(earlier_sales_df)
    track_forecasts(warehouse, create_forecasts_df(spark)).awaitTermination()
    assert warehouse.forecast_tracking.read().isEmpty()

    silver.append(create_sales_df(spark, month(0), name="Robots"))
    track_forecasts(warehouse, create_forecasts_df(spark, month(0))).awaitTermination()
    assert collect_sorted_rows(warehouse.forecast_tracking.read(), "ds", "actual") == [
        (month(0), 2.0)
    ]
