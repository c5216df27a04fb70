"""End-to-end tests for the CLI."""

from datetime import UTC, datetime

import pytest

from tallyhouse import cli
from tests.building import month, collect_sorted_rows, write_csv
from tests.odd_tables import write_tables

ORDERS = [
    {
        "ordernumber": t,
        "orderlinenumber": 1,
        "productline": "Kites",
        "productcode": "K1",
    }
    | {"orderdate": f"{month(t):%m/%d/%Y} 0:00", "sales": 100 + 10 * t}
    for t in range(4)
]


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    """Return a CLI runner that unregisters catalog tables first to simulate a new process."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_cli(*args: object) -> None:
        for table in warehouse.stored_tables():
            table.unregister()
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--namespace",
            warehouse.namespace,
        ]
        cli.main([*warehouse_args, *map(str, args)])

    return run_cli


@pytest.fixture
def select(spark, warehouse, run, tmp_path):
    def query_table(columns: str, table: str) -> list[tuple]:
        statement = f"SELECT {columns} FROM IDENTIFIER(:name)"
        qualified_name = f"{warehouse.namespace}.{table}"
        run(
            "sql",
            statement,
            "--param",
            "name",
            qualified_name,
            "--output",
            tmp_path / "out",
        )
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))

    return query_table


def test_individual_jobs_build_forecasts_from_csv(run, select, tmp_path):
    run("extract", write_csv(tmp_path / "in" / "a.csv", ORDERS))
    for command in ("transform", "gold", "features", "cube", "train", "roll-forward"):
        run(command)
    run("forecast", "--horizon", 1)
    assert select("DISTINCT series, yhat", "productline_forecasts") == [("Kites", 140)]
    assert select("count(yhat_lower)", "productline_forecast_bands") == [(2,)]
    run("train", "--per", "productcode", "--family", "smoothing")
    assert select("family, series", "productcode_models") == [("smoothing", "K1")]


def test_reports_and_scores_use_loaded_warehouse(spark, run, select, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", ORDERS[:3])
    run("etl", tmp_path / "in")
    write_csv(tmp_path / "in" / "b.csv", ORDERS[3:])
    run("load-new", tmp_path / "in")
    run("report")
    run("report", "top_product_categories")
    assert select("productline, total_sales", "top_product_categories") == [
        ("Kites", 460)
    ]
    assert select("max(month_change)", "monthly_sales_trend") == [(10,)]
    assert select("DISTINCT row_count", "data_quality_report") == [(4,)]

    period_args = ["--base", month(0), month(1), "--period", month(2), month(3)]
    run("bridge", *period_args, "--output", tmp_path / "bridge")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bridge")), "volume_effect"
    ) == [(40,)]
    run("issue")
    run("score")
    assert select("DISTINCT n_obs", "productline_models") == [(4,)]


def test_full_run_and_maintenance_commands(
    spark, warehouse, run, select, tmp_path, capsys
):
    def sum_feature_sales() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(warehouse.features).selectExpr("sum(monthly_sales)")
        )

    csv_path = write_csv(tmp_path / "in" / "a.csv", ORDERS)
    run("audit-files", csv_path)
    run("run", csv_path, "--run-id", "first")
    assert (
        "header_ok" in (stdout := capsys.readouterr().out)
        and "trend_seasonality" in stdout
    )

    deletion = {"change_id": 1, "changed_at": datetime.now(UTC), "is_delete": True}
    change_feed = {
        "line_corrections": [deletion | {"ordernumber": 0, "orderlinenumber": 1}]
    }
    run(
        "merge",
        f"{write_tables(tmp_path / 'feed', change_feed)}/line_corrections.parquet",
    )
    assert (
        select("sum(total_sales)", "sales_gold")
        == select("sum(SALES)", "sales")
        == [(360,)]
    )
    assert sum_feature_sales() == [(360,)]

    run("backfill", month(0), month(1))
    assert select("sum(total_sales)", "sales_gold") == sum_feature_sales() == [(460,)]
    run("compact")
    run("zorder", tmp_path / "clustered")
    assert spark.read.parquet(str(tmp_path / "clustered")).count() == len(ORDERS)


def test_streaming_propagates_new_files_to_gold(run, select, tmp_path):
    for n_files, file_name in enumerate(["a.csv", "b.csv"], start=1):
        write_csv(tmp_path / "in" / file_name, ORDERS)
        run("stream", tmp_path / "in", "--gold")
        run("compact")
        assert select("sum(sales)", "sales") == [(460 * n_files,)]
        assert select("sum(total_sales)", "sales_gold") == [(460 * n_files,)]


def test_predefined_query_runs_by_name(run, select, odd_dir, capsys):
    run("query", "gold_monthly_sales", odd_dir)
    run("query", "word_count", odd_dir)
    assert "occurrences" in capsys.readouterr().out and select("year", "sales_gold")
