"""Tests for failure and recovery of the full pipeline, from CSV files to models."""

from dataclasses import replace
from pathlib import Path

import pytest

from tallyhouse.plans import full_run
from tallyhouse.plans.full_run import STAGE_INPUTS, FullRun
from tests.building import collect_sorted_rows, write_csv


@pytest.fixture
def run(warehouse, tmp_path) -> FullRun:
    rows = [
        {
            "productline": name,
            "orderdate": f"{month}/1/2024 0:00",
            "sales": 9,
            "quantityordered": 2,
        }
        for name, month in [
            ("Kites", 1),
            ("Kites", 3),
            ("Kites", 3),
            ("Robots", 1),
            ("", 1),
        ]
    ]
    return FullRun(warehouse, write_csv(tmp_path / "in" / "orders.csv", rows), "first")


def test_stage_requires_completed_upstream_stage(run):
    with pytest.raises(RuntimeError, match="needs bronze"):
        run.run_stage("silver")
    with pytest.raises(RuntimeError, match="unfinished stages"):
        run.summary()


def test_failed_run_raises_and_resumes_from_failed_stage(run, monkeypatch):
    def fail_mid_write(warehouse, _):
        Path(warehouse.features).mkdir()
        # Simulate a partial file left by a crashed writer.
        Path(warehouse.features, "part-0.parquet").write_text("PAR1")
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stage features"):
        patch.setattr(full_run, "build_features", fail_mid_write)
        run.run()
    with pytest.raises(RuntimeError, match="needs features"):
        run.run_stage("smoothing")

    run.warehouse.silver.unregister()
    assert run.run() == ["features", "smoothing", "trend_seasonality"]
    assert run.run() == []
    assert collect_sorted_rows(run.summary()) == [
        ("bronze", 5, None),
        ("features", 4, 10),
        ("gold", 4, 10),
        ("silver", 5, 10),
        ("smoothing", 2, None),
        ("sql_scan", 5, 10),
        ("trend_seasonality", 2, None),
    ]


def test_new_run_id_or_stage_rerun_invalidates_previous_outputs(run):
    run.run(["bronze", "silver", "gold"])
    assert not any(map(replace(run, run_id="second").is_finished, STAGE_INPUTS))
    run.run_stage("bronze")
    assert list(filter(run.is_finished, STAGE_INPUTS)) == ["bronze"]
