"""Tests for incrementally loading new files into an existing warehouse."""

import pytest

from tallyhouse.plans import incremental
from tallyhouse.plans.full_run import layer_totals, run_etl
from tallyhouse.plans.incremental import load_new_files
from tallyhouse.plans.maintenance import compact
from tallyhouse.sources.table import Table
from tests.building import get_parquet_mtimes, collect_sorted_rows, write_csv

SUB_CENT_ORDER_LINE = {
    "productline": "Kites",
    "orderdate": "2/1/2024 0:00",
    "sales": 0.004,
    "quantityordered": 1,
}


@pytest.fixture
def inbox(warehouse, tmp_path):
    write_csv(tmp_path / "in" / "first.csv", [SUB_CENT_ORDER_LINE])
    run_etl(warehouse, str(tmp_path / "in"))
    return tmp_path / "in"


def test_loads_only_new_files_and_rounds_totals_once(warehouse, inbox):
    write_csv(inbox / "sent again {1}.csv", [SUB_CENT_ORDER_LINE])
    write_csv(inbox / "header only.csv", [])
    assert load_new_files(warehouse, str(inbox), files_per_load=1) == 2
    assert collect_sorted_rows(layer_totals(warehouse)) == [
        ("Kites", 2024, 2, 2, 0.01, 2, 0.01, 2)
    ]

    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert load_new_files(warehouse, str(inbox)) == 0
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_load_resumes_after_interruption_at_any_step(warehouse, inbox, monkeypatch):
    write_csv(inbox / "second.csv", [SUB_CENT_ORDER_LINE, {"sales": 7}])

    def interrupt(*_):
        raise KeyboardInterrupt

    def append_and_interrupt(*args, append=Table.append):
        interrupt(append(*args))

    failure_points = [(Table, "append", append_and_interrupt)] * 2
    failure_points += [
        (incremental, step, interrupt) for step in ("refresh_gold", "publish_features")
    ]
    for failure_point in failure_points:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(*failure_point)
            load_new_files(warehouse, str(inbox))
    assert compact(warehouse.silver)
    assert load_new_files(warehouse, str(inbox)) == 1
    assert warehouse.bronze_table.read().count() == 3
    assert collect_sorted_rows(layer_totals(warehouse)) == [
        (None, None, None, 1, 7.0, 0, 7.0, 0),
        ("Kites", 2024, 2, 2, 0.01, 2, 0.01, 2),
    ]


def test_incremental_load_requires_initial_full_load(warehouse, tmp_path):
    with pytest.raises(ValueError, match="full load first"):
        load_new_files(warehouse, str(tmp_path))
