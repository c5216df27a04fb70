"""Tests for incremental line deduplication and the multi-level sorted runs that store counts."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.line_dedup import count_lines, dedup_batch, hash_lines, strip_lines
from tallyhouse.llm.line_runs import LineRuns
from tests.building import get_physical_plan, collect_sorted_rows
from tests.llm.building import documents


def counts(spark, *texts):
    return count_lines(hash_lines(documents(spark, texts)))


def test_counts_accumulate_across_batches_compactions_and_restarts(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), min_documents=3, fan_in=2)
    level_history = []
    for day, text in enumerate(
        ["menu\nmenu\na", "MENU \ntwice", "b\ntwice", "c\nmenu"]
    ):
        runs.add(f"day {day}", counts(spark, text))
        level_history.append(runs.runs_per_level)
    assert level_history == [[1], [0, 1], [1, 1], [0, 0, 1]]
    [run_dir] = Path(tmp_path, "runs").iterdir()
    for part_file in run_dir.glob("*.parquet"):
        hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)

    reopened_runs = LineRuns(spark, str(tmp_path), min_documents=3)
    reopened_runs.add("day 2", counts(spark, "b\ntwice"))
    new_docs_df = documents(spark, ["Menu\ntwice\n\nmenu"])
    stripped_df = strip_lines(
        new_docs_df, hash_lines(new_docs_df), reopened_runs.frequent()
    )
    assert collect_sorted_rows(stripped_df, "n_lines", "n_dropped", "text") == [
        (4, 2, "twice\n")
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(stripped_df))


def test_add_skips_lines_that_are_already_frequent(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), min_documents=2)
    runs.add("first", counts(spark, "menu", "menu"))
    runs.add("second", counts(spark, "menu\nnews"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/runs/*"), "n_documents"
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="up to 2 documents"):
        LineRuns(spark, str(tmp_path), min_documents=5)


def test_failed_batch_leaves_runs_unchanged(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), min_documents=1)
    with pytest.raises(Exception, match="disk lost"):
        runs.add("first", counts(spark, "a").where("raise_error('disk lost') IS NULL"))
    assert runs.frequent().isEmpty()
    runs.add("first", counts(spark, "a"))
    assert LineRuns(spark, str(tmp_path), min_documents=1).frequent().count() == 1


def test_dedup_batch_removes_lines_by_cumulative_frequency(spark, tmp_path):
    def process_batch(batch_id, *texts):
        runs = LineRuns(spark, str(tmp_path), min_documents=3, fan_in=2)
        return dedup_batch(runs, batch_id, documents(spark, texts))

    first_df, replayed_df = (
        process_batch("monday", "menu\na", "menu\nb") for _ in range(2)
    )
    second_df = process_batch("tuesday", "c\nMenu", None)
    assert (
        collect_sorted_rows(first_df, "text")
        == collect_sorted_rows(replayed_df, "text")
        == [("menu\na",), ("menu\nb",)]
    )
    assert collect_sorted_rows(second_df, "doc_id", "text", "n_chars") == [
        (0, "c", 1),
        (1, None, None),
    ]
