"""Tests for the five corpus pipeline stages, in isolation and end to end."""

import pytest

import corpus_pipeline
from tallyhouse.llm.queries import document_quality, source_mix
from tallyhouse.queries.inputs import read_input
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import sort_rows, generate_text, read_table_rows, write_corpus


@pytest.fixture
def odd_docs(spark, odd_corpus_dir):
    return read_input(spark, odd_corpus_dir, "documents")


@pytest.fixture
def after(spark, odd_docs, odd_corpus_dir):
    def run_stage(stage):
        result_df = stage(spark, odd_docs, odd_corpus_dir)
        assert result_df.columns == odd_docs.columns
        return result_df

    return run_stage


def test_filter_quality_keeps_passing_rows(spark, after, odd_docs, odd_corpus_dir):
    passing_ids = {
        row[0]
        for row in document_quality(spark, odd_corpus_dir).filter("kept").collect()
    }
    expected = [
        row for row in odd_docs.collect() if row.doc_id in passing_ids and row.text
    ]
    assert expected and collect_sorted_rows(
        after(corpus_pipeline.filter_quality)
    ) == sort_rows(expected)


def test_drop_shared_lines_modifies_only_affected_documents(after, odd_docs):
    input_rows = odd_docs.collect()
    output_rows = after(corpus_pipeline.drop_shared_lines).collect()
    expected = brute_force.find_shared_lines([row[:2] for row in input_rows])
    digests = [(row.doc_id, brute_force.sha256(row.text or "")) for row in output_rows]
    assert sort_rows(digests) == sort_rows((row[0], row[3]) for row in expected)
    changed_rows = [row for row in output_rows if row not in input_rows]
    assert len(changed_rows) == 10 and all(
        row.n_chars == len(row.text) for row in changed_rows
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(after, odd_docs):
    rows = set(odd_docs.collect())
    clusters = brute_force.find_near_duplicate_classes(
        {r[0]: r[1] for r in rows if r[0] is not None}
    )
    representative_ids = {None, *(component for *_, component in clusters)}
    expected = sort_rows(row for row in rows if row.doc_id in representative_ids)
    assert collect_sorted_rows(after(corpus_pipeline.drop_near_duplicates)) == expected


def test_drop_contaminated_matches_brute_force(after, odd_docs, odd_corpus_dir):
    rows = odd_docs.collect()
    benchmark_items = read_table_rows(odd_corpus_dir, "benchmark", "item_id", "text")
    contamination = brute_force.compute_contamination(
        [row[:2] for row in rows], benchmark_items
    )
    expected = sort_rows(
        row for row, result in zip(rows, contamination) if not result[-1]
    )
    assert collect_sorted_rows(after(corpus_pipeline.drop_contaminated)) == expected


def test_mix_sources_repeats_rows_as_planned(spark, after, odd_corpus_dir):
    plan = source_mix(spark, odd_corpus_dir).collect()
    expected = [
        (row.doc_id, epoch + 1, "extra") for row in plan for epoch in range(row.copies)
    ]
    mixed_df = after(corpus_pipeline.mix_sources)
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch", "copies") == sort_rows(
        expected
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = generate_text("footer", 60)
    item_text = generate_text("item", 20)
    clean_texts = [generate_text(seed, 100) for seed in range(12)]
    texts = [f"{text}\n{footer}" for text in clean_texts]
    texts += [
        "too short",
        clean_texts[0] + " more",
        f"{generate_text('leak', 100)} {item_text}",
    ]
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        "benchmark": [
            {"item_id": 1, "text": item_text},
            {"item_id": 2, "text": footer},
        ],
    }
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, tables))
    assert collect_sorted_rows(mixed_df, "doc_id", "text") == list(
        enumerate(clean_texts)
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
