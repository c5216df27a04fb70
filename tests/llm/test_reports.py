"""Compare each corpus report with a brute-force reference on typical, edge-case and empty data."""

import math
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pytest import approx
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tests.llm import brute_force
from tests.llm.building import sort_rows, read_table_rows


def read_document_texts(folder: str) -> list[tuple]:
    return read_table_rows(folder, "documents", "doc_id", "text")


def check_quality(rows, folder):
    expected = [
        (doc_id, *brute_force.compute_quality_signals(text))
        for doc_id, text in read_document_texts(folder)
    ]
    assert sort_rows(row[:7] for row in rows) == sort_rows(expected)
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in rows
    )


def check_toxicity(rows, folder):
    expected = [
        (doc_id, brute_force.held_out(doc_id, 4))
        for doc_id, _ in read_document_texts(folder)
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def check_near_duplicates(rows, folder):
    texts_by_id = {
        doc_id: text
        for doc_id, text in read_document_texts(folder)
        if doc_id is not None
    }
    null_id_texts = {
        text for doc_id, text in read_document_texts(folder) if doc_id is None
    }
    expected = [(None, len(brute_force.shingles(text)), None) for text in null_id_texts]
    assert sort_rows(rows) == sort_rows(
        expected + brute_force.find_near_duplicate_classes(texts_by_id)
    )


def check_links(rows, folder):
    check_near_duplicates([row[:3] for row in rows], folder)
    expected = brute_force.count_near_duplicates(
        {i: text for i, text in read_document_texts(folder) if i is not None}
    )
    assert all(row.n_links == expected[row.doc_id] for row in rows)


def check_language_model(rows, folder):
    expected = sort_rows(
        brute_force.compute_unigram_scores(read_document_texts(folder))
    )
    assert sort_rows(row[:6] for row in rows) == [
        (*row[:5], approx(row[5])) for row in expected
    ]
    assert all(-math.inf < row.score < 0 for row in rows)


def check_shared_lines(rows, folder):
    assert sort_rows(rows) == sort_rows(
        brute_force.find_shared_lines(read_document_texts(folder))
    )


def check_tokens(rows, folder):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, text in read_document_texts(folder):
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024))
    assert sort_rows(rows) == sort_rows(expected)


def check_personal_data(rows, folder):
    expected = [
        (doc_id, *brute_force.detect_pii(text))
        for doc_id, text in read_document_texts(folder)
    ]
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    assert all(row.spans.count(":") >= 2 * sum(row[1:5]) for row in rows)


def check_contamination(rows, folder):
    items = read_table_rows(folder, "benchmark", "item_id", "text")
    assert sort_rows(rows) == sort_rows(
        brute_force.compute_contamination(read_document_texts(folder), items)
    )


def check_mix(rows, folder):
    docs = read_table_rows(folder, "documents", "doc_id", "text", "source")
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(brute_force.words(text))
    expected = [
        (i, len(brute_force.words(text)), source_sizes[source])
        for i, text, source in docs
    ]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    for source, target in brute_force.compute_mix_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


CHECKS = {
    queries.document_quality: check_quality,
    queries.toxicity_scores: check_toxicity,
    queries.near_duplicate_classes: check_near_duplicates,
    queries.near_duplicate_links: check_links,
    queries.language_model_scores: check_language_model,
    queries.shared_lines: check_shared_lines,
    queries.document_tokens: check_tokens,
    queries.personal_data_spans: check_personal_data,
    queries.benchmark_contamination: check_contamination,
    queries.source_mix: check_mix,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected reports concurrently, since each barely uses one core."""
    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["report"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (report, folder): pool.submit(
            lambda report, path: report(spark, path).collect(),
            report,
            request.getfixturevalue(folder),
        )
        for report, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("report", CHECKS, ids=lambda report: report.__name__)
def test_report_matches_brute_force(request, results, report, folder):
    CHECKS[report](results[report, folder].result(), request.getfixturevalue(folder))
