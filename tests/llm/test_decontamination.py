"""Tests for winnowing-based contamination detection against an exhaustive n-gram lookup."""

import random

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import find_contamination
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import documents, generate_text


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_matches_13_grams_at_any_offset_but_not_12_grams(spark):
    item_words = generate_text("item", 60).split()
    slices = [(start, length) for start in range(48) for length in (12, 13)]
    texts = [
        f"{'pad ' * start}{' '.join(item_words[start : start + n])} end"
        for start, n in slices
    ]
    result_df = find_contamination(
        documents(spark, texts), items(spark, [" ".join(item_words)])
    )
    expected = [[(start, start + 13)] * (length == 13) for start, length in slices]
    assert collect_sorted_rows(result_df, "key.doc_id", "spans") == list(
        enumerate(expected)
    )


def test_matches_brute_force_with_tied_fingerprints_short_items_and_saturated_bitmap(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 64)
    rng = random.Random(0)
    texts, benchmark_texts = (
        [
            " ".join(rng.choices("aab", k=rng.randint(*length_range)))
            for _ in range(count)
        ]
        for count, length_range in [(200, (0, 120)), (25, (7, 30))]
    )
    result_df = find_contamination(
        documents(spark, texts), items(spark, benchmark_texts)
    )
    expected = brute_force.compute_contamination(
        list(enumerate(texts)), list(enumerate(benchmark_texts))
    )
    counts_df = result_df.selectExpr("key.doc_id", "n_words", "n_hit", "size(item_ids)")
    assert collect_sorted_rows(counts_df) == [row[:4] for row in expected]
