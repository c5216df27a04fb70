"""Tests for the Pitman-Yor language model and its Chinese restaurant process sampler."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tallyhouse.llm import seating
from tallyhouse.llm.perplexity import score_texts
from tallyhouse.llm.pitman_yor import Prior, train
from tallyhouse.llm.seating import sample_table_counts
from tests.building import collect_sorted_rows
from tests.llm.building import documents

VOCABULARY = list("abcdefgh")


def chain_text(seed: int) -> str:
    """Generate text from a Markov chain that moves to the next letter with probability 0.9."""
    rng, states = random.Random(seed), [0]
    for _ in range(40):
        states.append((states[-1] + rng.choice([1] * 9 + [3])) % len(VOCABULARY))
    return " ".join(VOCABULARY[state] for state in states)


def enumerate_seating_arrangements(n_customers: int) -> list[list[int]]:
    """Return the table sizes for every seating arrangement (set partition) of the customers."""
    if n_customers == 1:
        return [[1]]
    return [
        [*sizes[:table], sum(sizes[table : table + 1]) + 1, *sizes[table + 1 :]]
        for sizes in enumerate_seating_arrangements(n_customers - 1)
        for table in range(len(sizes) + 1)
    ]


def test_sampled_table_counts_match_exact_distribution():
    discount = 0.6
    new_table_weight = 0.9
    weights = np.zeros(7)
    for sizes in enumerate_seating_arrangements(6):
        existing_table_weight = math.prod(
            seat - discount for size in sizes for seat in range(1, size)
        )
        weights[len(sizes)] += new_table_weight ** len(sizes) * existing_table_weight
    ones = np.ones(100_000, dtype=np.int64)
    samples = sample_table_counts(
        6 * ones, new_table_weight * ones, discount, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == approx(
        weights / weights.sum(), abs=0.005
    )


@pytest.mark.parametrize("appeal", [0.01, 5.0, 150.0, 1e5])
def test_large_count_approximation_matches_exact_sampler(monkeypatch, appeal):
    args = np.full(5000, 300), np.full(5000, appeal), 0.8, np.random.default_rng(0)
    asymptotic_mean = sample_table_counts(*args).mean()
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 300)
    assert asymptotic_mean == approx(sample_table_counts(*args).mean(), rel=0.03)


def test_score_matches_predictive_formula_without_repeated_tokens(spark):
    prior = Prior(discount=0.5, strength=2.0, parent_discount=0.25, parent_strength=1.0)
    model = train(documents(spark, ["a B"]), prior, burn_in=0, samples=2)
    p_unknown = (1 + 0.25 * 3) / 4 / (1 + 3)
    p_unigram = 0.75 / (1 + 3) + p_unknown
    p_bigram = (0.5 + 2.5 * p_unigram) / 3
    expected = [
        p_bigram**3,
        p_bigram * (2.5 * p_unknown / 3) * p_unigram,
        2.5 * p_unigram / 3,
    ]
    scores_df = score_texts(documents(spark, ["A b", "a z", None]), model, waves=1)
    assert [
        10**score for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == approx(expected)


def test_sharded_model_learns_word_order_regardless_of_partitioning(spark):
    train_df = documents(spark, map(chain_text, range(300)))
    held_out_texts = [chain_text(seed) for seed in range(300, 330)]
    test_df = documents(spark, held_out_texts + [text[::-1] for text in held_out_texts])
    scores_df, repartitioned_scores_df = (
        score_texts(test_df, train(df, burn_in=1, samples=2, shard_bytes=5000), waves)
        for df, waves in [(train_df.coalesce(1), 1), (train_df.repartition(5), 2)]
    )
    assert collect_sorted_rows(scores_df) == [
        approx(row) for row in collect_sorted_rows(repartitioned_scores_df)
    ]

    mean_gains = Counter()
    for row in scores_df.collect():
        mean_gains[row.doc_id < 30] += (row.score - row.base_score) / row.n_tokens / 30
    assert mean_gains[True] > 0.6 and mean_gains[False] < -1
    min_perplexity = 2 ** -(0.9 * math.log2(0.9) + 0.1 * math.log2(0.1))
    assert (
        scores_df.filter("doc_id < 30").groupBy().avg("perplexity").first()[0]
        > min_perplexity
    )
