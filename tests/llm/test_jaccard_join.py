"""Tests for the count-vector tree, connected components and Jaccard join against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard_join, link_counts
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.count_tree import CountTree, merge_similar
from tallyhouse.llm.jaccard_join import (
    cluster_with_link_counts,
    cluster_near_duplicates,
)
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import documents, generate_text


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.frozensets(st.integers(-6, 6), min_size=1), min_size=1, max_size=90))
def test_merge_similar_matches_brute_force(sets):
    arrays = [np.array(sorted(tokens)) * 12 for tokens in sets]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b) for a, b in pairs if brute_force.is_near_duplicate(sets[a], sets[b])
    ]
    expected = brute_force.find_connected_components(range(len(sets)), edges)
    assert merge_similar(arrays, np.arange(len(sets)), 80).tolist() == list(
        expected.values()
    )


def test_count_tree_bound_prunes_unrelated_sets():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(1 << 62, size=100)) for _ in range(300)]
    tree = CountTree([*sets, sets[0][5:]])
    assert sorted(tree.search(0, 80, np.ones(301, dtype=bool))) == [0, 300]


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (70, 70),
        (50, 99),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(components_df.collect()) == {
        node: label for node, label in expected.items() if node != label
    }


def test_clusters_match_brute_force_near_threshold_and_across_tiles(spark):
    rng = random.Random(0)
    shared_passage = generate_text("passage", 60)
    sliding_words = generate_text("drift", 400).split()
    texts = [
        apply_random_edits(generate_text(n % 3, 90), rng, rng.choice([1, 1, 2, 3]))
        for n in range(120)
    ]
    texts += [
        f"{generate_text(n, rng.randrange(25))} {shared_passage}" for n in range(10, 50)
    ]
    texts += [
        " ".join(sliding_words[start : start + 94])
        for start in [*range(0, 100, 10), 101, 111]
    ]
    texts += [
        generate_text("tie", 104),
        generate_text("tie", 84),
        generate_text("miss", 104),
        generate_text("miss", 83),
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(documents(spark, texts), sets_per_tile=5)
    expected = brute_force.find_near_duplicate_classes(dict(enumerate(texts)))
    assert (
        collect_sorted_rows(clusters_df, "key.doc_id", "n_shingles", "component_id")
        == expected
    )
    assert 20 < len({component for *_, component in expected}) < 120


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_cell_size(
    spark, monkeypatch
):
    rng = random.Random(1)
    cell_sizes = []
    original_links = jaccard_join._links

    def spy_links(cells_df, *args):
        cell_counts_df = cells_df.groupBy(
            "neighbourhood", "probe_tile", "index_tile"
        ).count()
        cell_sizes.extend(row["count"] for row in cell_counts_df.collect())
        return original_links(cells_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    texts = [
        apply_random_edits(generate_text("hot", 150), rng, 1) + f" own{n}"
        for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts + texts[:1] * 1000))
    assert collect_sorted_rows(clusters_df.groupBy("component_id").count()) == [
        (0, 4000)
    ]
    assert sum(cell_sizes) < 3 * 3000 and max(cell_sizes) < 500


def test_link_counts_match_brute_force_across_similarity_levels(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(n % 2, 120), rng, rng.choice([0, 1, 1, 2, 3]))
        for n in range(90)
    ]
    texts += [
        *texts[:20],
        generate_text("tie", 104),
        generate_text("tie", 84),
        generate_text("alone", 50),
        "",
        "",
        None,
    ]
    link_counts_df = cluster_with_link_counts(documents(spark, texts), sets_per_tile=7)
    expected = brute_force.count_near_duplicates(dict(enumerate(texts)))
    assert collect_sorted_rows(link_counts_df, "key.doc_id", "n_links") == [
        (n, expected[n]) for n in range(116)
    ]
    assert len(set(expected.values())) > 10


def test_link_counts_skip_search_for_highly_similar_documents(spark, monkeypatch):
    searched_row_counts = []
    original_search_cells = link_counts.search_cells

    def spy_search_cells(cells_df, *args):
        searched_row_counts.append(cells_df.count())
        return original_search_cells(cells_df, *args)

    monkeypatch.setattr(link_counts, "search_cells", spy_search_cells)
    link_counts_df = cluster_with_link_counts(
        documents(spark, [f"{generate_text('hot', 80)} own{n}" for n in range(1000)])
    )
    assert collect_sorted_rows(link_counts_df.groupBy("n_links").count()) == [
        (999, 1000)
    ]
    assert searched_row_counts == [0]


def test_doc_id_with_conflicting_texts_is_not_clustered(spark):
    rows = [
        {"doc_id": 1, "text": "a b"},
        {"doc_id": 1, "text": "c"},
        {"doc_id": 2, "text": "a b"},
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(clusters_df, "key.doc_id", "component_id") == [
        (1, None),
        (1, None),
        (2, 2),
    ]
