"""Tests for per-class language models and toxicity scoring. The "toxic" words are made up."""

import numpy as np
from pytest import approx

from tallyhouse.llm import kneser_ney
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.building import collect_sorted_rows
from tests.llm.building import documents, generate_text, read_table_rows


def test_class_models_are_normalized_and_differ_only_on_significant_words():
    words = np.array([1, 2, 3, 4], dtype=np.uint64)
    word_counts = np.array([[200, 200], [0, 60], [1, 0], [99, 40]])
    contexts, tokens = np.array(
        [[1, 1, 1, 4, 2, 3, 4], [1, 2, 4, 3, 1, 1, 1]], dtype=np.uint64
    )
    bigram_counts = np.array(
        [[200, 200], [0, 60], [99, 40], [1, 0], [0, 60], [1, 0], [99, 40]]
    )
    models = kneser_ney.estimate(words, word_counts, contexts, tokens, bigram_counts)

    vocab_with_oov = np.append(words, np.uint64(99))
    for context in vocab_with_oov:
        assert models.probabilities(np.full(5, context), vocab_with_oov).sum(
            axis=0
        ) == approx(1)
    common_ratio, toxic_ratio, rare_ratio = (
        models.continuation[:3, 1] / models.continuation[:3, 0]
    )
    assert toxic_ratio > 1.5 * common_ratio and rare_ratio == approx(
        common_ratio, rel=0.02
    )


def test_holdout_auc_and_accuracy_exceed_thresholds(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    held_out = toxicity_scores(spark, medium_dir).filter("held_out").collect()
    rows = [row for row in held_out if row.doc_id in labels]
    clean_scores, toxic_scores = (
        np.array([r.score for r in rows if labels[r[0]] == c]) for c in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.85
    assert np.mean([row.predicted == labels[row.doc_id] for row in rows]) > 0.93


def test_model_fit_on_capped_sample_detects_toxic_words_at_any_position(spark):
    def generate_toxic_text(seed):
        return " zorblax ".join(generate_text((seed, part), 20) for part in range(3))

    docs_df = documents(
        spark,
        [
            generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 60)
            for n in range(400)
        ],
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    model = fit_toxicity(
        docs_df, labels_df, documents_per_class=80, bytes_per_class=20_000
    )
    assert len(kneser_ney.ClassModels(*model.tables.value).pairs) < 2 * 20_000 / 5

    texts = [
        generate_text("clean", 60),
        generate_text("late", 3000) + " Zorblax! ka" * 90,
        None,
        "",
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    clean_score, toxic_suffix_score, null_score, empty_score = (
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    )
    assert clean_score < 0.3 <= toxic_suffix_score and null_score == empty_score


def test_uninformative_labels_give_scores_near_base_rate(spark):
    docs_df = documents(spark, [generate_text(seed, 80) for seed in range(400)])
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    )
    scores = np.array(
        collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    )[:, 1]
    assert scores[::10].mean() < 0.3 and scores.mean() == approx(0.1, abs=0.05)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "int(NULL) AS toxic"))
    assert collect_sorted_rows(score_toxicity(docs_df, model), "score") == [
        (0.5,),
        (0.5,),
    ]
