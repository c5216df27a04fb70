"""Toxicity scoring with Kneser-Ney language models of toxic and non-toxic text."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    exp,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from tallyhouse.llm import kneser_ney, words
from tallyhouse.llm.bigrams import get_contexts, hash_bigrams, tokenize
from tallyhouse.llm.expressions import or_empty
from tallyhouse.llm.shingles import shingle_set
from tallyhouse.operators.ranking import with_running_sums
from tallyhouse.session import materialized, scratch_copy

DOCUMENTS_PER_CLASS = 10_000
BYTES_PER_CLASS = 8_000_000
# Longer words are split into a stem and a suffix, so rare inflections share counts.
STEM_BYTES = 5
# Calibrate on out-of-fold scores, since a model is overconfident on its own training data.
CALIBRATION_FOLDS = 4

_DEDUP_SHINGLE_WIDTH = 5
_NEWTON_STEPS = 100


class ToxicityModel(NamedTuple):
    """Both language models, the median non-toxic log-ratio, and the calibration coefficients."""

    tables: Broadcast
    usual_ratio: float
    intercept: float
    slope: float


class _NgramCounts(NamedTuple):
    """N-gram hashes and their document frequencies by fold and class."""

    hashes: list[np.ndarray]
    n_documents: np.ndarray

    def within(self, folds: Sequence[int]) -> list[np.ndarray]:
        counts = sum(self.n_documents[:, fold] for fold in folds)
        is_observed = counts.any(axis=1)
        return [column[is_observed] for column in (*self.hashes, counts)]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = DOCUMENTS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit on a seeded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Each class contributes at most ``documents_per_class`` whole texts and ``bytes_per_class``
    bytes. This bounds the broadcast model, which takes at most 40 bytes per sampled token.
    Null labels and null ids are ignored, and conflicting labels resolve to toxic. Without labels
    every text scores 0.5; with uninformative labels every text scores the toxic base rate.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialized(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    n_labelled = dict(doc_labels.groupBy("toxic").count().collect())

    with scratch_copy(
        _sample_training_texts(docs, doc_labels, documents_per_class, bytes_per_class)
    ) as sample:
        unigrams, bigrams = _count_ngrams(sample)

        def fit_models(holdout_fold: int | None = None) -> Broadcast:
            folds = [fold for fold in range(CALIBRATION_FOLDS) if fold != holdout_fold]
            models = kneser_ney.estimate(
                *unigrams.within(folds), *bigrams.within(folds)
            )
            return docs.sparkSession.sparkContext.broadcast(tuple(models))

        def score_holdout(fold: int) -> pa.Table:
            tables = fit_models(holdout_fold=fold)
            holdout = sample.filter(col("fold") == fold)
            scored = holdout.select("toxic", _log_likelihoods(tables).alias("compared"))
            result = scored.select(
                "toxic", "compared.log_ratio", "compared.n_tokens"
            ).toArrow()
            tables.destroy()
            return result

        cv_scores = pa.concat_tables(map(score_holdout, range(CALIBRATION_FOLDS)))

    cv_scores = cv_scores.sort_by(
        [(name, "ascending") for name in cv_scores.column_names]
    )
    toxic, log_ratios, n_tokens = (column.to_numpy() for column in cv_scores.columns)
    baseline_ratio = 0.0 if toxic.all() else float(np.median(log_ratios[toxic == 0]))
    margins = (log_ratios - baseline_ratio) * np.sqrt(n_tokens)
    class_counts = np.array([n_labelled.get(0, 0), n_labelled.get(1, 0)])
    return ToxicityModel(
        fit_models(), baseline_ratio, *_calibrate(margins, toxic, class_counts)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, both per-token log-likelihoods, ``log_ratio`` and ``score``.

    The score (0 to 1) estimates the probability of a toxic label, based only on the full text.
    The standard error of a mean shrinks with the square root of the token count, so the same
    log-ratio carries more weight in a longer text.

    Null or empty text is scored as just the end token. Duplicate rows and null ids are preserved;
    empty input returns no rows. Requires no shuffle.
    """
    margin = (col("log_ratio") - model.usual_ratio) * sqrt("n_tokens")
    log_odds = model.intercept + model.slope * margin
    scored = docs.select("doc_id", _log_likelihoods(model.tables).alias("compared"))
    return scored.select("doc_id", "compared.*").withColumn(
        "score", 1 / (1 + exp(-log_odds))
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Sample texts per class, deduplicated by minimum shingle, which near-duplicates often share."""
    sample_key = xxhash64("doc_id")
    non_toxic, toxic = (
        labels.filter(col("toxic") == label).orderBy(sample_key).limit(max_docs)
        for label in (0, 1)
    )
    size = octet_length(or_empty("text")) + 1
    min_shingle = get(shingle_set("text", _DEDUP_SHINGLE_WIDTH)["shingles"], 0).alias(
        "family"
    )
    candidates = materialized(
        docs.select("doc_id", "text")
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .filter(size <= max_bytes)
        .select(
            "toxic", "text", sample_key.alias("draw"), size.alias("size"), min_shingle
        )
        .withColumn("number", monotonically_increasing_id())
    )
    first_row = F.min(struct("draw", "size", "number")).alias("first")
    deduplicated = (
        candidates.groupBy("toxic", "family").agg(first_row).select("toxic", "first.*")
    )
    running_sizes = with_running_sums(
        deduplicated, ["size"], ["draw", "size"], ["toxic"]
    )
    selected = running_sizes.filter(col("running_size") <= max_bytes)
    fold = pmod(xxhash64("family"), lit(CALIBRATION_FOLDS)).alias("fold")
    return candidates.join(selected.select("number"), "number", "left_semi").select(
        "toxic", "text", fold
    )


def _count_ngrams(sample: DataFrame) -> tuple[_NgramCounts, _NgramCounts]:
    """Return the unigram and bigram document frequencies of the sample."""
    field_types = dict.fromkeys(["words", "contexts", "tokens"], "array<bigint>")
    fold_class_id = (2 * col("fold") + col("toxic")).alias("part")
    count_exprs = [
        count_if(col("part") == p).cast("int") for p in range(2 * CALIBRATION_FOLDS)
    ]

    def count_by(ngrams: DataFrame, *keys: str) -> _NgramCounts:
        exploded = ngrams.select("part", inline(arrays_zip(*keys)))
        table = exploded.groupBy(*keys).agg(*count_exprs).toArrow()
        n_documents = np.stack(
            [column.to_numpy() for column in table.columns[len(keys) :]], axis=1
        )
        hashes = [table[key].to_numpy().view(np.uint64) for key in keys]
        return _NgramCounts(hashes, n_documents.reshape(-1, CALIBRATION_FOLDS, 2))

    extracted = sample.select(
        fold_class_id,
        words.map_text_chunks("text", _extract_ngrams, field_types).alias("held"),
    )
    with scratch_copy(extracted.select("part", "held.*")) as ngrams:
        return count_by(ngrams, "words"), count_by(ngrams, "contexts", "tokens")


def _extract_ngrams(texts: pa.Array) -> dict[str, pa.Array]:
    """Return each text's distinct unigrams and bigrams, so repeats within a text count once."""
    tokens, n_tokens = tokenize(texts, words.STRIP_PUNCTUATION_TABLE, STEM_BYTES)
    contexts = get_contexts(tokens)
    row_ids = words.group_indices(n_tokens)

    def deduplicate_per_text(keys: np.ndarray, values: np.ndarray) -> pa.Array:
        indices = np.sort(
            np.unique(keys + row_ids.view(np.uint64), return_index=True)[1]
        )
        return words.to_list_array(
            values[indices], np.bincount(row_ids[indices], minlength=len(texts))
        )

    bigrams = hash_bigrams(contexts, tokens)
    return {
        "words": deduplicate_per_text(tokens, tokens),
        "contexts": deduplicate_per_text(bigrams, contexts),
        "tokens": deduplicate_per_text(bigrams, tokens),
    }


def _log_likelihoods(tables: Broadcast) -> Column:
    loglik_types = dict.fromkeys(
        ["ordinary_loglik", "toxic_loglik", "log_ratio"], "double"
    )
    field_types = {"n_tokens": "bigint"} | loglik_types

    def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        tokens, n_tokens = tokenize(texts, words.STRIP_PUNCTUATION_TABLE, STEM_BYTES)
        models = kneser_ney.ClassModels(*tables.value)
        non_toxic, toxic = models.mean_log_likelihoods(tokens, n_tokens).T
        return dict(zip(field_types, (n_tokens, non_toxic, toxic, toxic - non_toxic)))

    return words.map_text_chunks("text", score_texts, field_types)


def _calibrate(
    margins: np.ndarray, toxic: np.ndarray, n_labelled: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting the classes to their proportions in the full label set.

    The slope is zero unless both classes were sampled and the toxic class has higher margins.
    """
    n_sampled = np.bincount(toxic, minlength=2)
    prior_coefs = float(np.log((n_labelled[1] + 1) / (n_labelled[0] + 1))), 0.0
    if not n_sampled.all():
        return prior_coefs
    weights = (n_labelled / n_sampled)[toxic]
    targets = np.where(toxic == 1, 1 - 1 / (n_sampled[1] + 2), 1 / (n_sampled[0] + 2))
    design = np.stack([np.ones(len(toxic)), margins], axis=1)

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T @ (design * (weights * probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (weights * (targets - probs)))[0]
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return (float(coefs[0]), float(coefs[1])) if coefs[1] > 0 else prior_coefs
