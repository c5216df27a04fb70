"""Two interpolated Kneser-Ney bigram models that pool the counts of rare n-grams.

Independently fitted models would disagree on every word that appears in only one class by chance,
and that noise outweighs the few informative words. An n-gram therefore uses class-specific counts
only to the extent that its document frequencies show a real difference. Otherwise both classes use
the pooled count. Backoff always uses the pooled discounts.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.bigrams import get_contexts, hash_bigrams
from tallyhouse.llm.words import group_offsets, lookup_sorted

DISCOUNT = 0.75
# Prior probabilities that a word's or a bigram's frequency differs between the classes.
INFORMATIVE_WORD_PRIOR = 1e-2
INFORMATIVE_BIGRAM_PRIOR = 1e-4


class ClassModels(NamedTuple):
    """Lookup tables with one column per class. The last row of each is for unseen n-grams."""

    words: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    direct: np.ndarray

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each token given its context."""
        direct = self.direct[
            _lookup_indices(self.pairs, hash_bigrams(contexts, tokens))
        ]
        context_idx, token_idx = np.split(
            _lookup_indices(self.words, np.concatenate([contexts, tokens])), 2
        )
        return direct + self.backoff[context_idx] * self.continuation[token_idx]

    def mean_log_likelihoods(
        self, tokens: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Return each text's mean natural log-likelihood per token under each class."""
        log_probs = np.log(
            self.probabilities(get_contexts(tokens), tokens), dtype=np.float64
        )
        return (
            np.add.reduceat(log_probs, group_offsets(n_tokens)[:-1]) / n_tokens[:, None]
        )


def estimate(
    words: np.ndarray,
    word_counts: np.ndarray,
    contexts: np.ndarray,
    tokens: np.ndarray,
    bigram_counts: np.ndarray,
) -> ClassModels:
    """Estimate both models from the per-class document frequencies of words and bigrams."""
    order = np.argsort(words)
    words, word_counts = words[order], word_counts[order]
    context_idx = _lookup_indices(words, contexts)
    token_idx = _lookup_indices(words, tokens)
    class_proportions = (bigram_counts.sum(axis=0) + 1) / (bigram_counts.sum() + 2)

    word_posterior = _informative_posterior(
        word_counts, class_proportions, INFORMATIVE_WORD_PRIOR
    )
    bigram_posterior = np.maximum(
        _informative_posterior(
            bigram_counts, class_proportions, INFORMATIVE_BIGRAM_PRIOR
        ),
        word_posterior[token_idx],
    )

    n_contexts = np.bincount(token_idx, minlength=len(words))
    lower_order = _blend_class_counts(
        n_contexts - DISCOUNT, word_counts, word_posterior, class_proportions
    )
    lower_order = np.vstack([lower_order, [0, 0]]) + DISCOUNT

    higher_order = _blend_class_counts(
        bigram_counts.sum(axis=1) - DISCOUNT,
        bigram_counts,
        bigram_posterior,
        class_proportions,
    )
    backoff_mass = DISCOUNT * np.bincount(context_idx, minlength=len(words))[:, None]
    totals = backoff_mass + np.stack(
        [
            np.bincount(context_idx, class_counts, len(words))
            for class_counts in higher_order.T
        ],
        axis=1,
    )

    bigram_hashes = hash_bigrams(contexts, tokens)
    order = np.argsort(bigram_hashes)
    return ClassModels(
        words=words,
        continuation=(lower_order / lower_order.sum(axis=0)).astype(np.float32),
        backoff=np.vstack([backoff_mass / totals, [1, 1]], dtype=np.float32),
        pairs=bigram_hashes[order],
        direct=np.vstack(
            [(higher_order / totals[context_idx])[order], [0, 0]], dtype=np.float32
        ),
    )


def _informative_posterior(
    counts: np.ndarray, class_proportions: np.ndarray, prior: float
) -> np.ndarray:
    """Return the posterior probability that an n-gram's counts don't follow ``class_proportions``.

    The alternative hypothesis puts a uniform prior on the split between the classes.
    """
    totals = counts.sum(axis=1)
    log_factorial = np.concatenate(
        [[0], np.log(np.arange(1, totals.max(initial=0) + 2)).cumsum()]
    )
    alt_log_likelihood = log_factorial[counts].sum(axis=1) - log_factorial[totals + 1]
    log_odds = (
        np.log(prior / (1 - prior))
        + alt_log_likelihood
        - counts @ np.log(class_proportions)
    )
    return (1 + np.tanh(log_odds / 2)) / 2


def _blend_class_counts(
    pooled: np.ndarray,
    counts: np.ndarray,
    posterior: np.ndarray,
    class_proportions: np.ndarray,
) -> np.ndarray:
    """Scale each class's count to the pooled corpus and interpolate it with the pooled count."""
    class_ratios = counts / counts.sum(axis=1, keepdims=True) / class_proportions
    return pooled[:, None] * (1 + posterior[:, None] * (class_ratios - 1))


def _lookup_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Call ``lookup_sorted`` with sorted queries, avoiding most cache misses on a large table."""
    distinct, inverse = np.unique(queries, return_inverse=True)
    return lookup_sorted(keys, distinct)[inverse]
