"""Tokenization and hashing for bigram language models."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import hash_words, mix64

# End-of-text token, which also serves as the context of each text's first word.
BOUNDARY = np.uint64(0)


def tokenize(
    texts: pa.Array, translation_table: bytes, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with ``BOUNDARY`` after each text, and the token count per text."""
    word_hashes, n_words = hash_words(texts, translation_table, stem_bytes)
    return np.insert(word_hashes, np.cumsum(n_words), BOUNDARY), n_words + 1


def get_contexts(tokens: np.ndarray) -> np.ndarray:
    """Return each token's preceding token; the last boundary wraps around to the first text."""
    return np.roll(tokens, 1)


def hash_bigrams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (context, token) pair."""
    return mix64(mix64(contexts) + tokens)
