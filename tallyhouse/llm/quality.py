"""Quality rules with adaptive thresholds per language and source.

Each rule is a ratio, such as symbols per word. Its distribution is sketched per language and
source, and the thresholds are Tukey fences, set a multiple of the interquartile range (IQR) beyond
the quartiles. This allows German to have longer words than English, and code to have more symbols
than news. Unlike a percentile cutoff, it drops nothing from a clean source.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm import quantile_sketch, words
from tallyhouse.llm.documents import unwrap_rows, wrap_rows
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.session import materialized


class QualityRule(NamedTuple):
    """An outlier check on the ratio of two signals: flags high values, and low if ``two_sided``.

    ``least_spread`` is a lower bound on the IQR, for ratios where most documents have the same
    value, such as zero duplicate lines.
    """

    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.03),
    "capitals": QualityRule("n_capitals", "word_chars", 0.08),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.15),
    "repetition": QualityRule("n_repeat_words", "n_words", 0.14),
}
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
GROUP = ("lang", "source")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WIDTH = 3

# Byte values counted by each signal. 0x80-0xBF are UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "word_chars": set(range(256)) - set(words.WHITESPACE) - set(range(0x80, 0xC0)),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(range(ord("A"), ord("Z") + 1)),
}


def assess_quality(
    docs: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Return each row's id, group and signals, plus ``base_failed``, ``failed_rules`` and ``kept``.

    A null or empty text has no words and so fails the base rule. A null language or source forms
    its own group. Duplicate rows and rows with null ids are evaluated and counted like any other.
    Values equal to a threshold pass. Empty input returns no rows.
    """
    signals_df = materialized(with_signals(docs.select("doc_id", *GROUP, "text")))
    return apply_thresholds(
        signals_df, compute_thresholds(sketch_rules(signals_df, rules), rules), rules
    )


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns.

    Signals are computed twice, which is cheaper than shuffling the texts to join on the results.
    """
    thresholds = compute_thresholds(
        sketch_rules(with_signals(docs.select(*GROUP, "text")), rules), rules
    )
    assessed = apply_thresholds(
        with_signals(wrap_rows(docs, *GROUP, "text")), thresholds, rules
    )
    return unwrap_rows(assessed.filter("kept"))


def with_signals(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``SIGNALS`` and a ``base_failed`` flag (too short or too repetitive)."""
    signals = words.map_text_chunks(
        "text", _compute_signals, dict.fromkeys(SIGNALS, "bigint")
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    signals_df = df.withColumn("signals", signals).select("*", "signals.*")
    return signals_df.drop("text", "signals").withColumn("base_failed", base_failed)


def sketch_rules(
    signals_df: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per group and rule from the documents that pass the base rule.

    Sketches from multiple batches can be stored, unioned and passed to ``compute_thresholds``.
    """
    ratios = [rule.ratio().alias(name) for name, rule in rules.items()]
    values = signals_df.filter(~col("base_failed")).unpivot(
        GROUP, ratios, "rule", "value"
    )
    return quantile_sketch.build_sketch(values, [*GROUP, "rule"], "value")


def compute_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute each group's ``limits``, a map from rule name to ``low`` and ``high`` thresholds.

    Thresholds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than
    ``min_documents`` falls back to the merged sketch for its language, or to the corpus-wide sketch
    if the language also has too few.
    """
    sketches = materialized(sketches)

    def estimate_quartiles(name: str, *keys: str, min_count: int) -> DataFrame:
        estimates = quantile_sketch.estimate_quantiles(
            sketches, keys, {"lower": 0.25, "upper": 0.75}
        )
        quartiles_or_null = when(col("n") >= min_count, struct("lower", "upper"))
        return estimates.select(*keys, quartiles_or_null.alias(name))

    by_group = estimate_quartiles("own", *GROUP, "rule", min_count=min_documents)
    by_language = estimate_quartiles(
        "language", "lang", "rule", min_count=min_documents
    )
    levels = null_safe_join(by_group, by_language, ["lang", "rule"])
    levels = levels.join(estimate_quartiles("corpus", "rule", min_count=0), "rule")
    quartiles = coalesce("own", "language", "corpus")

    def compute_bounds(name: str, rule: QualityRule) -> Column:
        margin = iqr_multiplier * greatest(
            quartiles["upper"] - quartiles["lower"], lit(rule.least_spread)
        )
        low = quartiles["lower"] - margin if rule.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))
        return when(col("rule") == name, bounds)

    entry = struct("rule", coalesce(*(compute_bounds(*item) for item in rules.items())))
    return levels.groupBy(*GROUP).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def apply_thresholds(
    signals_df: DataFrame,
    thresholds: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Groups without thresholds have no failed rules."""

    def check_rule(name: str, rule: QualityRule) -> Column:
        bounds = col("limits")[name]
        return when(~rule.ratio().between(bounds["low"], bounds["high"]), name)

    failures = array_compact(array(*(check_rule(*item) for item in rules.items())))
    return (
        null_safe_join(
            signals_df, broadcast_if_small(materialized(thresholds)), GROUP, "left"
        )
        .withColumn("failed_rules", failures)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("limits")
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = words.concat_texts(texts)
    hashes, n_words = words.hash_words(texts, words.CASE_SENSITIVE_TABLE)
    signals = {"n_words": n_words, "n_repeat_words": _count_repeated(hashes, n_words)}
    for name, byte_values in _COUNTED_BYTES.items():
        mask = np.frombuffer(
            data.translate(bytes(b in byte_values for b in range(256))), np.uint8
        )
        signals[name] = np.add.reduceat(mask, offsets[:-1], dtype=np.int64)

    lines_per_text = [
        [line for line in data[start:end].split(b"\n") if line.strip(words.WHITESPACE)]
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    signals["n_lines"] = np.array([len(lines) for lines in lines_per_text])
    signals["n_dup_lines"] = signals["n_lines"] - [
        len(set(lines)) for lines in lines_per_text
    ]
    return signals


def _count_repeated(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, text_indices = words.ngram_starts(n_words, REPEAT_WIDTH)
    ngram_keys = words.hash_ngrams(hashes, REPEAT_WIDTH)[starts] + text_indices.view(
        np.uint64
    )
    sorted_keys = np.sort(ngram_keys)
    repeated_keys = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    covered = np.zeros(len(hashes), dtype=bool)
    repeat_starts = starts[
        words.lookup_sorted(repeated_keys, ngram_keys) < len(repeated_keys)
    ]
    covered[repeat_starts[:, None] + np.arange(REPEAT_WIDTH)] = True
    return np.bincount(words.group_indices(n_words)[covered], minlength=len(n_words))
