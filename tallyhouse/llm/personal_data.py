"""Detect personal data (PII) by bootstrapping from well-formed seeds. Runs entirely in the JVM.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds, and the words
preceding them become lexical patterns. Patterns and identifiers form a bipartite graph and are
scored alternately, as in Snowball (Agichtein and Gravano, 2000). The accepted patterns then label
identifiers that match no known format, such as a local phone number after "call me".
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyhouse.llm.documents import document_key, unwrap_with_text, wrap_rows
from tallyhouse.llm.expressions import evaluate_once, or_empty, prefix_scan
from tallyhouse.llm.mentions import extract_cue_words, extract_mentions
from tallyhouse.operators import joins
from tallyhouse.session import materialized


class BootstrapConfig(NamedTuple):
    """Iteration count and thresholds for accepting a pattern.

    A pattern must precede at least ``min_support`` distinct identifiers of one kind, and these must
    make up at least ``min_confidence`` of all identifiers that follow it. In addition, at least
    ``min_specificity`` of its occurrences in the corpus must be followed by an identifier, which
    excludes common words like "the".
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.05


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``start, end, kind, confidence, learned``).

    Offsets are in code points and ``end`` is exclusive. Well-formed spans have confidence 1 and may
    overlap if their kinds differ. A learned span never overlaps another span; ties between its
    patterns go to the kind that sorts last alphabetically.

    A null or empty text has no spans. Duplicate rows and rows with null ids each produce an output
    row, but duplicates do not increase a pattern's support. Empty input returns no rows.
    """
    return _find_spans_by_key(docs, config).select("key.doc_id", "spans")


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each PII span with a placeholder like ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. ``n_chars`` is updated if present.
    Rows without spans, including those with null text, are unchanged. Duplicate rows are preserved.
    """
    doc_spans = (
        _find_spans_by_key(docs, config)
        .filter(size("spans") > 0)
        .dropDuplicates(["key"])
    )
    joined = wrap_rows(docs, document_key()).join(
        materialized(doc_spans), "key", "left"
    )
    return unwrap_with_text(
        joined, _mask_spans(col("row.text"), col("spans")), isnotnull("spans")
    )


def _find_spans_by_key(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    texts = docs.select(document_key(), or_empty("text").alias("text"))
    doc_mentions = materialized(
        texts.select(
            monotonically_increasing_id().alias("number"),
            "key",
            extract_mentions(col("text")).alias("mentions"),
        )
    )
    mentions = doc_mentions.select("number", inline("mentions"))
    patterns = learn_patterns(texts, mentions, config)

    learned_spans = (
        mentions.filter(isnull("kind"))
        .select("number", "start", "end", explode("cues").alias("pattern"))
        .join(patterns, "pattern")
        .groupBy("number", "start", "end")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(
            "number",
            struct("start", "end", "best.kind").alias("mention"),
            "best.confidence",
        )
        .groupBy("number")
        .agg(
            collect_list(_span_struct(col("mention"), col("confidence"), True)).alias(
                "learned"
            )
        )
    )
    seeds = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    spans = concat(
        transform(seeds, lambda mention: _span_struct(mention, lit(1.0), False)),
        coalesce("learned", array()),
    )
    return doc_mentions.join(learned_spans, "number", "left").select(
        "key", sort_array(spans).alias("spans")
    )


def learn_patterns(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each accepted ``pattern`` with its ``kind`` and ``confidence``.

    A pattern's confidence is the summed confidence of its instances of that kind, divided by
    ``n_instances + 1``. Seeds have confidence 1 and other instances inherit the confidence of their
    best accepted pattern, so confidence decays with distance from the seeds.
    """
    edges = materialized(_specific_edges(texts, mentions, config))
    seeds = mentions.filter(isnotnull("kind")).select("instance", "kind").distinct()
    seeds = materialized(seeds.join(edges, "instance", "left_semi"))
    unlabeled_edges = edges.join(seeds, "instance", "left_anti")

    def score_patterns(instances: DataFrame) -> DataFrame:
        confidence = F.sum("confidence") / (col("n_instances") + 1)
        return materialized(
            edges.join(instances, "instance")
            .groupBy("pattern", "kind", "n_instances")
            .agg(
                count("*").alias("support"), F.round(confidence, 6).alias("confidence")
            )
            .filter(col("support") >= config.min_support)
            .filter(col("confidence") >= config.min_confidence)
            .select("pattern", "kind", "confidence")
        )

    scored_seeds = seeds.withColumn("confidence", lit(1.0))
    patterns = score_patterns(scored_seeds)
    for _ in range(config.iterations - 1):
        inferred = (
            unlabeled_edges.join(patterns, "pattern")
            .groupBy("instance", "kind")
            .max("confidence")
        )
        patterns = score_patterns(scored_seeds.union(inferred))
    return patterns


def _specific_edges(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``pattern, instance, n_instances`` for patterns with enough support and specificity."""
    edges = materialized(
        mentions.select("instance", explode("cues").alias("pattern"))
        .groupBy("pattern", "instance")
        .count()
    )
    candidates = materialized(
        edges.groupBy("pattern")
        .agg(count("*").alias("n_instances"), F.sum("count").alias("n_mentions"))
        .filter(col("n_instances") >= config.min_support)
    )
    occurrences = coalesce("n_occurrences", lit(0))
    specific_patterns = materialized(
        candidates.join(
            _count_occurrences(texts, candidates), "pattern", "left"
        ).filter(col("n_mentions") >= config.min_specificity * occurrences)
    )
    return edges.join(specific_patterns, "pattern").select(
        "pattern", "instance", "n_instances"
    )


def _count_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's occurrences in the corpus, whether or not an identifier follows.

    If there are too many patterns to broadcast, all unigrams and bigrams are counted instead.
    A shuffle join before the aggregation would be skewed, sending every "the" to one task.
    """
    previous_word = get("words", col("position") - 1)
    ngrams = array("word", concat(previous_word, lit(" "), "word"))
    occurrences = (
        texts.select(extract_cue_words(col("text")).alias("words"))
        .select("words", posexplode_outer("words").alias("position", "word"))
        .select(explode(ngrams).alias("pattern"))
    )
    if patterns.count() <= joins.BROADCAST_ROWS:
        occurrences = occurrences.join(
            broadcast(patterns.select("pattern")), "pattern", "left_semi"
        )
    return occurrences.groupBy("pattern").agg(count("*").alias("n_occurrences"))


def _span_struct(mention: Column, confidence: Column, learned: bool) -> Column:
    mention_fields = (mention[field].alias(field) for field in ("start", "end", "kind"))
    return struct(
        *mention_fields, confidence.alias("confidence"), lit(learned).alias("learned")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def mask(max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            gap = substring(text, max_ends[index] + 1, span["start"] - max_ends[index])
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= max_ends[index], concat(gap, placeholder))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    return evaluate_once(prefix_scan(spans["end"], greatest), mask)
