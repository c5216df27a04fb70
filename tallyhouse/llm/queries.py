"""Predefined reports over a directory containing ``documents``, ``labels`` and ``benchmark``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    perplexity,
    personal_data,
    pitman_yor,
    quality,
    token_counts,
    toxicity,
)
from tallyhouse.llm.expressions import in_fold
from tallyhouse.llm.mentions import PII_FORMATS
from tallyhouse.queries.inputs import read_input
from tallyhouse.session import get_checkpoint_dir
from tallyhouse.sources.files import ScratchFolder

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its group's thresholds."""
    return quality.assess_quality(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of four folds from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = toxicity.fit_toxicity(
        docs, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = jaccard_join.cluster_near_duplicates(
        read_input(spark, data_dir, "documents")
    )
    return clusters.select("key.doc_id", "n_shingles", "component_id")


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and its number of direct near-duplicates."""
    clusters = jaccard_join.cluster_with_link_counts(
        read_input(spark, data_dir, "documents")
    )
    return clusters.select("key.doc_id", "n_shingles", "component_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one of seven folds from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    model = pitman_yor.train(docs.filter(~held_out))
    return perplexity.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    return line_dedup.dedup_lines(read_input(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents that exceed the context window. The cache starts empty."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_input(spark, data_dir, "documents")
    cache = ScratchFolder(spark, get_checkpoint_dir(spark))
    try:
        counts = token_counts.count_tokens(docs, path, cache.path)
    finally:
        cache.remove()
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's well-formed PII by kind and list all spans, including learned ones."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in PII_FORMATS))
        formatted = transform(
            by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    well_formed = F.filter("spans", lambda span: ~span["learned"])
    return personal_data.find_personal_data(
        read_input(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(well_formed, kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_FORMATS
        ),
        sha2(format_spans(well_formed), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    docs, items = (
        read_input(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(docs, items).select(
        "key.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix the same size as the corpus."""
    docs = read_input(spark, data_dir, "documents")
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.plan_mix(docs, mixing.weights_round_robin(SOURCE_WEIGHTS)).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "copies",
    )
