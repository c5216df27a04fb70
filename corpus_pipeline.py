"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage preserves all input columns,
regardless of name, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, jaccard_join, line_dedup, mixing, quality
from tallyhouse.llm.queries import SOURCE_WEIGHTS
from tallyhouse.queries.inputs import read_input
from tallyhouse.session import materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop quality outliers per language and source, along with null, empty and short texts.

    Duplicate rows are kept or dropped together. A null id, language or source is allowed.
    """
    return quality.filter_by_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows. No rows are dropped; null text stays null."""
    return line_dedup.remove_frequent_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Documents with no words or no id of their own are never matched as near duplicates and are kept.
    """
    return jaccard_join.dedup_by_similarity(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.without_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding an ``epoch`` column.

    A null source forms its own group, null text counts as zero words, and duplicate rows are
    sampled identically.
    """
    return mixing.mix(docs, mixing.weights_round_robin(SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
