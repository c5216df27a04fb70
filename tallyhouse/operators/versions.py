"""Deduplicate versioned rows and apply corrections to order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from tallyhouse.operators.key_filter import split_by_keys
from tallyhouse.schema import LINE_KEY, MODEL_KEY

CORRECTION_SOURCE_PREFIX = "correction:"


def deduplicate_by_max(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key, breaking ties on the other columns.

    Uses an aggregate rather than a window, so each task keeps one row per key before the shuffle,
    however many versions the key has. Also supports streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    deduped_df = df.groupBy(*key).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner"), *aggregates
    )
    agg_cols = deduped_df.columns[len(key) + 1 :]
    return deduped_df.select(*key, "_winner.*", *agg_cols).select(
        *df.columns, *agg_cols
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """Return the latest ingested version of each order line, with its number of ``versions``.

    Duplicates are detected from the key columns alone, so full rows are sorted and shuffled only
    for duplicate keys. ``lines`` is read three times and must be deterministic.
    """
    valid_df = lines.dropna(subset=LINE_KEY)
    version_count = count("*").alias("versions")
    duplicate_keys = (
        valid_df.groupBy(*LINE_KEY).agg(version_count).filter(col("versions") > 1)
    )
    duplicate_df, unique_df = split_by_keys(valid_df, duplicate_keys.select(*LINE_KEY))
    latest_df = deduplicate_by_max(
        duplicate_df, LINE_KEY, ["ingestion_time"], version_count
    )
    return latest_df.union(unique_df.withColumn("versions", lit(1)))


def current_models(models: DataFrame) -> DataFrame:
    """Return the latest trained model per family and series, whether or not it is usable."""
    return deduplicate_by_max(models, MODEL_KEY, ["trained_at", "model_id"])


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per order line, dropping corrections with a null key column."""
    return deduplicate_by_max(
        corrections.dropna(subset=LINE_KEY), LINE_KEY, ["changed_at", "change_id"]
    )


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply deduplicated ``corrections`` to ``lines`` as upserts and deletes.

    If ``lines`` has lineage columns, upserted rows take their lineage from the correction.
    """
    unchanged_df = lines.join(
        corrections.select(*LINE_KEY), list(LINE_KEY), "left_anti"
    )
    return unchanged_df.select(*lines.columns).union(
        _upserted_lines(corrections).select(*lines.columns)
    )


def affected_lines(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return ``productline`` and ``orderdate`` for every line the corrections remove or add.

    Order numbers increase over time, so filtering on the corrections' range lets Parquet skip old
    files. The bounds are collected first because Spark would merge two subqueries into one that it
    doesn't push down.
    """
    min_order, max_order = corrections.select(
        F.min("ordernumber"), F.max("ordernumber")
    ).first()
    in_range_df = lines.filter(col("ordernumber").between(min_order, max_order))
    removed_df = in_range_df.join(
        corrections.select(*LINE_KEY), list(LINE_KEY), "left_semi"
    )
    output_cols = ["productline", "orderdate"]
    return removed_df.select(*output_cols).union(
        _upserted_lines(corrections).select(*output_cols)
    )


def _upserted_lines(corrections: DataFrame) -> DataFrame:
    return corrections.filter(~col("is_delete")).withColumns(
        {
            "ingestion_time": col("changed_at"),
            "source_file": concat(lit(CORRECTION_SOURCE_PREFIX), col("change_id")),
        }
    )
