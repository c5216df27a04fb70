"""Table exploration: distinct values, row previews and word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, split

from tallyhouse.operators.ranking import top_rows


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def filter_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct ``column_name``, ``column_value`` pairs for string columns in one scan."""
    combinations = df.select(*columns).distinct()
    return combinations.unpivot(
        [], list(columns), "column_name", "column_value"
    ).distinct()


def preview(
    df: DataFrame, limit: int = 20, sort_column: str = "orderdate"
) -> DataFrame:
    """Return the latest rows with their ``position``. Other columns break ties deterministically.

    A first pass reads only ``sort_column`` to find the cutoff. Parquet statistics then let the
    second pass skip the remaining columns of older rows.
    """
    latest_first = col(sort_column).desc_nulls_last()
    top_values = df.select(sort_column).orderBy(latest_first).take(limit)
    if top_values and (cutoff := top_values[-1][0]) is not None:
        df = df.filter(col(sort_column) >= cutoff)
    tiebreakers = [
        col(name).asc_nulls_last() for name in df.columns if name != sort_column
    ]
    return top_rows(df, limit, [latest_first, *tiebreakers])


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Count occurrences of each token, splitting on single spaces and including empty tokens."""
    words = df.select(explode(split(column, " ")).alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))
