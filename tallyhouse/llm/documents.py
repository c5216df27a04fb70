"""Helpers for passing full document rows through an operator, regardless of schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, length, struct, when, xxhash64


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated.

    Rows share a key only if both id and text match, in which case they get the same results anyway.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def wrap_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus the full row, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(struct(docs["*"]).alias("row"), *columns)


def unwrap_rows(wrapped: DataFrame) -> DataFrame:
    """Restore the original columns from the ``row`` struct."""
    return wrapped.select("row.*")


def unwrap_with_text(wrapped: DataFrame, text: Column, condition: Column) -> DataFrame:
    """Unwrap rows, replacing the text where ``condition`` is true and ``text`` is not null.

    If there is an ``n_chars`` column, it is recomputed for the updated rows.
    """
    row_schema = wrapped.schema["row"].dataType
    updated = col("row").withField("text", col("text"))
    if "n_chars" in row_schema.names:
        updated = updated.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    row = when(isnotnull("text"), updated).otherwise(col("row"))
    return unwrap_rows(
        wrapped.select("row", when(condition, text).alias("text")).select(
            row.alias("row")
        )
    )
