"""Remove boilerplate lines that occur in many documents. Everything runs in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import document_key, unwrap_with_text, wrap_rows
from tallyhouse.llm.expressions import WHITESPACE, lower_ascii, or_empty
from tallyhouse.llm.line_runs import LineRuns
from tallyhouse.session import materialized, get_checkpoint_dir
from tallyhouse.sources.files import ScratchFolder

MIN_DOCUMENTS = 10
BATCHES = 4


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, n_batches: int = BATCHES
) -> DataFrame:
    """Return each original ``row`` with ``n_lines``, ``n_dropped`` and the remaining ``text``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line that occurs in at least
    ``min_documents`` rows is removed everywhere; blank lines are kept. The corpus is added to
    ``LineRuns`` in ``n_batches`` batches, and the batch count doesn't affect the result.

    Null or empty text counts as one empty line and yields empty text. Every row counts as a
    document, including duplicates and rows with a null id. Empty input returns no rows.
    """
    hashed_docs = materialized(hash_lines(docs))
    folder = ScratchFolder(docs.sparkSession, get_checkpoint_dir(docs.sparkSession))
    try:
        runs = LineRuns(docs.sparkSession, folder.path, min_documents)
        for batch_id in range(n_batches):
            batch = hashed_docs.filter(
                pmod(xxhash64("key"), lit(n_batches)) == batch_id
            )
            runs.add(str(batch_id), count_lines(batch))
        frequent_lines = materialized(runs.frequent())
    finally:
        folder.remove()
    return strip_lines(docs, hashed_docs, frequent_lines)


def remove_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return all rows and columns, updating ``text`` and any ``n_chars`` where lines are removed."""
    return unwrap_with_text(
        dedup_lines(docs, min_documents), col("text"), col("n_dropped") > 0
    )


def dedup_batch(runs: LineRuns, batch_id: str, docs: DataFrame) -> DataFrame:
    """Add a batch to ``runs`` and return its rows as ``remove_frequent_lines`` would.

    Removes lines that are frequent across all batches so far, including this one. A replayed batch
    (e.g. after a restart) isn't counted twice. An empty batch returns no rows.
    """
    hashed_docs = materialized(hash_lines(docs))
    runs.add(batch_id, count_lines(hashed_docs))
    stripped = strip_lines(docs, hashed_docs, materialized(runs.frequent()))
    return unwrap_with_text(stripped, col("text"), col("n_dropped") > 0)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and ``line_hashes``: a 128-bit hash per line, null if blank."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(WHITESPACE)))
    hashes = transform(
        trimmed, lambda line: when(line != "", unhex(md5(lower_ascii(line))))
    )
    return docs.select(document_key(), hashes.alias("line_hashes"))


def count_lines(hashed_docs: DataFrame) -> DataFrame:
    """Count the documents containing each line, in the schema that ``LineRuns.add`` expects."""
    # Hex-encode first: array_distinct hashes strings, but compares binary values pairwise.
    distinct_hashes = explode(
        array_distinct(transform("line_hashes", lambda h: F.hex(h)))
    )
    return (
        hashed_docs.select(distinct_hashes.alias("digits"))
        .dropna()
        .groupBy(unhex("digits").alias("line_hash"))
        .agg(count("*").alias("n_documents"))
    )


def strip_lines(
    docs: DataFrame, hashed_docs: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Drop the frequent lines from the documents. The output schema matches ``dedup_lines``.

    Only hashes and positions are joined with the frequent lines, and adaptive query execution
    splits partitions skewed by very common lines. The text is shuffled once, by document key. Most
    documents lose at least one line, so the positions grow with the corpus and are never broadcast.
    """
    dropped_positions = (
        hashed_docs.select(
            "key", posexplode("line_hashes").alias("position", "line_hash")
        )
        .join(frequent_lines, "line_hash", "left_semi")
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )
    positions = sequence(lit(0), size("lines") - 1)
    remaining_lines = transform(
        array_except(positions, "dropped"), lambda pos: col("lines")[pos]
    )
    return (
        wrap_rows(docs, document_key())
        .join(materialized(dropped_positions).hint("merge"), "key", "left")
        .select(
            "row",
            _split_lines("row.text").alias("lines"),
            coalesce("dropped", array()).alias("dropped"),
        )
        .select(
            "row",
            size("lines").cast("long").alias("n_lines"),
            size("dropped").cast("long").alias("n_dropped"),
            array_join(remaining_lines, "\n").alias("text"),
        )
    )


def _split_lines(text_col: str = "text") -> Column:
    return split(or_empty(text_col), "\n")
