"""Readers for CSV order exports."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    from_csv,
    lit,
    monotonically_increasing_id,
    nvl2,
    struct,
    when,
)

from tallyhouse.functions.csv_text import is_blank, is_invisible
from tallyhouse.operators.cleaning import enforce_schema
from tallyhouse.schema import ORDER_COLUMNS, RAW_TYPES, to_ddl
from tallyhouse.session import materialized

# Export dialect: fields are positional, and \" escapes a quote inside a quoted field.
# Setting charToEscapeQuoteEscaping to a Unicode noncharacter preserves doubled backslashes.
DIALECT = {"quote": '"', "escape": "\\", "charToEscapeQuoteEscaping": "￿"}
FILE_OPTIONS = {"header": True, "enforceSchema": True, "recursiveFileLookup": True}
FILE_LIST_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

Paths = str | Sequence[str]


def read_with_lineage(
    spark: SparkSession, paths: Paths, ingested_at: datetime | None = None
) -> DataFrame:
    """Read CSV files as 25 string columns plus ``ingestion_time`` and ``source_file``.

    Headers and lines containing only spaces are skipped. Empty and missing fields become null, and
    extra fields are dropped. Fields never span lines, so large files can be split across tasks.
    All rows share one timestamp, ``ingested_at``, which defaults to the current time.
    """
    reader = spark.read.schema(to_ddl(RAW_TYPES)).options(**DIALECT, **FILE_OPTIONS)
    raw_df = reader.csv(paths).withColumn("source_file", col("_metadata.file_path"))
    lines_df = read_lines(spark, paths).filter(~is_blank(col("line_text")))
    if lines_df.filter(is_invisible(col("line_text"))).count():
        raw_df = raw_df.union(_recover_skipped_rows(lines_df))
    ingestion_time = lit(ingested_at or datetime.now(UTC)).alias("ingestion_time")
    return raw_df.select(*ORDER_COLUMNS, ingestion_time, "source_file")


def read_raw(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like ``read_with_lineage``, but return only the 25 string columns."""
    return read_with_lineage(spark, paths).select(*ORDER_COLUMNS)


def read_typed(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like ``read_raw``, but cast columns to their declared types. Unparseable values become null.

    Spark's typed CSV reader isn't used because it rejects padded numbers that bronze cleaning
    accepts.
    """
    return enforce_schema(read_raw(spark, paths))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``source_file`` URI of each file under ``path`` without opening any files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(col("_metadata.file_path").alias("source_file"))


def stream_files(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Like ``list_files``, but stream the URIs as files arrive in the directory."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    files_df = spark.readStream.load(path, "binaryFile", FILE_LIST_SCHEMA, **options)
    return files_df.select(col("_metadata.file_path").alias("source_file"))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read unparsed lines as ``file_name``, ``line_no`` and ``line_text``.

    ``line_no`` is a per-file sort key made of the split's byte offset and the line's position in
    the split. A true line number would require a pass over the file's earlier splits.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(paths)
    offset = col("_metadata.file_block_start").alias("offset")
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        struct(offset, monotonically_increasing_id().alias("place")).alias("line_no"),
        col("value").alias("line_text"),
    )


def _recover_skipped_rows(lines_df: DataFrame) -> DataFrame:
    """Recover rows that Spark's CSV reader skips because it treats control characters as blank.

    The reader drops every line made up of such characters, then drops the first remaining line as
    the header. The earliest dropped line is the actual header; the rest are data.
    """
    text = col("line_text")
    invisible_text = when(is_invisible(text), text).alias("invisible")
    dropped_df = materialized(
        lines_df.filter(invisible_text.isNotNull() | (col("line_no.offset") == 0))
        .groupBy("file_name", invisible_text)
        .agg(F.min(struct("line_no", text)).alias("first"), count("*").alias("copies"))
    )
    headers_df = dropped_df.groupBy("file_name").agg(
        F.min("first.line_no").alias("header")
    )
    n_dropped = nvl2("invisible", "copies", lit(1))
    n_rows = n_dropped - (col("first.line_no") == col("header")).cast("int")
    return (
        dropped_df.join(headers_df, "file_name")
        .withColumn("copy", explode(array_repeat(lit(True), n_rows.cast("int"))))
        .select(
            from_csv("first.line_text", to_ddl(RAW_TYPES), DIALECT).alias("row"),
            "file_name",
        )
        .select("row.*", "file_name")
    )
