"""Read and write Parquet datasets that are not registered in the catalog."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.schema import to_ddl
from tallyhouse.session import default_settings
from tallyhouse.sources import files, staging

COMPRESSION = "snappy"
ROWS_PER_FILE = 1_000_000
# Spark sizes tasks by bytes, so by default a single task would write every file of a small load
# that spans hundreds of partitions.
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Validating and cleaning 25 columns can generate a method too large for the JVM to JIT-compile.
# Spark's fallback from whole-stage codegen is several times faster than interpreting that method.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Spark sorts each task's rows by partition before writing. A task that writes few partitions can
# keep a writer open for each instead, and only sorts the remaining rows once it reaches this limit.
FEW_PARTITIONS_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def read_dataset(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory. The directory may be empty if ``column_types`` is given."""
    reader = spark.read.schema(to_ddl(column_types)) if column_types else spark.read
    return reader.parquet(path)


def stream_dataset(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema."""
    reader = spark.readStream.schema(to_ddl(column_types))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*column_types)


def write_dataset(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite a Parquet directory with ``rows`` and read it back.

    Existing data stays in place until the new data is fully written.
    """
    spark = rows.sparkSession
    with parquet_writer(
        rebalance(rows, partition_by), partition_by, rows_per_file
    ) as writer:
        if files.exists(spark, path):
            with staging.new_stage(spark, path) as stage:
                writer.save(f"{stage.path}/new")
            staging.swap_staged_folders(spark, path, stage.path, [staging.TABLE_ROOT])
            staging.retire_stage(spark, path, stage.path)
        else:
            writer.save(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle by the partition columns to avoid one small file per partition per input task.

    Unlike a plain repartition, rebalancing splits a skewed partition across several tasks.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


@contextmanager
def parquet_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer for a new directory. Set ``rows_per_file`` to 0 for no limit."""
    writer = rows.write.format("parquet")
    writer = writer.options(compression=COMPRESSION, maxRecordsPerFile=rows_per_file)
    settings = WIDE_ROW_SETTINGS | (MANY_FILES_SETTINGS if partition_by else {})
    with default_settings(rows.sparkSession, settings):
        yield writer.partitionBy(*partition_by) if partition_by else writer
