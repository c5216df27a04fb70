"""Data file layout: Z-order clustering and compaction planning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_get,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.ranking import with_running_sums
from tallyhouse.session import materialized

ZORDER_KEY_BITS = 63


def sort_by_zorder(
    df: DataFrame, columns: Sequence[str], rows_per_task: int, min_tasks: int = 64
) -> DataFrame:
    """Range-partition and sort rows read from Parquet by their Z-order key.

    Each column is mapped to equal-frequency bucket IDs, so all columns have equal weight regardless
    of type or distribution. Ties on the Z-order key are broken by a hash of the file path and row
    index, which splits a skewed key across tasks and stays deterministic on task retries.
    """
    num_tasks = max(min_tasks, math.ceil(df.count() / rows_per_task))
    bits = math.ceil(math.log2(num_tasks) / len(columns)) + 2
    if bits * len(columns) > ZORDER_KEY_BITS:
        raise ValueError(f"{len(columns)} columns are too many to cluster on")

    bucketed_df = df.withColumn(
        "_tie", F.hash("_metadata.file_path", "_metadata.row_index")
    )
    for name in columns:
        bucketed_df = _with_bucket_id(
            bucketed_df, name, _bucket_boundaries(df, name, 2**bits), bits
        )
    zorder_key = interleave_bits([col(f"_range_{name}") for name in columns], bits)
    return (
        bucketed_df.select(*df.columns, zorder_key.alias("_place"), "_tie")
        .repartitionByRange(num_tasks, "_place", "_tie")
        .sortWithinPartitions("_place", *columns)
        .select(*df.columns)
    )


def interleave_bits(columns: Sequence[Column], bits: int) -> Column:
    """Interleave the lowest ``bits`` bits of each integer column into a Z-order key."""
    return sum(
        shiftleft(bit_get(column, lit(bit)).cast("bigint"), bit * len(columns) + index)
        for bit in range(bits)
        for index, column in enumerate(columns)
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``file`` and ``row_in_file`` to rows read from Parquet."""
    return df.withColumns(
        {"file": col("_metadata.file_path"), "row_in_file": col("_metadata.row_index")}
    )


def file_stats(
    df: DataFrame, partition_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the partition values, row count (``rows``) and any aggregates per data ``file``."""
    by_file = with_file_position(df).groupBy(*partition_by, "file")
    return by_file.agg(count("*").alias("rows"), *aggregates)


def files_to_compact(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Return the files in partitions that have too many files or an oversized file.

    ``rows_before`` is the file's row offset within its partition. Adding a row's index in the file
    gives a partition-wide row number without moving the partition into a single task.
    ``partition_rows`` and ``has_oversized`` are partition-level values.
    """
    window = Window.partitionBy(*partition_by)
    partition_rows = F.sum("rows").over(window)
    has_excess_files = count("*").over(window) > ceil(partition_rows / rows_per_file)
    has_oversized = F.max("rows").over(window) > rows_per_file
    row_offset = F.sum("rows").over(window.orderBy("file")) - col("rows")
    return (
        file_stats(df, partition_by)
        .withColumns(
            {"rows_before": row_offset, "untidy": has_excess_files | has_oversized}
        )
        .withColumns({"partition_rows": partition_rows, "has_oversized": has_oversized})
        .filter("untidy")
        .drop("untidy")
    )


def plan_file_segments(
    files: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Plan the output files for a ``files_to_compact`` result, one row each, largest first.

    ``stretches`` lists the output file's input segments. Each segment covers rows ``first`` to
    ``last`` of a source ``file``, with ``is_whole`` set if it spans that entire file.
    """
    offset = col("rows_before")
    row_count = col("rows")
    output_ids = sequence(
        *(floor(row / rows_per_file) for row in (offset, offset + row_count - 1))
    )
    start = col("slot") * rows_per_file - offset
    first = greatest(start, lit(0))
    last = least(start + rows_per_file, row_count) - 1
    segment_rows = last - first + 1
    is_whole = (segment_rows == row_count).alias("is_whole")
    segment = struct("file", first.alias("first"), last.alias("last"), is_whole)
    return (
        files.withColumn("slot", explode(output_ids))
        .groupBy(*partition_by, "slot")
        .agg(
            collect_list(segment).alias("stretches"), F.sum(segment_rows).alias("taken")
        )
        .orderBy(desc("taken"))
        .select("stretches")
    )


def _with_bucket_id(
    df: DataFrame, name: str, boundaries: Column, bits: int
) -> DataFrame:
    """Add ``_range_<name>``, the ID of the last bucket whose lower bound is at most the value.

    Uses a binary search over the 2**bits buckets, unrolled into column expressions. Nulls get 0.
    """
    bucket_id = lit(0)
    for bit in reversed(range(bits)):
        candidate = bucket_id + 2**bit
        next_id = when(col(name) >= get(boundaries, candidate), candidate).otherwise(
            bucket_id
        )
        df = df.withColumn(f"_range_{name}", next_id)
        bucket_id = col(f"_range_{name}")
    return df


def _bucket_boundaries(df: DataFrame, name: str, num_buckets: int) -> Column:
    """Return a scalar subquery of equal-frequency bucket lower bounds, from exact running counts."""
    counts = df.groupBy(col(name).alias("value")).agg(count("*").alias("n"))
    running_counts = with_running_sums(
        counts.filter(isnotnull("value")), ["n"], ["value"]
    )
    start, end = (
        expr(f"(({count_expr}) * {num_buckets}BD + overall_n - 1) div overall_n")
        for count_expr in ("running_n - n", "running_n")
    )
    bounds = running_counts.select(
        explode(array_repeat("value", (end - start).cast("int")))
    )
    return materialized(
        bounds.agg(sort_array(collect_list("col")).alias("starts"))
    ).scalar()
