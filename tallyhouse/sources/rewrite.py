"""Partition overwrites and upserts, usually with data derived from the same partitions.

Data is written once to a staging directory and published by renaming directories; see ``staging``.
Every job that rewrites a table first calls ``Table.publish`` to complete any interrupted swap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import default_settings
from tallyhouse.sources import files, staging
from tallyhouse.sources.appends import has_unfinished_batch
from tallyhouse.sources.concatenation import concatenate_segments
from tallyhouse.sources.datasets import (
    FEW_PARTITIONS_SETTINGS,
    ROWS_PER_FILE,
    rebalance,
    parquet_writer,
)
from tallyhouse.sources.partitions import (
    Partition,
    partition_path,
    collect_partitions,
    with_partition_keys,
)
from tallyhouse.sources.table import Table, UnfinishedWriteError

# Optional column. Within a partition, rows with the same slot are written by the same task.
FILE_SLOT = "file_slot"
# The default open cost is 4 MB per file. Hundreds of small files then inflate the split size until
# the few files of the largest partition are all read by a single task.
EVEN_READ_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}
# Use smaller splits: a task that writes its own input buffers it in open files or in a sort.
CARRY_OVER_SETTINGS = FEW_PARTITIONS_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "32m"
}


def rewrite_partitions(
    table: Table,
    df: DataFrame,
    partitions: Sequence[Partition] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    carried_over: DataFrame | None = None,
    concatenated: Sequence[Sequence[Row]] = (),
) -> None:
    """Overwrite the listed partitions, or an entire unpartitioned table, with ``df``.

    Listed partitions that receive no rows are emptied, and ``df`` may create new partitions. Files
    in all other partitions are left unchanged.

    ``carried_over`` holds additional rows read from the same partitions. They are already
    co-located, so they are written without a shuffle. ``concatenated`` describes additional files
    for the listed partitions, each given as the segments of existing files to copy.
    """
    if bool(table.partition_by) != (partitions is not None):
        raise ValueError(
            "list the partitions if, and only if, the table is partitioned"
        )
    if has_unfinished_batch(table):
        raise UnfinishedWriteError(
            f"let the job that appends to {table.name} finish its batch"
        )
    table.require_columns(df.drop(FILE_SLOT))
    if partitions is None:
        if carried_over is not None:
            df = df.unionByName(carried_over)
        table.replace(df.hint("rebalance"))
        return

    spark = table.spark
    columns = table.folder_columns()
    target_paths = {partition_path(columns, partition) for partition in partitions}
    output_df = _repartition_by_file_slot(
        with_partition_keys(df, table.partition_by), columns
    )
    settings = EVEN_READ_SETTINGS
    if carried_over is not None:
        output_df = output_df.unionByName(
            with_partition_keys(carried_over, table.partition_by)
        )
        settings = settings | CARRY_OVER_SETTINGS
    with staging.new_stage(spark, table.path) as stage:
        with (
            default_settings(df.sparkSession, settings),
            parquet_writer(output_df, columns, rows_per_file) as writer,
        ):
            writer.save(f"{stage.path}/new")
        if concatenated:
            concatenate_segments(table, concatenated, stage.path)
        staged_paths = set(
            files.glob_relative(
                spark, f"{stage.path}/new", "/".join(["*=*"] * len(columns))
            )
        )
        if conflicts := [
            p
            for p in staged_paths - target_paths
            if files.glob_relative(spark, f"{table.path}/{p}", "*")
        ]:
            raise ValueError(
                f"rows fall outside the partitions being rewritten: {sorted(conflicts)}"
            )
    if staged_paths or target_paths:
        staging.commit(
            spark, stage.path, sorted(staged_paths), sorted(target_paths - staged_paths)
        )
        table.publish()
    else:
        stage.remove()


def upsert(table: Table, df: DataFrame, key: Sequence[str]) -> None:
    """Insert ``df``, replacing existing rows with the same key. Key matching is null-safe.

    The key must include the table's partition columns; only partitions with new rows are rewritten.
    """
    table.publish()
    partitions = (
        collect_partitions(df, table.partition_by) if table.partition_by else None
    )
    unmatched_df = null_safe_join(
        table.read(partitions), df.select(*key), key, "left_anti"
    )
    rewrite_partitions(table, unmatched_df.unionByName(df), partitions)


def _repartition_by_file_slot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each partition's file slots to consecutive tasks; rebalance if there are no slots."""
    if FILE_SLOT not in df.columns:
        return rebalance(df, columns)
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_id = pmod(F.hash(*columns) + col(FILE_SLOT).cast("bigint"), lit(num_tasks))
    return df.repartitionById(num_tasks, task_id.cast("int")).drop(FILE_SLOT)
