"""Compact a partition's files into larger ones without a shuffle.

Spark packs files into read tasks by size, regardless of directory. Each output file is therefore
written by a separate job, so that a single task reads exactly the input for that file.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.datasets import COMPRESSION
from tallyhouse.sources.partitions import partition_path, parse_partition_path
from tallyhouse.sources.table import Table


def concatenate_segments(
    table: Table, segment_groups: Sequence[Sequence[Row]], stage: str
) -> None:
    """Write each segment group as one file in its partition directory under ``stage/new``.

    See ``layout.plan_file_segments``. Runs up to one concurrent write per core.
    """
    spark = table.spark
    columns = table.folder_columns()
    schema = table.read_with_keys().drop(*columns).schema
    scratch_dir = files.ScratchFolder(spark, stage)

    def write_file(index: int) -> None:
        df = _read_stretches(spark, schema, segment_groups[index])
        df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(
            f"{scratch_dir.path}/{index}", compression=COMPRESSION
        )

    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    try:
        # Each job gets its own copy of the caller's job group and scheduler pool.
        indices = range(len(segment_groups))
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_file), i)
            for i in indices
        ]:
            future.result()
    finally:
        pool.shutdown(cancel_futures=True)

    for index, segments in enumerate(segment_groups):
        partition = parse_partition_path(
            unquote(segments[0].file).rpartition("/")[0], len(columns)
        )
        source = f"{scratch_dir.path}/{index}"
        target = f"{stage}/new/{partition_path(columns, partition)}"
        for name in files.glob_relative(spark, source, "*.parquet"):
            files.move(spark, f"{source}/{name}", f"{target}/{name}")
    scratch_dir.remove()


def _read_stretches(
    spark: SparkSession, schema: StructType, stretches: Sequence[Row]
) -> DataFrame:
    def read_files(*segments: Row) -> DataFrame:
        return spark.read.schema(schema).parquet(
            *(files.uri_to_glob(s.file) for s in segments)
        )

    dfs = [
        read_files(segment).filter(
            col("_metadata.row_index").between(segment.first, segment.last)
        )
        for segment in stretches
        if not segment.is_whole
    ]
    if whole_files := [segment for segment in stretches if segment.is_whole]:
        dfs.append(read_files(*whole_files))
    return reduce(DataFrame.union, dfs)
