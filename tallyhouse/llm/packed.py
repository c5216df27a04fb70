"""Pack numeric arrays into binary columns, so Spark shuffles one row instead of thousands."""

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from tallyhouse.llm.words import group_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary row."""
    byte_offsets = offsets * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike) -> np.ndarray:
    """Unpack all rows into one flat array, skipping null rows."""
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if chunk.null_count < len(chunk):
            _, offsets, data = chunk.buffers()
            start, end = np.frombuffer(offsets, np.int32)[
                [chunk.offset, chunk.offset + len(chunk)]
            ]
            parts.append(data[start:end])
    return np.frombuffer(parts[0] if len(parts) == 1 else b"".join(parts), dtype)


def get_offsets(column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike) -> np.ndarray:
    """Return the offsets needed to pack one result per value of ``column`` into matching rows."""
    return (
        group_offsets(pc.binary_length(column).fill_null(0).to_numpy())
        // np.dtype(dtype).itemsize
    )


def compress_array(values: np.ndarray) -> pa.Array:
    """Compress a large array into a single binary row.

    Bytes are first grouped by significance (byte shuffle), because the high bytes of small counts
    and sorted hashes barely vary.
    """
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return pa.array(
        [len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)]
    )


def decompress_array(
    column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike
) -> np.ndarray:
    """Decompress rows produced by ``compress_array`` into one flat array, skipping null rows."""
    parts = [np.zeros(0, dtype)]
    for row in (scalar.as_buffer() for scalar in column if scalar.is_valid):
        byte_planes = np.frombuffer(
            pa.decompress(row[8:], int.from_bytes(row[:8]), "zstd"), np.uint8
        )
        parts.append(
            np.column_stack(np.split(byte_planes, parts[0].itemsize))
            .view(dtype)
            .ravel()
        )
    return np.concatenate(parts)


def group_shards_round_robin(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by ``shard``, assigning shards to partitions round-robin. Hashing would cause skew."""
    n_partitions = min(
        n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    repartitioned = df.withColumn("task", col("shard") % n_partitions).repartitionById(
        n_partitions, "task"
    )
    return repartitioned.groupBy("task", "shard")


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each hash's shard id. Shards are hash ranges, so sorted keys give sorted shard ids."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def get_shard_offsets(*sorted_shards: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct shard ids across the sorted arrays, then each array's shard offsets."""
    distinct_per_array = [
        shards[np.flatnonzero(np.diff(shards, prepend=-1))] for shards in sorted_shards
    ]
    shard_ids = np.unique(np.concatenate(distinct_per_array))
    offsets = (
        np.append(np.searchsorted(shards, shard_ids), len(shards))
        for shards in sorted_shards
    )
    return shard_ids.astype(np.int32), *offsets
