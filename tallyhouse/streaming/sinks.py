"""Shared sinks and helpers for starting streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import default_settings, scratch_copy
from tallyhouse.sources.appends import append_idempotently, is_appended
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
# Keep unbounded state on disk; each batch uploads only its new state files.
LARGE_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Share one memory limit, ``maxMemoryUsageMB``, across all state stores on an executor.
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    # With changelog checkpointing, rows stay in the write buffer after a batch, exhausting that
    # limit, and a restart replays them all into it. Disabling it flushes them on every batch.
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "false",
    # Otherwise each store preallocates megabytes of disk space, regardless of its row count.
    f"{_ROCKSDB}.allowFAllocate": "false",
}


def append_rows(
    stream_df: DataFrame, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a sink that appends each transformed batch to a table that batch jobs may also modify."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not is_appended(table, query_id, batch_id):
            append_idempotently(table, transform(batch_df), query_id, batch_id)

    return stream_df.writeStream.foreachBatch(append_batch)


def apply_updates(
    aggregated_df: DataFrame, write_updates: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a sink that passes each batch's updated aggregate rows to ``write_updates``.

    The rows hold cumulative values rather than deltas, so applying them is idempotent. They are
    materialized first because the streaming state must be updated exactly once per batch.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_copy(batch_df) as updates_df:
            write_updates(updates_df)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(apply_batch)


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the warehouse."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).queryName(f"{warehouse.namespace}_{name}")
    # A query copies the session config at startup, so the settings outlast this block.
    with default_settings(warehouse.spark, settings or {}):
        return writer.start(checkpointLocation=warehouse.folder(f"checkpoints/{name}"))
