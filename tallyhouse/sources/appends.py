"""Exactly-once batch appends to a table.

Spark's file sink relies on a metadata log that all readers must use and no other job may
invalidate, which rules out merges and compaction. Here the table stays plain Parquet: file names
include the batch ID, and a commit marker records whether each writer's latest batch is complete.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources import files
from tallyhouse.sources.table import Table

COMMIT_MARKERS_FOLDER = "_receipts"


def append_idempotently(
    table: Table, df: DataFrame, writer_id: str, batch_id: int
) -> None:
    """Append a batch, skipping rows already written by an earlier attempt.

    Each writer must use increasing batch IDs and supply the same rows on every retry.
    """
    if is_appended(table, writer_id, batch_id):
        return
    table.open(df.schema)
    marker_path = _commit_marker_path(table, writer_id)
    marker = files.read_json(table.spark, marker_path)
    if not (marker and marker["complete"]) and files.exists(table.spark, marker_path):
        table.register()
        df = df.exceptAll(
            read_batch_rows(table, writer_id, batch_id).select(*df.columns)
        )
    files.write_json(table.spark, marker_path, {"batch": batch_id, "complete": False})
    table.append(df, _file_prefix(writer_id, batch_id))
    files.write_json(table.spark, marker_path, {"batch": batch_id, "complete": True})


def is_appended(table: Table, writer_id: str, batch_id: int) -> bool:
    """Return whether the batch has been fully committed to the table."""
    marker = files.read_json(table.spark, _commit_marker_path(table, writer_id))
    return bool(marker and marker["complete"] and marker["batch"] >= batch_id)


def read_batch_rows(table: Table, writer_id: str, batch_id: int) -> DataFrame:
    """Read only the files appended by a batch. Valid until those files are rewritten."""
    prefix = f"{_file_prefix(writer_id, batch_id)}-"
    return table.read().filter(col("_metadata.file_name").startswith(prefix))


def has_commit_markers(table: Table) -> bool:
    """Return whether any writer has appended a batch since the table was last replaced."""
    return files.exists(table.spark, f"{table.path}/{COMMIT_MARKERS_FOLDER}")


def has_unfinished_batch(table: Table) -> bool:
    """Check for a partially appended batch, whose files must not be renamed until it commits."""
    paths = files.list_children(table.spark, f"{table.path}/{COMMIT_MARKERS_FOLDER}")
    markers = [files.read_json(table.spark, path) for path in paths]
    return not all(marker and marker["complete"] for marker in markers)


def _commit_marker_path(table: Table, writer_id: str) -> str:
    return f"{table.path}/{COMMIT_MARKERS_FOLDER}/{writer_id}.json"


def _file_prefix(writer_id: str, batch_id: int) -> str:
    return f"part-{writer_id}-{batch_id}"
