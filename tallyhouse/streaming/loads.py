"""Streaming jobs that load order lines into bronze and silver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.cleaning import clean_lines, with_order_month
from tallyhouse.operators.versions import latest_corrections
from tallyhouse.plans.maintenance import merge_deduplicated_corrections
from tallyhouse.plans.silver import create_sales_view
from tallyhouse.schema import BRONZE_TYPES, to_ddl
from tallyhouse.sources import files
from tallyhouse.sources.csv_files import read_with_lineage, stream_files
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sinks import (
    LARGE_STATE_SETTINGS,
    append_rows,
    apply_updates,
    start,
)

FILES_PER_BATCH = 10_000


def ingest_csv(
    warehouse: Warehouse,
    csv_path: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each new CSV file in a directory to bronze exactly once.

    The stream tracks the files, and each batch is loaded with the same reader and string schema as
    ``extract``, so both produce the same rows.
    """
    spark = warehouse.spark
    bronze = warehouse.bronze_table
    if files.exists(spark, f"{bronze.path}/_SUCCESS"):
        raise ValueError(
            f"a batch job wrote {bronze.path}; a stream would load its files again"
        )

    def read_files(new_files_df: DataFrame) -> DataFrame:
        uris = new_files_df.take(files_per_batch)
        return read_with_lineage(spark, [files.uri_to_glob(uri) for (uri,) in uris])

    bronze.open(StructType.fromDDL(to_ddl(BRONZE_TYPES)))
    sink = append_rows(
        stream_files(spark, csv_path, files_per_batch), bronze, read_files
    )
    return start(sink, warehouse, "bronze", every)


def append_silver(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean a bronze stream and append it to silver's partitions, including late-arriving rows."""
    lines = clean_lines(bronze)
    warehouse.silver.open(with_order_month(lines).schema)
    create_sales_view(warehouse)
    return start(
        append_rows(lines, warehouse.silver, with_order_month),
        warehouse,
        "silver",
        every,
    )


def apply_corrections(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of corrections into silver, keeping the latest change per order line.

    The state store retains the latest correction for each line, including deletes. An out-of-order
    change therefore cannot overwrite a newer one or restore a deleted line.
    """
    sink = apply_updates(
        latest_corrections(corrections),
        lambda latest_df: merge_deduplicated_corrections(warehouse.silver, latest_df),
    )
    return start(sink, warehouse, "corrections", every, LARGE_STATE_SETTINGS)
