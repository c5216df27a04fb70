"""Ingest raw CSV exports into the bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import utc_date
from tallyhouse.sources.csv_files import read_with_lineage
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.warehouse import Warehouse


def extract(
    warehouse: Warehouse, csv_path: str, ingestion_time: datetime | None = None
) -> DataFrame:
    """Overwrite the bronze table with the CSV rows, read as strings, and return it.

    Each row records its source file and ``ingestion_time``, which defaults to the current time.
    """
    warehouse.bronze_table.replace(
        read_with_lineage(warehouse.spark, csv_path, ingestion_time)
    )
    return warehouse.bronze_table.read()


def store_by_ingestion_date(bronze_df: DataFrame, path: str) -> DataFrame:
    """Write bronze rows partitioned by UTC ingestion date, so each load can be read separately."""
    dated_df = bronze_df.withColumn("ingestion_date", utc_date("ingestion_time"))
    return write_dataset(dated_df, path, ["ingestion_date"])
