"""Incrementally load new CSV files into an existing warehouse."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tallyhouse.operators.cleaning import clean_lines, with_order_month
from tallyhouse.plans.gold import publish_features
from tallyhouse.plans.maintenance import refresh_gold
from tallyhouse.sources import files
from tallyhouse.sources.appends import (
    append_idempotently,
    read_batch_rows,
    has_commit_markers,
    is_appended,
)
from tallyhouse.sources.csv_files import list_files, read_with_lineage
from tallyhouse.sources.warehouse import Warehouse

FILES_PER_LOAD = 10_000


def load_new_files(
    warehouse: Warehouse, csv_path: str, files_per_load: int = FILES_PER_LOAD
) -> int:
    """Load new files into bronze, silver, gold and the features, and return the file count.

    Each load records its files up front and every step is idempotent, so the next call resumes an
    interrupted load before looking for more files. Totals for the affected months are recomputed
    from silver, which keeps them correct across compactions and merges.
    """
    if not (warehouse.bronze_table.exists() and warehouse.gold.exists()):
        raise ValueError(
            f"{warehouse.root} has nothing to add to; run a full load first"
        )
    journal, n_files = LoadJournal(warehouse), 0
    while load := journal.unfinished() or journal.begin(csv_path, files_per_load):
        refresh_gold(warehouse.gold, warehouse.silver, _append_load(warehouse, load))
        publish_features(warehouse, warehouse.gold.read())
        journal.finish(load)
        n_files += len(load["files"])
    return n_files


class LoadJournal:
    """A journal with one record per load, stored under bronze so overwriting bronze resets it."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._bronze = warehouse.bronze_table
        self._folder = f"{warehouse.bronze}/_loads"

    def unfinished(self) -> dict | None:
        """Return the load that was started but not finished, if any."""
        latest = self._latest()
        is_pending = latest and not files.exists(
            self._spark, self._path(latest, "done")
        )
        return latest if is_pending else None

    def begin(self, csv_path: str, max_files: int) -> dict | None:
        """Record and return a load of the next files not in bronze, or None if there are none."""
        latest = self._latest() or self._start()
        pending = list_files(self._spark, csv_path).join(
            self._loaded(), "source_file", "left_anti"
        )
        uris = [uri for (uri,) in pending.orderBy("source_file").take(max_files)]
        if not uris:
            return None
        load = {
            "sender": latest["sender"],
            "number": latest["number"] + 1,
            "files": uris,
        }
        load["at"] = datetime.now(UTC).isoformat()
        files.write_json(self._spark, self._path(load, "json"), load)
        return load

    def finish(self, load: dict) -> None:
        """Mark a load as complete in all layers."""
        files.write_json(self._spark, self._path(load, "done"), {})

    def _start(self) -> dict:
        """Initialize the journal with the full load's files, so bronze is scanned only once."""
        if has_commit_markers(self._bronze):
            raise ValueError(
                f"a stream feeds {self._bronze.path}; its files would be loaded twice"
            )
        initial_df = self._bronze.read().select("source_file").distinct()
        initial_df.write.mode("append").parquet(f"{self._folder}/first")
        load = {"sender": uuid.uuid4().hex, "number": 0, "files": []}
        self.finish(load)
        files.write_json(self._spark, self._path(load, "json"), load)
        return load

    def _loaded(self) -> DataFrame:
        records = self._spark.read.schema("files array<string>").json(
            f"{self._folder}/*.json"
        )
        initial_df = self._spark.read.schema("source_file string").parquet(
            f"{self._folder}/first"
        )
        return initial_df.union(records.select(explode("files")))

    def _latest(self) -> dict | None:
        names = reversed(files.glob_relative(self._spark, self._folder, "*.json"))
        records = (
            files.read_json(self._spark, f"{self._folder}/{name}") for name in names
        )
        return next(filter(None, records), None)

    def _path(self, load: dict, kind: str) -> str:
        return f"{self._folder}/{load['number']:09}.{kind}"


def _append_load(warehouse: Warehouse, load: dict) -> DataFrame:
    """Idempotently append a load's rows to bronze and silver, and return the cleaned rows."""
    bronze = warehouse.bronze_table
    batch_key = (load["sender"], load["number"])
    if not is_appended(bronze, *batch_key):
        paths = [files.uri_to_glob(uri) for uri in load["files"]]
        raw = read_with_lineage(
            warehouse.spark, paths, datetime.fromisoformat(load["at"])
        )
        append_idempotently(bronze, raw, *batch_key)
    lines = with_order_month(clean_lines(read_batch_rows(bronze, *batch_key)))
    append_idempotently(warehouse.silver, lines, *batch_key)
    return lines
