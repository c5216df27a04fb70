"""Incremental line hash counts, stored LSM-style as levels of sorted Parquet runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.session import scratch_copy
from tallyhouse.sources import files

RUN_SCHEMA = "line_hash binary, n_documents bigint"


class LineRuns:
    """Tracks the lines that occur in at least ``min_documents`` documents over successive batches.

    Each batch is sort-merge anti-joined against the lines already stored as frequent, and the rest
    is written as a new level 0 run. When a level has ``fan_in`` runs, they are compacted into one
    run on the next level, so a hash is rewritten only a logarithmic number of times.

    A versioned manifest, written last, lists the runs and the committed batches. An interrupted job
    therefore leaves the previous state intact, and adding a batch is idempotent. The folder
    supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_documents: int, fan_in: int = 4
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        self._own_runs: dict[str, files.ScratchFolder] = {}
        empty_manifest = {
            "number": 0,
            "min_documents": min_documents,
            "batches": [],
            "levels": [[]],
        }
        self._manifest = self._newest_manifest() or empty_manifest
        if self._manifest["min_documents"] != min_documents:
            raise ValueError(
                f"{folder} counts up to {self._manifest['min_documents']} documents"
            )

    @property
    def runs_per_level(self) -> list[int]:
        return [len(runs) for runs in self._manifest["levels"]]

    def add(self, batch_id: str, counts: DataFrame) -> None:
        """Add a batch's ``line_hash, n_documents`` counts and compact any full levels."""
        if batch_id in self._manifest["batches"]:
            return
        known_frequent = self._read(self._all_runs()).filter(self._is_frequent())
        levels = [list(runs) for runs in self._manifest["levels"]] + [[]]
        # Without the copy, the join may be pushed below the aggregation, where common lines skew it.
        with scratch_copy(counts) as staged_counts:
            new_counts = staged_counts.join(
                known_frequent.hint("merge"), "line_hash", "left_anti"
            )
            levels[0].append(self._write(new_counts))
        for runs, next_level in zip(levels, levels[1:]):
            if len(runs) >= self._fan_in:
                next_level.append(self._write(self._merged(runs)))
                runs.clear()
        self._commit(batch_id, levels if levels[-1] else levels[:-1])

    def frequent(self) -> DataFrame:
        """Return each ``line_hash`` whose count across all batches reaches ``min_documents``."""
        return (
            self._merged(self._all_runs())
            .filter(self._is_frequent())
            .select("line_hash")
        )

    def _is_frequent(self) -> Column:
        return col("n_documents") >= self._manifest["min_documents"]

    def _all_runs(self) -> list[str]:
        return [run for runs in self._manifest["levels"] for run in runs]

    def _read(self, runs: list[str]) -> DataFrame:
        paths = [f"{self._folder}/runs/{run}" for run in runs]
        return self._spark.read.schema(RUN_SCHEMA).parquet(*paths)

    def _merged(self, runs: list[str]) -> DataFrame:
        return (
            self._read(runs)
            .groupBy("line_hash")
            .agg(F.sum("n_documents").alias("n_documents"))
        )

    def _write(self, counts: DataFrame) -> str:
        folder = files.ScratchFolder(self._spark, f"{self._folder}/runs")
        counts.sortWithinPartitions("line_hash").write.parquet(folder.path)
        run = folder.path.rpartition("/")[2]
        self._own_runs[run] = folder
        return run

    def _commit(self, batch_id: str, levels: list[list[str]]) -> None:
        """Write a new manifest, then delete any superseded runs that this instance wrote."""
        version = self._manifest["number"] + 1
        batch_ids = [*self._manifest["batches"], batch_id]
        manifest = self._manifest | {
            "number": version,
            "batches": batch_ids,
            "levels": levels,
        }
        files.write_json(
            self._spark, f"{self._folder}/manifests/{version:012}.json", manifest
        )
        self._manifest = manifest
        for run in self._own_runs.keys() - set(self._all_runs()):
            self._own_runs.pop(run).remove()

    def _newest_manifest(self) -> dict | None:
        newest_first = reversed(
            files.list_children(self._spark, f"{self._folder}/manifests")
        )
        return next(
            filter(None, (files.read_json(self._spark, path) for path in newest_first)),
            None,
        )
