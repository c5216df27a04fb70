"""End-to-end batch pipeline, from CSV files to gold, features and models."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.forecasting.families import SMOOTHING, TRAINERS, TREND_SEASONALITY
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.totals import monthly_totals_with_counts
from tallyhouse.plans.bronze import extract
from tallyhouse.plans.gold import build_features, build_gold, publish_features
from tallyhouse.plans.silver import create_sales_view, silver_lines, transform
from tallyhouse.plans.sql import SELECT_ALL, run_sql
from tallyhouse.plans.training import train_product_lines
from tallyhouse.schema import GOLD_KEY
from tallyhouse.sources import files
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.warehouse import Warehouse

# Maps each stage, in execution order, to its upstream stage.
STAGE_INPUTS = {
    "bronze": None,
    "silver": "bronze",
    "gold": "silver",
    "sql_scan": "silver",
    "features": "silver",
    SMOOTHING: "features",
    TREND_SEASONALITY: "features",
}


def run_etl(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite bronze, silver, gold and the features, and return gold joined to the features.

    The features contain the same totals as gold, so they are derived from it to scan silver once.
    """
    gold = build_gold(warehouse, transform(warehouse, extract(warehouse, csv_path)))
    return null_safe_join(gold, publish_features(warehouse, gold), GOLD_KEY)


def layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return silver's ``row_count`` with the gold and feature totals per product line and month."""
    counts = monthly_totals_with_counts(silver_lines(warehouse)).select(
        *GOLD_KEY, "row_count"
    )
    layers = [
        counts,
        warehouse.gold.read(),
        read_dataset(warehouse.spark, warehouse.features),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layers)
    measures = [
        F.sum(name).alias(name) for name in unioned.columns if name not in GOLD_KEY
    ]
    return unioned.groupBy(*GOLD_KEY).agg(*measures)


@dataclass(frozen=True)
class FullRun:
    """A full pipeline run that can be resumed by rerunning it with the same ``run_id``.

    Each stage writes a checkpoint to the warehouse with its output ID and that of its upstream
    stage. A stage is finished only while this lineage is intact back to the CSV directory, so
    partial output from an interrupted stage and results built from stale input are never read.
    """

    warehouse: Warehouse
    csv_path: str
    run_id: str

    def run(self, stages: Iterable[str] = STAGE_INPUTS) -> list[str]:
        """Run the given stages, skipping finished ones, and return the names of those executed."""
        executed = []
        for stage in stages:
            if not self.is_finished(stage):
                self.run_stage(stage)
                executed.append(stage)
        return executed

    def run_stage(self, stage: str) -> None:
        """Run one stage even if it is already finished, invalidating its downstream stages."""
        source = self._source_of(stage)
        if source is None:
            raise RuntimeError(
                f"stage {stage} needs {STAGE_INPUTS[stage]} to finish first"
            )
        self._record(stage, source, output=None)
        try:
            self.job_of(stage)()
        except Exception as error:
            error.add_note(
                f"stage {stage} of run {self.run_id} failed; run it again to resume"
            )
            raise
        self._record(stage, source, output=uuid.uuid4().hex)

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage's stored output is complete and belongs to this run."""
        return self._output_of(stage) is not None

    def job_of(self, stage: str) -> Callable[[], object]:
        """Return the callable that executes a stage."""
        warehouse = self.warehouse
        return {
            "bronze": lambda: extract(warehouse, self.csv_path),
            "silver": lambda: transform(
                warehouse, read_dataset(warehouse.spark, warehouse.bronze)
            ),
            "gold": lambda: build_gold(warehouse, silver_lines(warehouse)),
            "sql_scan": lambda: self._scan()
            .write.format("noop")
            .mode("overwrite")
            .save(),
            "features": lambda: build_features(warehouse, silver_lines(warehouse)),
            SMOOTHING: lambda: train_product_lines(warehouse, SMOOTHING),
            TREND_SEASONALITY: lambda: train_product_lines(
                warehouse, TREND_SEASONALITY
            ),
        }[stage]

    def summary(self) -> DataFrame:
        """Return each stage's ``row_count`` and, where applicable, its ``total_quantity``."""
        if unfinished := [
            stage for stage in STAGE_INPUTS if not self.is_finished(stage)
        ]:
            raise RuntimeError(f"run {self.run_id} has unfinished stages: {unfinished}")
        warehouse = self.warehouse
        outputs = {
            "bronze": (read_dataset(warehouse.spark, warehouse.bronze), None),
            "silver": (silver_lines(warehouse), "quantityordered"),
            "gold": (warehouse.gold.read(), "total_quantity"),
            "sql_scan": (self._scan(), "quantityordered"),
            "features": (
                read_dataset(warehouse.spark, warehouse.features),
                "monthly_quantity",
            ),
        } | {family: (warehouse.line_models.load(family), None) for family in TRAINERS}
        stage_metrics = [
            df.select(
                lit(stage).alias("stage"),
                count("*").alias("row_count"),
                (sum_or_zero(name) if name else lit(None).cast("bigint")).alias(
                    "total_quantity"
                ),
            )
            for stage, (df, name) in outputs.items()
        ]
        return reduce(DataFrame.union, stage_metrics)

    def _scan(self) -> DataFrame:
        """Select all of silver through the SQL view, to verify that dashboards can read it."""
        create_sales_view(self.warehouse)
        return run_sql(
            self.warehouse.spark, SELECT_ALL, table=self.warehouse.sales_view
        )

    def _source_of(self, stage: str) -> str | None:
        upstream = STAGE_INPUTS[stage]
        return (
            self._output_of(upstream)
            if upstream
            else f"{self.run_id} of {self.csv_path}"
        )

    def _output_of(self, stage: str) -> str | None:
        record = files.read_json(self.warehouse.spark, self._record_path(stage))
        return (
            record["output"]
            if record and record["source"] == self._source_of(stage)
            else None
        )

    def _record(self, stage: str, source: str, output: str | None) -> None:
        record = {"source": source, "output": output}
        files.write_json(self.warehouse.spark, self._record_path(stage), record)

    def _record_path(self, stage: str) -> str:
        return self.warehouse.folder(f"stages/{stage}.json")
