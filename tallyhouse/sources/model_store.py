"""Table-backed storage for fitted models, with one row per family and series."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.operators.versions import current_models
from tallyhouse.schema import MODEL_TYPES
from tallyhouse.sources.datasets import rebalance, parquet_writer
from tallyhouse.sources.partitions import (
    partition_pruning_sql,
    collect_partitions,
    with_partition_keys,
)
from tallyhouse.sources.rewrite import rewrite_partitions
from tallyhouse.sources.table import Table


@dataclass(frozen=True)
class ModelStore:
    """A model table partitioned by family. Series names are stored as data, so any name is safe."""

    table: Table

    def load(self, family: str | None = None) -> DataFrame:
        """Load all models, or a single family's models using partition pruning."""
        models_df = self.table.read_with_keys()
        if family is not None:
            models_df = models_df.filter(partition_pruning_sql("family")).filter(
                col("family") == family
            )
        return models_df.select(*MODEL_TYPES)

    def save_trained(self, family: str, fitted_df: DataFrame) -> None:
        """Add training run metadata to the fitted models and overwrite the family's partition.

        Other families are unaffected and can be trained concurrently.
        """
        run_metadata = {"family": lit(family), "trained_at": lit(datetime.now(UTC))}
        model_id = xxhash64("series", *run_metadata.values())
        models_df = to_store_schema(
            fitted_df.withColumns(run_metadata | {"model_id": model_id})
        )
        table_existed = self.table.exists()
        self.table.open(models_df.schema)

        # Skip staging: it would block readers of other families, and models can be retrained.
        keyed_df = with_partition_keys(models_df, ["family"])
        partition_cols = self.table.folder_columns()
        with parquet_writer(
            rebalance(keyed_df, partition_cols), partition_cols
        ) as writer:
            writer.save(
                self.table.path, mode="overwrite", partitionOverwriteMode="dynamic"
            )
        self.table.register()
        if table_existed:
            # Dynamic overwrite is a no-op for a run with no series, so remove any stale models.
            stale_df = self.load(family).filter(
                col("trained_at") != run_metadata["trained_at"]
            )
            if not stale_df.isEmpty():
                self.update(family, lambda df: df.limit(0))

    def update(self, family: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to a family's models and overwrite them with the result."""
        self.table.publish()
        existing_df = self.load(family)
        rewrite_partitions(
            self.table,
            transform(existing_df),
            collect_partitions(existing_df, self.table.partition_by),
        )

    def upsert(self, models_df: DataFrame) -> None:
        """Upsert models, keeping the latest per family and series. Other series are unchanged."""
        models_df = to_store_schema(models_df)
        self.table.open(models_df.schema)
        partitions = collect_partitions(models_df, self.table.partition_by)
        rewrite_partitions(
            self.table,
            current_models(self.table.read(partitions).unionByName(models_df)),
            partitions,
        )


def to_store_schema(models_df: DataFrame) -> DataFrame:
    """Select exactly the model store's columns, filling missing ones with nulls."""
    existing_cols = set(models_df.columns)
    missing_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in MODEL_TYPES.items()
        if name not in existing_cols
    }
    return models_df.withColumns(missing_cols).select(*MODEL_TYPES)
