"""Streaming jobs that update aggregates as order lines arrive.

None uses a watermark: orders can arrive months late and must still be counted.

The gold and forecast tracking jobs stream from the silver table. A new silver file may contain new
lines, or existing ones rewritten by a compaction or merge. Each batch therefore only identifies the
affected months, whose totals are recomputed from silver. Both of these streams are stateless.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    last_day,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.forecasting.scoring import attainment, get_latest_forecasts
from tallyhouse.forecasting.series import aggregate_series_totals
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.cleaning import with_order_month
from tallyhouse.operators.totals import monthly_totals
from tallyhouse.plans.maintenance import refresh_gold
from tallyhouse.schema import ORDER_TYPES
from tallyhouse.session import materialized, scratch_copy
from tallyhouse.sources.partitions import (
    Partition,
    partition_filter,
    collect_partitions,
)
from tallyhouse.sources.rewrite import rewrite_partitions, upsert
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sinks import LARGE_STATE_SETTINGS, apply_updates, start

DAY_KEY = ("productline", "orderdate")


def keep_gold_current(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Upsert the monthly totals affected by each batch of new silver files into gold."""
    lines = stream_silver(warehouse.silver)
    gold = warehouse.gold
    gold.open(monthly_totals(lines).schema)
    sink = _refresh_partitions_sink(
        lines, warehouse.silver, partial(refresh_gold, gold, warehouse.silver)
    )
    return start(sink, warehouse, "gold", every)


def keep_daily_sales_current(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals per product line from deduplicated order lines.

    Duplicates can arrive arbitrarily late, so every line is retained in state, as a digest instead
    of its 25 columns.
    """
    deduplicated_df = (
        lines.filter(col("orderdate").isNotNull())
        .select(*DAY_KEY, "sales", _line_digest().alias("digest"))
        .transform(_deduplicate_within_batches)
        .dropDuplicates(["digest"])
    )
    totals_df = deduplicated_df.groupBy(*DAY_KEY).agg(
        count("*").alias("n_lines"), money_sum("sales").alias("total_sales")
    )
    table = warehouse.daily_sales
    table.open(totals_df.schema)
    sink = apply_updates(
        totals_df, lambda updates_df: upsert(table, updates_df, DAY_KEY)
    )
    return start(sink, warehouse, "daily_sales", every, LARGE_STATE_SETTINGS)


def track_forecasts(
    warehouse: Warehouse, forecast_history_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each product's monthly sales in silver against its latest forecasts for that month.

    Only months with both new files and forecasts are read and rewritten. Forecasts are a snapshot
    of ``forecast_history_df`` taken when the stream starts.
    """
    silver = warehouse.silver
    table = warehouse.forecast_tracking
    forecasts_df = materialized(get_latest_forecasts(forecast_history_df))
    new_lines = _stream_new_lines(silver, collect_partitions(forecasts_df, ["ds"]))

    def compute_attainment(months: Sequence[Partition]) -> DataFrame:
        lines = silver.read().filter(partition_filter(["order_month"], months))
        month_forecasts_df = forecasts_df.filter(partition_filter(["ds"], months))
        return attainment(
            month_forecasts_df, aggregate_series_totals(lines, "productcode")
        )

    def refresh(affected_partitions_df: DataFrame) -> None:
        if months := collect_partitions(affected_partitions_df, ["order_month"]):
            rewrite_partitions(table, compute_attainment(months), months)

    # Another application may have added partitions to months that had no forecasts until now.
    silver.register()
    table.open(compute_attainment([]).schema)
    sink = _refresh_partitions_sink(new_lines, silver, refresh)
    return start(sink, warehouse, "forecast_tracking", every)


def stream_silver(silver: Table) -> DataFrame:
    """Stream order lines from silver's files using the table's schema.

    Files removed by a rewrite before being read are skipped; their replacements are read later.
    """
    reader = silver.spark.readStream.schema(silver.read().drop("order_month").schema)
    return reader.options(recursiveFileLookup=True, ignoreMissingFiles=True).parquet(
        silver.path
    )


def _stream_new_lines(silver: Table, months: Sequence[Partition]) -> DataFrame:
    """Stream the ``productline`` and ``orderdate`` of new silver lines in the given months.

    Projections and filters in a sink aren't pushed down to the scan, so they are applied to the
    stream itself. The date range lets Parquet skip files from earlier and later months.
    """
    month_starts = lit([month for (month,) in months]).cast("array<date>")
    in_range = col("orderdate").between(
        array_min(month_starts), last_day(array_max(month_starts))
    )
    lines = with_order_month(stream_silver(silver).filter(in_range))
    return lines.filter(partition_filter(["order_month"], months)).select(
        "productline", "orderdate"
    )


def _refresh_partitions_sink(
    lines: DataFrame, silver: Table, refresh: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a sink that calls ``refresh`` with each batch's distinct (product line, month) pairs."""

    def refresh_batch(batch_df: DataFrame, _batch_id: int) -> None:
        partitions_df = (
            with_order_month(batch_df).select(*silver.partition_by).distinct()
        )
        with scratch_copy(partitions_df) as affected_partitions_df:
            # Partitions written by another application may be missing from this session's catalog.
            silver.add_partitions(
                collect_partitions(affected_partitions_df, silver.partition_by)
            )
            refresh(affected_partitions_df)

    return lines.writeStream.foreachBatch(refresh_batch)


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all copies of a
    heavily duplicated line would otherwise go to one task and cause skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def _line_digest() -> Column:
    """Return the SHA-256 digest of the order columns. Adding 0.0 normalizes -0.0 to 0.0."""
    values = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in ORDER_TYPES.items()
    ]
    return unhex(sha2(to_json(struct(*values)), 256))
