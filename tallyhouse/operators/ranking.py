"""Top-N ranking and running sums for data too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import materialized


def top_rows(df: DataFrame, top_n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the first ``top_n`` rows with a leading ``position`` column.

    Each task emits only its local top N.
    """
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(top_n).select(position, "*")


def with_running_sums(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum ``running_<c>`` and a group total ``overall_<c>`` per column.

    A plain window would move a whole group, or the whole table, into one task. Instead, rows are
    evenly range-partitioned, summed within each partition, and offset by the totals of preceding
    partitions. The partitioned data is materialized because range boundaries are sampled and must
    be identical on both sides of the join.
    """
    partitioned_df = materialized(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_key = [*group_by, "_slice"]

    group_window = Window.partitionBy(*group_by)
    prior_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy(*partition_key).agg(
        *(F.sum(c).alias(c) for c in columns)
    )
    offsets = subtotals.select(
        *partition_key,
        *(
            coalesce(F.sum(c).over(prior_window), lit(0)).alias(f"_before_{c}")
            for c in columns
        ),
        *(F.sum(c).over(group_window).alias(f"overall_{c}") for c in columns),
    )

    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{c}": col(f"_before_{c}") + F.sum(c).over(running_window)
        for c in columns
    }
    return (
        null_safe_join(partitioned_df, offsets, partition_key)
        .withColumns(running_sums)
        .drop("_slice", *(f"_before_{c}" for c in columns))
    )
