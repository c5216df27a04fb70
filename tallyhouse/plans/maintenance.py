"""Changing silver and gold in place, touching only the partitions concerned.

Each job can be run again, after a success or a stop, and ends with the same table.
"""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit, make_date

from tallyhouse.functions.dates import year_and_month
from tallyhouse.operators.cleaning import clean_lines, with_order_month
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.operators.key_filter import scratch_split
from tallyhouse.operators.layout import (
    plan_file_segments,
    files_to_compact,
    with_file_position,
    sort_by_zorder,
)
from tallyhouse.operators.totals import monthly_totals
from tallyhouse.operators.versions import (
    apply_corrections,
    affected_lines,
    latest_corrections,
)
from tallyhouse.schema import GOLD_KEY, LINE_KEY
from tallyhouse.session import scratch_copy
from tallyhouse.sources import files
from tallyhouse.sources.datasets import ROWS_PER_FILE, write_dataset
from tallyhouse.sources.partitions import (
    Partition,
    partition_filter,
    collect_partitions,
)
from tallyhouse.sources.rewrite import FILE_SLOT, rewrite_partitions
from tallyhouse.sources.table import Table

ZORDER_COLUMNS = ("orderdate", "productcode")
# A file with fewer rows is not worth a job of its own.
MIN_CONCATENATED_ROWS = 50_000


def merge_corrections(
    silver: Table, corrections: DataFrame, gold: Table | None = None
) -> None:
    """Apply the newest correction of each line to silver, and to ``gold`` if it is given."""
    with scratch_copy(latest_corrections(corrections)) as winners:
        merge_deduplicated_corrections(silver, winners, gold)


def merge_deduplicated_corrections(
    silver: Table, winners: DataFrame, gold: Table | None = None
) -> None:
    """Apply corrections of which there is at most one per line.

    The corrections tell which partitions gain a line, and a pass over the keys of the others finds
    those that lose one; only these two kinds are read in full. Gold goes first, because once silver
    has lost a deleted line, a rerun could no longer tell which month it was in.

    Only lines that a correction may name are joined and shuffled. The others are copied as they are
    read, and a partition's corrected lines get a file beside them.
    """
    silver.publish()
    added = with_order_month(winners.filter(~col("is_delete")))
    gains_line = partition_filter(
        silver.folder_columns(), collect_partitions(added, silver.partition_by)
    )
    searched = silver.read_with_keys().filter(~gains_line.eqNullSafe(True))
    touched = with_order_month(affected_lines(searched, winners))
    if gold:
        with scratch_copy(touched.select(*silver.partition_by).distinct()) as months:
            refresh_gold(gold, silver, months, winners)
            partitions = collect_partitions(months, silver.partition_by)
    else:
        partitions = collect_partitions(touched, silver.partition_by)
    with scratch_split(silver.read(partitions), winners.select(*LINE_KEY)) as (
        named,
        others,
    ):
        corrected = with_order_month(
            apply_corrections(named.drop("order_month"), winners)
        )
        rewrite_partitions(silver, corrected, partitions, carried_over=others)


def refresh_gold(
    gold: Table, silver: Table, touched: DataFrame, winners: DataFrame | None = None
) -> None:
    """Recompute gold for each ``productline`` and ``order_month`` in ``touched``.

    Only those partitions of silver are read, and any ``winners`` that it hasn't got yet are applied
    to them. Totals are summed afresh, not adjusted, so that no rounding accumulates and a repeated
    refresh changes nothing.
    """
    gold.publish()
    with scratch_copy(touched.select(*silver.partition_by).distinct()) as months:
        lines = silver.read(collect_partitions(months, silver.partition_by)).drop(
            "order_month"
        )
        fresh = monthly_totals(
            lines if winners is None else apply_corrections(lines, winners)
        )
        groups = months.select("productline", *year_and_month("order_month"))
        rewrite_partitions(
            gold,
            null_safe_join(gold.read(), groups, GOLD_KEY, "left_anti").unionByName(
                fresh
            ),
        )


def backfill(
    silver: Table,
    bronze: DataFrame,
    first_day: date,
    last_day: date,
    gold: Table | None = None,
) -> None:
    """Replace silver's rows of a date range, both ends included, with the cleaned bronze rows.

    If ``gold`` is given, the range's months are summed afresh there, and emptied groups go.
    """
    if first_day > last_day:
        raise ValueError(
            f"the range starts on {first_day}, after its end on {last_day}"
        )
    silver.publish()
    in_range = col("orderdate").between(first_day, last_day)
    months = first_day.replace(day=1), last_day
    old = silver.read().filter(col("order_month").between(*months))
    new = with_order_month(clean_lines(bronze).filter(in_range)).select(*old.columns)
    rewrite_partitions(
        silver,
        old.filter(~in_range).union(new),
        collect_partitions(old, silver.partition_by),
    )
    if gold:
        gold.publish()
        is_stale = make_date("year", "month", lit(1)).between(*months).eqNullSafe(True)
        fresh = monthly_totals(
            silver.read().filter(col("order_month").between(*months))
        )
        rewrite_partitions(gold, gold.read().filter(~is_stale).unionByName(fresh))


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> list[Partition]:
    """Rewrite partitions into the fewest files that hold their rows; returns those rewritten.

    A large partition is written by as many tasks as it gets files, and each reads its rows straight
    from the old ones. Small partitions share one shuffle instead. So do those with an oversized
    file, which would otherwise be read once for every file that it is cut into.
    """
    table.publish()
    with scratch_copy(
        files_to_compact(table.read(), table.partition_by, rows_per_file)
    ) as untidy:
        partitions = collect_partitions(untidy, table.partition_by)
        largest_file = least("partition_rows", lit(rows_per_file))
        is_direct = (largest_file >= MIN_CONCATENATED_ROWS) & ~col("has_oversized")
        direct = untidy.filter(is_direct)
        shuffled = untidy.filter(~is_direct)
        new_files = plan_file_segments(
            direct, table.partition_by, rows_per_file
        ).collect()
        stored = table.read(collect_partitions(shuffled, table.partition_by))
        slot = floor((col("rows_before") + col("row_in_file")) / rows_per_file)
        slotted = (
            with_file_position(stored)
            .join(
                broadcast_if_small(shuffled.select("file", "rows_before")),
                "file",
                "left",
            )
            .select(*stored.columns, slot.alias(FILE_SLOT))
        )
        stretches = [file.stretches for file in new_files]
        rewrite_partitions(
            table, slotted, partitions, rows_per_file, concatenated=stretches
        )
    return partitions


def write_zordered(
    rows: DataFrame, path: str, columns: Sequence[str] = ZORDER_COLUMNS
) -> DataFrame:
    """Replace a folder with rows from Parquet, clustered so a filter on any column skips files."""
    target = f"{files.qualify_path(rows.sparkSession, path)}/"
    for (source,) in rows.select("_metadata.file_path").take(1):
        if unquote(source).startswith(target):
            raise ValueError(
                f"replacing {path} would delete the layout that the rows come from"
            )
    return write_dataset(
        sort_by_zorder(rows, columns, ROWS_PER_FILE), path, rows_per_file=0
    )
