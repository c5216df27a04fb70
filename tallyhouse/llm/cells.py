"""Partition a set similarity search into grid cells that each fit in one task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialized

CELL_KEY = ("neighbourhood", "probe_tile", "index_tile")
# A cell holds two tiles of about this many sets or shingles, whichever is reached first.
SETS_PER_TILE = 200
SHINGLES_PER_TILE = 1_000_000


def assign_cells(neighbourhoods: DataFrame, sets_per_tile: int) -> DataFrame:
    """Partition each ``neighbourhood`` so that every probe shares a cell with every indexed set.

    Each row is a ``node`` of size ``n_shingles``, on the probe side if ``probes`` is true and on
    the index side otherwise. Rows are replicated once per assigned cell.
    """

    def count_tiles(side: Column) -> Column:
        by_sets = count_if(side) / sets_per_tile
        by_shingles = F.sum(when(side, col("n_shingles"))) / SHINGLES_PER_TILE
        return ceil(greatest(by_sets, by_shingles))

    def select_by_side(probe_col: str, index_col: str) -> Column:
        return when(col("probes"), col(probe_col)).otherwise(col(index_col))

    neighbourhoods = materialized(neighbourhoods)
    grid_sizes = materialized(
        neighbourhoods.groupBy("neighbourhood")
        .agg(
            count_tiles(col("probes")).alias("height"),
            count_tiles(~col("probes")).alias("breadth"),
        )
        .filter("height > 0 AND breadth > 0")
    )
    return (
        neighbourhoods.join(grid_sizes, "neighbourhood")
        .withColumn("own", pmod(xxhash64("node"), select_by_side("height", "breadth")))
        .withColumn(
            "other", explode(sequence(lit(0), select_by_side("breadth", "height") - 1))
        )
        .select(
            *neighbourhoods.columns,
            select_by_side("own", "other").alias("probe_tile"),
            select_by_side("other", "own").alias("index_tile"),
        )
    )


def search_cells(
    cells: DataFrame,
    sets: DataFrame,
    search: Callable[[list[np.ndarray], pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to each cell, passing its nodes' shingle arrays and its rows."""

    def search_cell(cell: pa.Table) -> pa.Table:
        shingles = cell["shingles"].combine_chunks()
        end_offsets = np.cumsum(shingles.value_lengths().to_numpy())
        return search(np.split(shingles.flatten().to_numpy(), end_offsets[:-1]), cell)

    cell_shingles = sets.select("node", "shingles").join(
        broadcast_if_small(materialized(cells)), "node"
    )
    return cell_shingles.groupBy(*CELL_KEY).applyInArrow(search_cell, schema)
