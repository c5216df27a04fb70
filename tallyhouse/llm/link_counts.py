"""Count the links within clusters of similar sets without enumerating the pairs.

A cluster's *core* is the shingles that occur in most of its sets. Sets close to the core are
*tight*: any two are guaranteed to be linked, so their link counts follow from the clique size. Only
the remaining *loose* sets are searched against their cluster's count-vector trees.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from tallyhouse.llm.cells import assign_cells, search_cells
from tallyhouse.llm.count_tree import find_similar
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialized


def count_links(
    nodes: DataFrame, sets: DataFrame, percent: int, sets_per_tile: int
) -> DataFrame:
    """Return ``n_links`` per ``node``: the near-duplicate count of a document with that set.

    ``nodes`` has one row per distinct set, with ``node``, ``n_shingles``, ``n_copies`` and the
    cluster id as ``neighbourhood``. ``sets`` has the ``shingles`` of each node.
    """
    nodes = materialized(_with_tight_flag(materialized(nodes), sets, percent))
    n_tight = F.sum("n_copies").alias("n_tight")
    cliques = materialized(nodes.filter("tight").groupBy("neighbourhood").agg(n_tight))
    n_guaranteed_links = (
        when(col("tight"), col("n_tight")).otherwise(col("n_copies")) - 1
    )
    nodes_with_cliques = nodes.join(
        broadcast_if_small(cliques), "neighbourhood", "left"
    )
    return (
        nodes_with_cliques.select("node", n_guaranteed_links.alias("n_links"))
        .unionByName(_count_loose_links(nodes, sets, percent, sets_per_tile))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _with_tight_flag(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``tight``: whether a set's difference from the core uses at most half the allowed slack.

    The intersection of two sets is at least the core minus the shingles missing from each, and
    their union is at most the core plus the extra shingles of each.
    """
    cluster_sizes = materialized(
        nodes.groupBy("neighbourhood").count().filter("count > 1")
    )
    node_shingles = (
        nodes.join(broadcast_if_small(cluster_sizes), "neighbourhood")
        .join(sets.select("node", "shingles"), "node")
        .select("neighbourhood", "node", "count", explode("shingles").alias("shingle"))
    )
    core = materialized(
        node_shingles.groupBy("neighbourhood", "shingle")
        .agg((2 * count("*") > F.max("count")).alias("most_hold_it"))
        .filter("most_hold_it")
    )
    core_sizes = materialized(
        core.groupBy("neighbourhood").agg(count("*").alias("n_core"))
    )
    core_overlap = (
        node_shingles.join(core, ["neighbourhood", "shingle"], "left_semi")
        .groupBy("node")
        .count()
    )

    n_missing = col("n_core") - col("count")
    n_extra = col("n_shingles") - col("count")
    is_tight = 2 * (100 * n_missing + percent * n_extra) <= (100 - percent) * col(
        "n_core"
    )
    return (
        nodes.join(broadcast_if_small(core_sizes), "neighbourhood", "left")
        .join(core_overlap, "node", "left")
        .select(*nodes.columns, coalesce(is_tight, lit(False)).alias("tight"))
    )


def _count_loose_links(
    nodes: DataFrame, sets: DataFrame, percent: int, sets_per_tile: int
) -> DataFrame:
    """Return partial counts of links involving a loose set, at most one row per set per cell."""

    def count_cell_links(shingles: list[np.ndarray], cell: pa.Table) -> pa.Table:
        node_ids, n_copies, is_tight, is_probe = (
            cell[name].to_numpy() for name in ("node", "n_copies", "tight", "probes")
        )
        n_links = np.zeros(len(node_ids), np.int64)
        for probe, matches in find_similar(shingles, is_probe, percent):
            matches = matches[node_ids[matches] != node_ids[probe]]
            n_links[probe] += n_copies[matches].sum()
            n_links[matches[is_tight[matches]]] += n_copies[probe]
        return pa.table({"node": node_ids.astype(np.int64), "n_links": n_links}).filter(
            n_links > 0
        )

    probe_flags = array_distinct(array(lit(False), ~col("tight")))
    cells = assign_cells(
        nodes.withColumn("probes", explode(probe_flags)), sets_per_tile
    )
    return search_cells(cells, sets, count_cell_links, "node bigint, n_links bigint")
