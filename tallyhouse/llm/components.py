"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.session import materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows, labelling each component with its minimum node id.

    ``input_edges`` has two columns of node ids. Each component's minimum node is omitted from the
    result. The number of iterations is logarithmic in component size. Each step aggregates and
    joins materialized tables, whose skewed partitions adaptive query execution can split, so there
    is no limit on node degree.
    """
    src, dst = input_edges.columns
    ordered = input_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialized(ordered.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star_step(materialized(_large_star_step(edges))))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is a leaf (sole neighbour is smaller) or a root (all are larger)."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    roles = endpoints.groupBy("node").agg(
        (F.sum("is_high") + 1 - F.min("is_high")).alias("roles")
    )
    return roles.filter("roles > 1").count() == 0


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return materialized(edges.groupBy("high").agg(F.min("low").alias("least"))).toDF(
        node_col, "least"
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()
