"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Every link (similar pair) between distinct shingle sets is found with a ``CountTree`` and verified
against the sets. A corpus doesn't fit in one tree, so Spark first does lossless blocking:

1. Deduplicate identical sets into one node, and prune sets with too many unique shingles.
2. Block by prefix filtering: similar sets must share one of their rarest shingles.
3. Compare each set with its anchor, the most representative set in its blocks. This clusters a
   group of near-duplicates in linear time, regardless of its size.
4. Exhaustively search the blocks that still span several clusters, in cells of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    rank,
    struct,
    when,
)

from tallyhouse.llm.cells import SETS_PER_TILE, assign_cells, search_cells
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.count_tree import merge_similar
from tallyhouse.llm.documents import document_key, unwrap_rows, wrap_rows
from tallyhouse.llm.link_counts import count_links
from tallyhouse.llm.shingles import shingle_set
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialized, scratch_copy

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 80


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    percent: int = MIN_SIMILARITY_PERCENT,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``key``, ``n_rows``, ``n_shingles`` and ``component_id`` for each document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` percent. ``component_id`` is the minimum id in the document's connected component.

    Null or empty text has no shingles and no links. Duplicate rows are treated as one document and
    counted in ``n_rows``. A document whose id is null or shared with a different text can't be
    identified, so it has no links and a null component. Empty input returns no rows.
    """
    clusters, _ = _cluster_documents(docs, width, percent, sets_per_tile)
    return clusters.drop("node", "may_link")


def cluster_with_link_counts(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    percent: int = MIN_SIMILARITY_PERCENT,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Like ``cluster_near_duplicates``, but add ``n_links``, each document's near-duplicate count.

    The count is exact, and 0 for unlinked documents. Exact and very close duplicates take linear
    time, but each set that is far from its cluster's core is searched against the whole cluster.
    """
    clusters, sets = _cluster_documents(docs, width, percent, sets_per_tile)
    clusters = materialized(clusters)
    nodes = (
        clusters.filter("may_link AND node IS NOT NULL")
        .groupBy("node", "n_shingles", col("component_id").alias("neighbourhood"))
        .agg(count("*").alias("n_copies"))
    )
    link_counts = materialized(count_links(nodes, sets, percent, sets_per_tile))
    return (
        clusters.join(link_counts, "node", "left")
        .fillna({"n_links": 0})
        .drop("node", "may_link")
    )


def dedup_by_similarity(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row per cluster: the document with the minimum id, with all its columns.

    Unlinked documents are kept, including those with no words or no usable id.
    """
    clusters = cluster_near_duplicates(docs, width, percent)
    is_first = coalesce(col("component_id") == col("key.doc_id"), lit(True))
    flagged = clusters.select("key", is_first.alias("is_first"), "n_rows")
    flagged = materialized(flagged.filter("NOT is_first OR n_rows > 1"))

    keyed_docs = wrap_rows(docs, document_key())
    repeated_keys = flagged.filter("is_first")
    deduped = keyed_docs.join(broadcast_if_small(flagged), "key", "left_anti")
    if not repeated_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed_docs.join(repeated_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return unwrap_rows(deduped)


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, sets_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_build_members`` rows with ``component_id``, and the distinct candidate sets."""
    members = _build_members(docs, width, percent)
    candidate_keys = materialized(
        members.filter("may_link AND node = key.doc_id").select("key")
    )
    sets = materialized(
        docs.select(document_key(), "text")
        .join(broadcast_if_small(candidate_keys), "key", "left_semi")
        .dropDuplicates(["key"])
        .select(
            col("key.doc_id").alias("node"), shingle_set("text", width).alias("set")
        )
        .select("node", "set.n_shingles", "set.shingles")
    )
    blocks = _build_prefix_blocks(sets, percent)

    def find_components(neighbourhoods: DataFrame) -> DataFrame:
        cells = (
            assign_cells(neighbourhoods, sets_per_tile)
            .drop("probes", "n_shingles")
            .distinct()
        )
        return connected_components(_links(cells, sets, percent))

    first_pass = find_components(_build_anchor_neighbourhoods(blocks))
    second_pass = find_components(
        _build_largest_cluster_neighbourhoods(_with_components(blocks, first_pass))
    )
    clusters = (
        _with_components(members, first_pass)
        .join(second_pass.toDF("component", "merged_into"), "component", "left")
        .select(
            *members.columns, coalesce("merged_into", "component").alias("component_id")
        )
    )
    return clusters, sets


def _build_members(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document with ``node`` (the minimum id with the same set) and ``may_link``.

    A set can't match any other if over ``100 - percent`` percent of its shingles are unique to it.
    Counting within a somewhat larger fraction of the hash range proves this for most sets.
    """
    sample_fraction = min(1.5 * (100 - percent) / 100, 1.0)
    sets = docs.select(
        document_key(), shingle_set("text", width, sample_fraction).alias("set")
    )
    with scratch_copy(sets.select("key.doc_id", "key", "set.*")) as shingled_docs:
        unique_counts = (
            shingled_docs.select("doc_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("n_alone"))
        )
        valid_ids = (
            shingled_docs.groupBy("doc_id")
            .agg(
                (F.min("key.text_hash") == F.max("key.text_hash")).alias(
                    "names_one_text"
                )
            )
            .filter("names_one_text")
            .join(unique_counts, "doc_id", "left")
            .select("doc_id", col("doc_id").alias("id"), "n_alone")
        )
        size = col("n_shingles")
        n_unique = coalesce("n_alone", lit(0))
        documents = materialized(
            shingled_docs.groupBy("doc_id", "key", "n_shingles", "digest")
            .agg(count("*").alias("n_rows"))
            .join(valid_ids, "doc_id", "left")
            .withColumn(
                "may_link", (size > 0) & (100 * (size - n_unique) >= percent * size)
            )
        )

    duplicate_sets = materialized(
        documents.filter("may_link")
        .groupBy("digest")
        .agg(F.min("id").alias("least_id"), count("id").alias("n_copies"))
        .filter("n_copies > 1")
    )
    node = when(col("id").isNotNull(), coalesce("least_id", "id")).alias("node")
    return documents.join(duplicate_sets, "digest", "left").select(
        "key", "n_rows", "n_shingles", "may_link", node
    )


def _build_prefix_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return the members of each block, keyed by ``shingle``, with the block's ``anchor``.

    Uses prefix filtering (Xiao et al., 2008): with shingles sorted by ascending frequency, the
    first one that two similar sets share lies in a short prefix of both, and in an even shorter
    prefix of the smaller set. Boilerplate therefore only forms blocks of documents that contain
    little else. The anchor is the member with the fewest unique shingles.
    """
    node_shingles = sets.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    size = col("n_shingles")
    node_window = Window.partitionBy("node")
    suffix_length = (
        count("*").over(node_window)
        - rank().over(node_window.orderBy("count", "shingle"))
        + 1
    )
    with scratch_copy(
        node_shingles.groupBy("shingle").count().filter("count > 1")
    ) as shared_shingles:
        prefixes = materialized(
            node_shingles.join(shared_shingles, "shingle")
            .withColumns(
                {"left": suffix_length, "n_alone": size - count("*").over(node_window)}
            )
            .filter(100 * col("left") >= percent * size)
        )
    anchors = materialized(
        prefixes.groupBy("shingle")
        .agg(
            count("*").alias("n_members"),
            bool_or((100 + percent) * col("left") >= 2 * percent * size).alias(
                "has_smaller"
            ),
            F.min(struct("n_alone", "node", "n_shingles")).alias("anchor"),
        )
        .filter("n_members > 1 AND has_smaller")
        .select("shingle", "anchor")
    )
    return materialized(
        prefixes.select("shingle", "node", "n_shingles").join(anchors, "shingle")
    )


def _build_anchor_neighbourhoods(blocks: DataFrame) -> DataFrame:
    """Build one neighbourhood per anchor, its only probe. Each set is indexed under one anchor."""
    members = blocks.groupBy("node", "n_shingles").agg(F.min("anchor").alias("anchor"))
    member_and_anchor = array(
        struct("node", "n_shingles", lit(False).alias("probes")),
        struct("anchor.node", "anchor.n_shingles", lit(True).alias("probes")),
    )
    return (
        members.filter("node != anchor.node")
        .select(col("anchor.node").alias("neighbourhood"), inline(member_and_anchor))
        .distinct()
        .withColumn("component", col("node"))
    )


def _build_largest_cluster_neighbourhoods(blocks: DataFrame) -> DataFrame:
    """Group multi-cluster blocks by their largest cluster, whose sets don't need to probe."""
    blocks = materialized(blocks.drop("anchor"))
    largest_cluster = F.min(struct(-col("count"), "component"))["component"]
    multi_cluster_blocks = materialized(
        blocks.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(largest_cluster.alias("neighbourhood"), count("*").alias("n_classes"))
        .filter("n_classes > 1")
    )
    probe_flags = array_distinct(
        array(lit(False), col("component") != col("neighbourhood"))
    )
    return (
        blocks.join(multi_cluster_blocks, "shingle")
        .select("neighbourhood", "node", "n_shingles", "component")
        .distinct()
        .withColumn("probes", explode(probe_flags))
    )


def _links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Search each cell's tree and emit one link per cluster that is merged into another."""

    def merge_clusters(shingles: list[np.ndarray], cell: pa.Table) -> pa.Table:
        old_labels = cell["component"].to_numpy().astype(np.int64)
        new_labels = merge_similar(shingles, old_labels, percent)
        merged, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "merged": merged,
                "into": new_labels[old_labels != new_labels][first_indices],
            }
        )

    return search_cells(cells, sets, merge_clusters, "merged bigint, into bigint")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))
