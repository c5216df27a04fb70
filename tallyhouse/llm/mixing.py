"""Resample sources to target mixture weights, with a cap on the epochs per source."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import document_key, unwrap_rows, wrap_rows
from tallyhouse.llm.expressions import WORD_PATTERN, or_empty
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.operators.ranking import with_running_sums
from tallyhouse.session import materialized

MAX_EPOCHS = 3.0
# A source's final, partial epoch is sampled in hash buckets of about this many documents.
DOCUMENTS_PER_BUCKET = 256

WeightFunction = Callable[[DataFrame], DataFrame]


class _SamplingPlan(NamedTuple):
    """Tables that determine each document's copy count. They scale with sources, not documents.

    ``sources`` has one row per source. ``picked`` has the sampling hashes selected from at most one
    bucket per source.
    """

    sources: DataFrame
    picked: DataFrame


def weights_by_name(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default)))
        )

    return add_weights


def weights_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_ones = sources.withColumn("one", lit(1))
        ranked = with_running_sums(with_ones, ["one"], [asc_nulls_last("source")])
        weight_index = ((col("running_one") - 1) % len(weights)).cast("int")
        weight = array(*(lit(float(w)) for w in weights))[weight_index]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    The budget is ``budget_fraction`` of the total word count. ``water_fill`` allocates it using the
    weights that ``weight_fn`` adds to the sources table. Every document gets one copy per full
    epoch of its source, and a seeded sample gets one more, until the target is met to within half
    the size of an unsampled document. Documents are never truncated, and the result is
    deterministic regardless of partitioning.

    Null or empty text has size 0, and a null source is treated as its own source. Duplicate rows
    each count and get the same number of copies; null ids get no special handling. Empty input
    returns no rows.
    """
    doc_sizes = _with_sampling_hash(_sizes(docs), seed)
    planned = _with_copies(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weight_fn, budget_fraction, max_epochs),
    )
    return planned.select("key", "source", "size", "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, keeping all columns and adding a 1-based ``epoch``.

    A row's copy count depends only on its sampling hash and per-source metadata, so the text is
    never joined with a per-document table. An existing ``epoch`` column is overwritten.
    """
    plan = _build_sampling_plan(
        _with_sampling_hash(_sizes(docs), seed), weight_fn, budget_fraction, max_epochs
    )
    return unwrap_rows(
        _with_copies(
            _with_sampling_hash(wrap_rows(docs, document_key(), "source"), seed), plan
        )
        .filter(col("copies") > 0)
        .select(
            "row", explode(sequence(lit(1), col("copies").cast("int"))).alias("epoch")
        )
        .select(col("row").withField("epoch", col("epoch")).alias("row"))
    )


def water_fill(
    sources: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    Targets are capped at ``max_epochs`` times the source's size. The excess is redistributed to the
    other sources in proportion to their weights, until none exceeds its cap. If all sources are
    capped, the remaining budget is unused.
    """
    weight = col("weight")
    cap = max_epochs * col("source_size").cast("double")
    budget = budget_fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (budget - capped_total) / uncapped_weight <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = (budget - capped_total) / uncapped_weight


def _sizes(docs: DataFrame) -> DataFrame:
    word_count = (
        regexp_count(or_empty("text"), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialized(docs.select(document_key(), "source", word_count))


def _with_sampling_hash(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("draw", xxhash64(lit(seed), "key"))


def _assign_buckets(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row with its source's columns and add its hash bucket as ``lot``."""
    joined = null_safe_join(df, broadcast_if_small(sources), ["source"])
    return joined.withColumn("lot", pmod("draw", "n_lots"))


def _with_copies(df: DataFrame, plan: _SamplingPlan) -> DataFrame:
    sampled_hashes = broadcast_if_small(plan.picked).withColumn("is_picked", lit(True))
    flagged = null_safe_join(
        _assign_buckets(df, plan.sources), sampled_hashes, ["source", "draw"], "left"
    )
    in_partial_epoch = (col("lot") <= col("last_whole_lot")) | col("is_picked")
    return flagged.withColumn(
        "copies", col("epochs") + when(in_partial_epoch, 1).otherwise(0)
    )


def _build_sampling_plan(
    doc_sizes: DataFrame,
    weight_fn: WeightFunction,
    budget_fraction: float,
    max_epochs: float,
) -> _SamplingPlan:
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / DOCUMENTS_PER_BUCKET).alias("n_lots"),
    )
    targets = water_fill(materialized(weight_fn(sources)), budget_fraction, max_epochs)

    epochs = floor(coalesce(try_divide("target", "source_size"), lit(0)))
    targets = targets.withColumn("epochs", epochs).withColumn(
        "remainder", col("target") - col("epochs") * col("source_size")
    )
    bucket_cutoffs, sampled_hashes = _sample_partial_epoch(
        _assign_buckets(doc_sizes, targets)
    )
    sources = null_safe_join(targets, bucket_cutoffs, ["source"], "left")
    return _SamplingPlan(materialized(sources), materialized(sampled_hashes))


def _sample_partial_epoch(bucketed_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``last_whole_lot`` and extra sampling hashes that fill each source's ``remainder``.

    Whole buckets are selected while they fit. Only the first bucket per source that doesn't fit is
    collected and scanned, so no task has to hold a large source.
    """
    bucket_keys = ["source", "lot"]
    bucket_sizes = bucketed_docs.groupBy(*bucket_keys, "remainder").agg(
        F.sum("size").alias("words")
    )
    capacity = col("remainder") - col("running_words") + col("words")
    buckets = materialized(
        with_running_sums(bucket_sizes, ["words"], ["lot"], ["source"])
        .select(
            *bucket_keys,
            capacity.alias("room"),
            (capacity >= col("words")).alias("fits")
        )
        .filter(col("room") > 0)
    )
    sampled_hashes = (
        null_safe_join(bucketed_docs, buckets.filter(~col("fits")), bucket_keys)
        .groupBy(*bucket_keys, "room", "draw")
        .agg(F.sum("size").alias("words"))
        .groupBy(*bucket_keys, "room")
        .agg(sort_array(collect_list(struct("draw", "words"))).alias("entries"))
        .select(
            "source", explode(_first_fit(col("entries"), col("room"))).alias("draw")
        )
    )
    return (
        buckets.filter("fits")
        .groupBy("source")
        .agg(F.max("lot").alias("last_whole_lot")),
        sampled_hashes,
    )


def _first_fit(entries: Column, capacity: Column) -> Column:
    """Greedily select, in order, the sampling hashes of the entries that fit in ``capacity``.

    The smallest unselected entry is also included if it brings the total closer to ``capacity``.
    """

    def add_if_fits(acc: Column, entry: Column) -> Column:
        updated = struct(
            (acc["room"] - entry["words"]).alias("room"),
            array_append(acc["draws"], entry["draw"]).alias("draws"),
        )
        return when(entry["words"] <= acc["room"], updated).otherwise(acc)

    def finalize(acc: Column) -> Column:
        unselected = F.filter(
            entries, lambda entry: ~array_contains(acc["draws"], entry["draw"])
        )
        smallest = array_min(
            transform(
                unselected,
                lambda e: struct(e["words"].alias("words"), e["draw"].alias("draw")),
            )
        )
        with_smallest = array_append(acc["draws"], smallest["draw"])
        return when(smallest["words"] < 2 * acc["room"], with_smallest).otherwise(
            acc["draws"]
        )

    initial = struct(
        capacity.alias("room"), array().cast("array<bigint>").alias("draws")
    )
    return aggregate(entries, initial, add_if_fits, finalize)
