"""Train a hierarchical Pitman-Yor bigram language model (Teh, 2006) on a full corpus.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the
tokens that follow it. Every table in a context restaurant adds one customer to a shared parent
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.

Inference uses blocked Gibbs sampling. Given the parent's word probabilities and one auxiliary Gamma
variable per context, the table counts of all bigrams are conditionally independent. Bigrams are
therefore sharded by their own hash, which avoids skew: no task has to hold an entire context,
however frequent the word. Each sweep resamples the bigram table counts, aggregates them in the
word shards, and resamples the parent there.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, octet_length

from tallyhouse.llm import words
from tallyhouse.llm.bigrams import get_contexts, hash_bigrams, tokenize
from tallyhouse.llm.packed import (
    get_shard_offsets,
    get_offsets,
    group_shards_round_robin,
    pack,
    get_shard_ids,
    compress_array,
    unpack,
    decompress_array,
)
from tallyhouse.llm.seating import sample_table_counts
from tallyhouse.session import materialized, scratch_copy

# Texts are counted in blocks of BLOCK_BYTES. The model has one shard per SHARD_BYTES of text.
BLOCK_BYTES = words.BATCH_BYTES
SHARD_BYTES = 8 << 20

_COUNTS_SCHEMA = """shard int, words binary, word_counts binary, pairs binary, pair_counts binary,
    menu binary, restaurants binary, dishes binary, customers binary"""
_SEATING_SCHEMA = """shard int, tables binary,
    tallies array<struct<shard: int, menu: binary, in_context: binary, in_dish: binary>>"""
_PARENT_SCHEMA = """shard int, context_tables binary, parent_weights binary,
    n_customers bigint, n_tables bigint, mass double,
    offers array<struct<shard: int, openness: binary, popularity: binary>>"""


class Prior(NamedTuple):
    """Pitman-Yor hyperparameters for the context restaurants and their parent."""

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0


class ParentTotals(NamedTuple):
    """The parent restaurant's totals in one sample."""

    n_customers: int
    n_tables: int
    mass: float


class LanguageModel(NamedTuple):
    """A trained model. ``shards`` holds each shard's n-gram counts and per-sample table counts."""

    shards: DataFrame
    n_shards: int
    n_tokens: int
    n_distinct: int
    prior: Prior
    parents: list[ParentTotals]


def train(
    docs: DataFrame,
    prior: Prior = Prior(),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Train on all tokens in ``docs``, keeping ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Each text is tokenized into ASCII-lowercased words plus an end token; a null or empty text
    consists of the end token only. Duplicate rows are counted every time. With empty input, the
    vocabulary contains only the unknown word. The result depends on the seed but not on row order,
    partitioning or task retries.
    """
    n_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    n_shards = n_bytes // shard_bytes + 1
    counts = materialized(_count(docs, n_shards))
    n_tokens, n_distinct = _sum_columns(counts, "n_tokens", "n_distinct")
    sampler = _Sampler(counts, n_shards, n_distinct, prior, seed)

    sample_dfs, parents = [], []
    with ExitStack() as exit_stack:
        for _ in range(burn_in):
            sampler.sweep(exit_stack)
        for sample in range(samples):
            sample_df = sampler.sweep(exit_stack)
            sample_dfs.append(sample_df.withColumn("sample", lit(sample)))
            parents.append(sampler.parent)
        all_samples = materialized(reduce(DataFrame.union, sample_dfs))

    ngram_counts = counts.select(
        "shard", "words", "word_counts", "pairs", "pair_counts"
    )
    shards = ngram_counts.unionByName(all_samples, allowMissingColumns=True)
    return LanguageModel(shards, n_shards, n_tokens, n_distinct, prior, parents)


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted vocabulary, each token's index in it, and each text's token count."""
    parts = (
        tokenize(texts[rows], words.LOWERCASE_TABLE) for rows in words.chunks(texts)
    )
    tokens, n_tokens = map(np.concatenate, zip(*parts))
    encoded = pa.array(tokens).dictionary_encode()
    vocab, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return vocab, ranks.astype(np.int32)[encoded.indices.to_numpy()], n_tokens


class _Sampler:
    """Gibbs sampler that retains the word shards' messages to the bigram shards between sweeps."""

    def __init__(
        self, counts: DataFrame, n_shards: int, n_distinct: int, prior: Prior, seed: int
    ) -> None:
        self._counts = counts
        self._n_shards = n_shards
        self._prior = prior
        self._base = 1 / (n_distinct + 1)
        self._random = np.random.default_rng(seed)
        self._offers: DataFrame | None = None
        self.parent = ParentTotals(0, n_distinct, 0.0)

    def sweep(self, exit_stack: ExitStack) -> DataFrame:
        """Resample the bigrams, then the parent. The result is valid until ``exit_stack`` closes."""
        prior, rng = self._prior, self._random
        new_table_weight = (
            prior.parent_strength + prior.parent_discount * self.parent.n_tables
        )
        unseen = rng.gamma(new_table_weight)
        appeal = (
            prior.parent_discount
            * rng.gamma(new_table_weight / prior.parent_discount)
            * self._base
        )
        bigram_seed, word_seed = rng.integers(1 << 62, size=2).tolist()

        resample = partial(
            _reseat_bigrams,
            n_shards=self._n_shards,
            discount=prior.discount,
            unseen=unseen * self._base,
            mass=self.parent.mass + unseen,
            seed=bigram_seed,
        )
        bigrams = self._counts.select(
            "shard", "menu", "restaurants", "dishes", "customers"
        )
        bigram_state = _apply_per_shard(
            bigrams, self._offers, resample, _SEATING_SCHEMA
        )
        bigram_state = exit_stack.enter_context(scratch_copy(bigram_state))

        resample = partial(_reseat_parent, prior=prior, appeal=appeal, seed=word_seed)
        vocab = self._counts.select("shard", "words", "word_counts")
        parent_state = _apply_per_shard(
            vocab, _explode_messages(bigram_state, "tallies"), resample, _PARENT_SCHEMA
        )
        parent_state = exit_stack.enter_context(scratch_copy(parent_state))

        self._offers = _explode_messages(parent_state, "offers")
        with_decimal_mass = parent_state.withColumn(
            "mass", col("mass").cast("decimal(28, 6)")
        )
        n_customers, n_tables, mass = _sum_columns(
            with_decimal_mass, *ParentTotals._fields
        )
        self.parent = ParentTotals(n_customers, n_tables, float(mass))
        return bigram_state.select("shard", "tables").unionByName(
            parent_state.select("shard", "context_tables", "parent_weights"),
            allowMissingColumns=True,
        )


def _sum_columns(rows: DataFrame, *columns: str) -> list:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _explode_messages(rows: DataFrame, messages_col: str) -> DataFrame:
    return rows.select(col("shard").alias("sender"), inline(messages_col))


def _apply_per_shard(
    shards: DataFrame,
    messages: DataFrame | None,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's row together with its incoming messages."""
    rows = (
        shards
        if messages is None
        else shards.unionByName(messages, allowMissingColumns=True)
    )
    return rows.groupBy("shard").applyInArrow(lambda table: func(table), schema)


def _count(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per shard with the sorted hashes and counts of its words and bigrams."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.chunks(batch["text"], BLOCK_BYTES):
                yield _count_block(batch["text"][rows], n_shards)

    words.use_small_batches(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_blocks,
        """shard int, words binary, word_counts binary,
        contexts binary, tokens binary, pair_counts binary""",
    )
    schema = f"{_COUNTS_SCHEMA}, n_tokens bigint, n_distinct bigint"
    return group_shards_round_robin(partial_counts, n_shards).applyInArrow(
        _merge_counts, schema
    )


def _count_block(texts: pa.Array, n_shards: int) -> pa.RecordBatch:
    vocab, token_ids, _ = encode(texts)
    contexts, tokens, counts = _count_bigrams(token_ids)
    bigram_shards = get_shard_ids(
        hash_bigrams(vocab[contexts], vocab[tokens]), n_shards
    )
    bigram_shards = bigram_shards.astype(np.min_scalar_type(-n_shards))
    # A stable sort keeps each shard's bigrams ordered by context, which compresses well.
    order = np.argsort(bigram_shards, kind="stable")
    shards, word_offsets, bigram_offsets = get_shard_offsets(
        get_shard_ids(vocab, n_shards), bigram_shards[order]
    )
    return pa.record_batch(
        {
            "shard": shards,
            "words": pack(vocab, word_offsets),
            "word_counts": pack(np.bincount(token_ids).astype(np.int32), word_offsets),
            "contexts": pack(vocab[contexts[order]], bigram_offsets),
            "tokens": pack(vocab[tokens[order]], bigram_offsets),
            "pair_counts": pack(counts[order], bigram_offsets),
        }
    )


def _count_bigrams(token_ids: np.ndarray) -> list[np.ndarray]:
    codes = get_contexts(token_ids).astype(np.int64) << 32 | token_ids
    codes, counts = np.unique(codes, return_counts=True)
    return [part.astype(np.int32) for part in (codes >> 32, codes & 0xFFFFFFFF, counts)]


def _merge_counts(parts: pa.Table) -> pa.Table:
    """Merge a shard's partial counts.

    Only bigrams that occur more than once need their table counts sampled. These are also stored
    as indices into ``menu``, the sorted vocabulary of those bigrams.
    """

    def sum_by_key(keys: np.ndarray, counts_col: str) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        totals = np.add.reduceat(
            unpack(parts[counts_col], np.int32)[order], group_starts, dtype=np.int64
        )
        return order[group_starts], totals

    word_hashes, contexts, tokens = (
        unpack(parts[c], np.uint64) for c in ("words", "contexts", "tokens")
    )
    bigram_hashes = hash_bigrams(contexts, tokens)
    word_indices, word_counts = sum_by_key(word_hashes, "word_counts")
    bigram_indices, bigram_counts = sum_by_key(bigram_hashes, "pair_counts")

    repeated = bigram_indices[bigram_counts > 1]
    vocab, vocab_indices = np.unique(
        [contexts[repeated], tokens[repeated]], return_inverse=True
    )
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "words": compress_array(word_hashes[word_indices]),
            "word_counts": compress_array(word_counts),
            "pairs": compress_array(bigram_hashes[bigram_indices]),
            "pair_counts": compress_array(bigram_counts),
            "menu": compress_array(vocab),
            "restaurants": compress_array(vocab_indices[0].astype(np.int32)),
            "dishes": compress_array(vocab_indices[1].astype(np.int32)),
            "customers": compress_array(bigram_counts[bigram_counts > 1]),
            "n_tokens": [int(word_counts.sum())],
            "n_distinct": [len(word_indices)],
        }
    )


def _reseat_bigrams(
    rows: pa.Table,
    n_shards: int,
    discount: float,
    unseen: float,
    mass: float,
    seed: int,
) -> pa.Table:
    """Sample bigram table counts and send each word's sums of ``customers - tables`` to its shard."""
    shard = rows["shard"][0].as_py()
    vocab = decompress_array(rows["menu"], np.uint64)
    customers = decompress_array(rows["customers"], np.int64)
    context_ids, token_ids = (
        decompress_array(rows[name], np.int32) for name in ("restaurants", "dishes")
    )
    if "sender" in rows.column_names:
        incoming = rows.select(["sender", "openness", "popularity"]).sort_by("sender")
        parent_probs = (
            unpack(incoming["popularity"], np.float32).astype(np.float64) + unseen
        ) / mass
        new_table_weights = (
            unpack(incoming["openness"], np.float32)[context_ids]
            * parent_probs[token_ids]
        )
        tables = sample_table_counts(
            customers, new_table_weights, discount, np.random.default_rng([seed, shard])
        )
    else:
        tables = np.ceil(customers**discount).astype(np.int64)

    shards, offsets = get_shard_offsets(get_shard_ids(vocab, n_shards))
    outgoing = {
        "shard": shards,
        "menu": pack(vocab, offsets),
        "in_context": pack(
            _sum_by_index(context_ids, customers - tables, len(vocab)), offsets
        ),
        "in_dish": pack(
            _sum_by_index(token_ids, customers - tables, len(vocab)), offsets
        ),
    }
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "tables": compress_array(tables),
            "tallies": _to_single_list_array(outgoing),
        }
    )


def _reseat_parent(rows: pa.Table, prior: Prior, appeal: float, seed: int) -> pa.Table:
    """Sample the parent's table counts, then the auxiliary variables for the next bigram update."""
    shard = rows["shard"][0].as_py()
    rng = np.random.default_rng([seed, shard])
    vocab = decompress_array(rows["words"], np.uint64)
    counts = decompress_array(rows["word_counts"], np.int64)
    incoming = rows.select(["sender", "menu", "in_context", "in_dish"]).drop_null()
    vocab_indices = np.searchsorted(vocab, unpack(incoming["menu"], np.uint64))
    context_tables, customers = (
        counts
        - _sum_by_index(vocab_indices, unpack(incoming[column], np.int64), len(counts))
        for column in ("in_context", "in_dish")
    )

    tables = sample_table_counts(
        customers, np.full(len(counts), appeal), prior.parent_discount, rng
    )
    weights = customers - prior.parent_discount * tables
    word_masses = rng.gamma(weights)
    context_weights = prior.discount * rng.gamma(
        prior.strength / prior.discount + context_tables
    )

    offsets = get_offsets(incoming["menu"], np.uint64)
    outgoing = {
        "shard": incoming["sender"].to_numpy(),
        "openness": pack(context_weights[vocab_indices].astype(np.float32), offsets),
        "popularity": pack(word_masses[vocab_indices].astype(np.float32), offsets),
    }
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "context_tables": compress_array(context_tables.astype(np.float32)),
            "parent_weights": compress_array(weights.astype(np.float32)),
            "n_customers": [int(customers.sum())],
            "n_tables": [int(tables.sum())],
            "mass": [float(word_masses.sum())],
            "offers": _to_single_list_array(outgoing),
        }
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _to_single_list_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.Array:
    structs = pa.StructArray.from_arrays(fields.values(), list(fields))
    return words.to_list_array(structs, np.array([len(structs)]))
