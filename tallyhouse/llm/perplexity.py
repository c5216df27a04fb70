"""Score texts with a sharded Pitman-Yor language model that is too large for a single machine.

Texts are encoded in blocks. Each block looks up its distinct words and bigrams in the model shards
once, so a frequent word costs no more than a rare one, and then scores its texts from the lookup
results.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tallyhouse.llm import words
from tallyhouse.llm.bigrams import get_contexts, hash_bigrams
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
from tallyhouse.llm.pitman_yor import BLOCK_BYTES, LanguageModel, encode
from tallyhouse.session import materialized, scratch_copy

WAVES = 4


def score_texts(docs: DataFrame, model: LanguageModel, waves: int = WAVES) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the whole text, with each token's probability averaged
    over the model's samples. ``base_score`` is the equivalent under a unigram model with add-one
    smoothing. The corpus is scored in ``waves`` sequential passes, which reduces peak scratch
    space without affecting the results.

    A null or empty text consists of the end token only. Duplicate rows and rows with null ids each
    produce an output row. Empty input returns no rows.
    """
    words.use_small_batches(docs.sparkSession)
    doc_wave = pmod(xxhash64("doc_id"), lit(waves))
    wave_scores = []
    texts = docs.select(col("doc_id").cast("long"), "text")
    for wave in range(waves):
        with (
            scratch_copy(_build_blocks(texts.filter(doc_wave == wave))) as blocks,
            scratch_copy(
                _lookup_model_stats(
                    _build_lookup_requests(blocks, model.n_shards), model
                )
            ) as model_stats,
        ):
            wave_scores.append(materialized(_score_blocks(blocks, model_stats, model)))
    perplexity = F.pow(lit(10), -col("score") / col("n_tokens"))
    return reduce(DataFrame.union, wave_scores).withColumn("perplexity", perplexity)


def _word_stats_dtype(model: LanguageModel) -> np.dtype:
    """Return the dtype for a word's count and per-sample backoff weight and parent probability."""
    per_sample = (np.float32, (len(model.parents),))
    return np.dtype(
        [("count", np.int64), ("backoff", *per_sample), ("parent", *per_sample)]
    )


def _build_blocks(texts: DataFrame) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.chunks(batch["text"], BLOCK_BYTES):
                vocab, token_ids, n_tokens = encode(batch["text"][rows])
                yield pa.record_batch(
                    {
                        "doc_ids": words.to_list_array(
                            batch["doc_id"][rows], np.array([len(n_tokens)])
                        ),
                        "lengths": compress_array(n_tokens),
                        "words": compress_array(vocab),
                        "places": compress_array(token_ids),
                    }
                )

    schema = "doc_ids array<bigint>, lengths binary, words binary, places binary"
    blocks = texts.mapInArrow(encode_blocks, schema)
    return blocks.withColumn("block", monotonically_increasing_id())


def _hash_block_bigrams(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Hash each (context, token) bigram in a block."""
    tokens = decompress_array(block["words"], np.uint64)[
        decompress_array(block["places"], np.int32)
    ]
    return hash_bigrams(get_contexts(tokens), tokens)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, making fewer copies than ``np.unique``."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int32)
    keys = keys[order]
    ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
    return ranks


def _build_lookup_requests(blocks: DataFrame, n_shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            vocab = decompress_array(block["words"], np.uint64)
            bigrams = np.sort(_hash_block_bigrams(block))
            bigrams = bigrams[np.append(True, bigrams[1:] != bigrams[:-1])]
            shards, word_offsets, bigram_offsets = get_shard_offsets(
                get_shard_ids(vocab, n_shards), get_shard_ids(bigrams, n_shards)
            )
            yield pa.record_batch(
                {
                    "shard": shards,
                    "block": np.full(len(shards), block["block"][0].as_py()),
                    "words": pack(vocab, word_offsets),
                    "pairs": pack(bigrams, bigram_offsets),
                }
            )

    schema = "shard int, block bigint, words binary, pairs binary"
    return blocks.select("block", "words", "places").mapInArrow(build_requests, schema)


def _lookup_model_stats(requests: DataFrame, model: LanguageModel) -> DataFrame:
    prior = model.prior
    stats_dtype = _word_stats_dtype(model)
    n_samples = len(model.parents)
    n_customers, n_tables, _ = np.array(model.parents).T
    unseen = (prior.parent_strength + prior.parent_discount * n_tables) / (
        model.n_distinct + 1
    )

    def lookup_shard(shard: pa.Table, shard_requests: pa.Table) -> pa.Table:
        def read_samples(column: str, dtype: type) -> np.ndarray:
            values = decompress_array(
                shard.select(["sample", column]).sort_by("sample")[column], dtype
            )
            return values.reshape(n_samples, len(values) // n_samples).T

        vocab = decompress_array(shard["words"], np.uint64)
        word_stats = np.zeros(len(vocab) + 1, stats_dtype)
        word_stats["count"][:-1] = decompress_array(shard["word_counts"], np.int64)
        word_stats["backoff"][:-1] = prior.discount * read_samples(
            "context_tables", np.float32
        )
        word_stats["backoff"] += prior.strength
        word_stats["parent"][:-1] = read_samples("parent_weights", np.float32)
        word_stats["parent"] = (word_stats["parent"] + unseen) / (
            prior.parent_strength + n_customers
        )

        counts = np.append(decompress_array(shard["pair_counts"], np.int64), 0).astype(
            np.float32
        )
        discounted = counts - prior.discount * np.minimum(counts, 1)
        discounted[counts > 1] -= prior.discount * (
            read_samples("tables", np.int64).mean(axis=1) - 1
        )

        def lookup_values(column: str, values: np.ndarray) -> pa.Array:
            keys = decompress_array(shard[column], np.uint64)
            requested_keys = unpack(shard_requests[column], np.uint64)
            return pack(
                values[words.lookup_sorted(keys, requested_keys)],
                get_offsets(shard_requests[column], np.uint64),
            )

        return pa.table(
            {
                "block": shard_requests["block"],
                "shard": shard_requests["shard"],
                "facts": lookup_values("words", word_stats),
                "discounted": lookup_values("pairs", discounted),
            }
        )

    return (
        group_shards_round_robin(model.shards, model.n_shards)
        .cogroup(group_shards_round_robin(requests, model.n_shards))
        .applyInArrow(
            lookup_shard, "block bigint, shard int, facts binary, discounted binary"
        )
    )


def _score_blocks(
    blocks: DataFrame, model_stats: DataFrame, model: LanguageModel
) -> DataFrame:
    strength = model.prior.strength
    stats_dtype = _word_stats_dtype(model)
    smoothed_total = model.n_tokens + model.n_distinct + 1

    def score_block(block: pa.Table, block_stats: pa.Table) -> pa.Table:
        block_stats = block_stats.sort_by("shard")
        token_ids = decompress_array(block["places"], np.int32)
        weights = unpack(block_stats["discounted"], np.float32)[
            _dense_ranks(_hash_block_bigrams(block))
        ]
        word_stats = unpack(block_stats["facts"], stats_dtype)
        contexts = get_contexts(token_ids)
        for backoff, parent_probs in zip(
            word_stats["backoff"].T, word_stats["parent"].T
        ):
            weights += (
                backoff[contexts]
                * parent_probs[token_ids]
                / word_stats["parent"].shape[1]
            )

        counts = word_stats["count"].copy()
        n_tokens = decompress_array(block["lengths"], np.int64)
        sum_per_text = partial(
            np.add.reduceat, indices=words.group_offsets(n_tokens)[:-1]
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": n_tokens,
                "n_known": sum_per_text((counts > 0)[token_ids], dtype=np.int64),
                "base_score": sum_per_text(
                    np.log10((counts + 1) / smoothed_total)[token_ids]
                ),
                "score": sum_per_text(
                    np.log10(weights / (strength + counts)[contexts])
                ),
            }
        )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return (
        blocks.groupBy("block")
        .cogroup(model_stats.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
