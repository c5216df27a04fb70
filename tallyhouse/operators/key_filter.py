"""Prefilter rows against a set of keys without shuffling the rows.

The keys are stored in a split block Bloom filter (Putze, Sanders and Singler, 2007): a table with
one row per block, where a key sets one bit in each word of its block. The filter has no false
negatives and stays small enough to broadcast for any number of keys. Beyond 16 million keys, it
just passes more false positives to the exact match downstream.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.joins import BROADCAST_ROWS, broadcast_if_small
from tallyhouse.session import materialized, scratch_copy

KEYS_PER_BLOCK = 32
MAX_BLOCKS = BROADCAST_ROWS
WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on the columns of ``keys``.

    Each returned DataFrame scans ``rows`` separately.
    """
    with _build_bloom_filter(keys, rows) as (bloom_filter, n_blocks):
        return _split_by_bloom_filter(
            rows, keys.columns, materialized(bloom_filter), n_blocks
        )


@contextmanager
def scratch_split(
    rows: DataFrame, keys: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Like ``split_by_keys``, but the results are only valid inside the ``with`` block."""
    with _build_bloom_filter(keys, rows) as (bloom_filter, n_blocks), scratch_copy(
        bloom_filter
    ) as stored:
        yield _split_by_bloom_filter(rows, keys.columns, stored, n_blocks)


@contextmanager
def _build_bloom_filter(
    keys: DataFrame, rows: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the filter and its block count, casting keys to the types in ``rows`` before hashing."""
    cast_keys = [
        col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    ]
    with scratch_copy(keys.select(xxhash64(*cast_keys).alias("hash"))) as hashes:
        n_blocks = min(MAX_BLOCKS, math.ceil(hashes.count() / KEYS_PER_BLOCK) or 1)
        block, bits = _place(col("hash"), n_blocks)
        one = lit(1).cast("bigint")
        words = [
            bit_or(call_function("shiftleft", one, bits[w])).alias(w)
            for w in WORD_COLUMNS
        ]
        yield hashes.groupBy(block.alias("_block")).agg(*words), n_blocks


def _split_by_bloom_filter(
    rows: DataFrame, key: list[str], bloom_filter: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    block, bits = _place(xxhash64(*key), n_blocks)
    probed = rows.withColumn("_block", block).join(
        broadcast_if_small(bloom_filter), "_block", "left"
    )
    may_match = least(*(bit_get(word, bits[word]) for word in WORD_COLUMNS)).eqNullSafe(
        1
    )
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def _place(key_hash: Column, n_blocks: int) -> tuple[Column, dict[str, Column]]:
    """Return a key's block index and its bit position in each word of that block."""
    rehashed = xxhash64(key_hash)
    bits = (
        shiftright(rehashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(WORD_COLUMNS))
    )
    return pmod(key_hash, lit(n_blocks)), dict(zip(WORD_COLUMNS, bits))
