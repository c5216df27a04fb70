"""Vectorised 64-bit hashing of words and word n-grams with NumPy."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
BATCH_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


CASE_SENSITIVE_TABLE = build_translation_table(WHITESPACE, lower_case=False)
LOWERCASE_TABLE = build_translation_table(WHITESPACE, lower_case=True)
STRIP_PUNCTUATION_TABLE = build_translation_table(
    ASCII_NON_ALPHANUMERIC, lower_case=True
)


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is already configured.

    Full texts fill Spark's default 64 MB batches, and each task holds several copies of a batch
    off-heap. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text_chunks(
    text: Column | str,
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    field_types: Mapping[str, str],
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF, returning a struct of ``field_types``."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = (func(texts[chunk]) for chunk in chunks(texts))
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(
                    [result[n] for n in field_types], list(field_types)
                )
                for result in results
            ]
        )

    use_small_batches(SparkSession.active())
    schema = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    # Mark the UDF nondeterministic so the optimiser doesn't rerun it for each filter on its result.
    return arrow_udf(compute_batch, schema).asNondeterministic()(text)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows of about ``chunk_bytes`` each, never splitting a text."""
    starts = group_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def concat_texts(texts: pa.Array, ending: bytes = b"\n") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each terminated by ``ending``, and return the bytes and boundary offsets.

    Nulls are treated as empty strings.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", ending
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(texts) + 1)
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def hash_words(
    texts: pa.Array, translation_table: bytes, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in text order, and the word count of each text.

    If ``stem_bytes`` is set, longer words are split in two: a stem of that length and a suffix.
    """
    data, offsets = concat_texts(texts)
    data = b" " + data.translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if stem_bytes:
        long_idx = np.flatnonzero(bounds[1::2] - bounds[::2] > stem_bytes).repeat(2)
        bounds = np.insert(bounds, 2 * long_idx + 1, bounds[2 * long_idx] + stem_bytes)
    starts = bounds[::2].copy()
    lengths = bounds[1::2] - bounds[::2]
    return _hash_spans(data, starts, lengths), np.diff(
        np.searchsorted(starts, offsets + 1)
    )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words."""
    count = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += word_hashes[offset : offset + count]
    return mix64(ngram_hashes)


def ngram_starts(n_words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and row index of every n-gram contained in a single text."""
    ngram_counts = np.maximum(n_words - width + 1, 0)
    return concat_ranges(group_offsets(n_words)[:-1], ngram_counts), group_indices(
        ngram_counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Group consecutive values into lists, reinterpreting uint64 hashes as Spark's signed longs."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks. ``data`` must have 8 bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    spans = np.repeat(long_idx, n_extra)
    offsets = 8 * concat_ranges(1, n_extra)
    extra_blocks = (
        blocks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(extra_blocks ^ mix64(offsets)), group_offsets(n_extra)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))
