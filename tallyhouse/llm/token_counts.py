"""Token counting with a cache keyed by content digest and tokenizer version."""

import hashlib
import json
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length, sha2, struct, unhex

from tallyhouse.llm import words
from tallyhouse.llm.expressions import or_empty
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialized
from tallyhouse.sources import files

CACHE_SCHEMA = "digest binary, n_tokens bigint"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
MAX_TOKENIZER_BYTES = 256 << 20

_CHUNK_BYTES = 4 << 20
_ENCODED_BYTES_PER_CALL = 1 << 17
_WORD_CACHE_BYTES = 16 << 20

TokenCounter = Callable[[pa.Array], np.ndarray]


class TokenizerFile(NamedTuple):
    """A serialised tokenizer and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file. Only the driver needs access to the path."""
        file = Path(path)
        if file.suffix not in LIBRARIES:
            raise ValueError(f"{path} is not one of {', '.join(LIBRARIES)}")
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        return cls(LIBRARIES[file.suffix], file.read_bytes())

    def version(self) -> str:
        """Return a digest of the tokenizer definition and the installed library version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` flag for each row.

    Only distinct texts missing from this tokenizer version's cache are encoded, and their counts
    are appended to the cache. Encoding uses no special tokens, truncation or padding.

    Null text is treated as empty and has zero tokens. No other normalisation is applied, since it
    could change the counts. Duplicate rows and null ids are preserved; empty input returns no rows.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version()}"
    content = or_empty("text")
    texts = docs.select(
        "doc_id", content.alias("text"), _digest(content).alias("digest")
    )
    doc_digests = materialized(
        texts.select(
            "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )

    # Deduplicate to one id per digest before shuffling text, so large duplicate groups stay cheap.
    cache_misses = materialized(
        doc_digests.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(_read_cache(spark, cache_path), "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        join_key = struct("doc_id", "digest").alias("chosen")
        uncached = texts.select(join_key, "text").join(
            broadcast_if_small(cache_misses.select(join_key)), "chosen", "left_semi"
        )
        new_counts = uncached.select(
            "chosen.digest", _token_count_column(spark, tokenizer).alias("n_tokens")
        )
        new_counts.write.mode("append").parquet(cache_path)

    # Deduplicate on read, since concurrent jobs may have appended the same cache entry.
    counts = materialized(
        _read_cache(spark, cache_path)
        .join(doc_digests.select("digest").distinct(), "digest", "left_semi")
        .dropDuplicates(["digest"])
        .join(
            cache_misses.select("digest", lit(False).alias("cached")), "digest", "left"
        )
        .fillna({"cached": True})
    )
    return doc_digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CACHE_SCHEMA).parquet(*[path] * files.exists(spark, path))


def _token_count_column(spark: SparkSession, tokenizer: TokenizerFile) -> Column:
    library = tokenizer.library
    broadcast_content = spark.sparkContext.broadcast(tokenizer.content)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(library, broadcast_content.value)
        for texts in batches:
            chunk_counts = [
                counter(texts[chunk]) for chunk in words.chunks(texts, _CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(chunk_counts))

    words.use_small_batches(spark)
    return arrow_udf(count_batches, "bigint")("text")


def load_counter(library: str, content: bytes) -> TokenCounter:
    """Load a tokenizer and return a function that counts the tokens of each text in an array."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return _whole_text_counter(lambda texts: processor.encode(texts, num_threads=1))

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counter = _whole_text_counter(
        lambda texts: [
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        ]
    )
    return (
        _CachedWordCounter(counter)
        if _splits_on_word_boundaries(json.loads(content))
        else counter
    )


def _whole_text_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    def count(texts: pa.Array) -> np.ndarray:
        batches = (
            texts[chunk].to_pylist()
            for chunk in words.chunks(texts, _ENCODED_BYTES_PER_CALL)
        )
        return np.fromiter(
            (len(tokens) for batch in batches for tokens in encode(batch)), np.int64
        )

    return count


def _splits_on_word_boundaries(config: dict) -> bool:
    """Check whether the tokenizer always splits before a space that follows a visible character."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


class _CachedWordCounter:
    """Sums cached per-word token counts, so a task encodes each common word only once."""

    def __init__(self, counter: TokenCounter) -> None:
        self._count = counter
        self._known = pa.array([], pa.string())
        self._known_counts = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, offsets = words.concat_texts(texts, ending=b"")
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(codes) + 1, dtype=bool)
        is_boundary[1:-1] = (
            (codes[1:] == ord(" ")) & (codes[:-1] > ord(" ")) & (codes[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)

        segments = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        counts = self._count_distinct(segments.dictionary)[segments.indices.to_numpy()]
        return np.diff(words.group_offsets(counts)[np.searchsorted(bounds, offsets)])

    def _count_distinct(self, segments: pa.Array) -> np.ndarray:
        cache_indices = pc.index_in(segments, self._known).fill_null(-1).to_numpy()
        is_miss = cache_indices < 0
        uncached = segments.filter(is_miss)
        counts = np.zeros(len(segments), np.int64)
        counts[~is_miss] = self._known_counts[cache_indices[~is_miss]]
        counts[is_miss] = self._count(uncached)
        if self._known.nbytes + uncached.nbytes <= _WORD_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, uncached])
            self._known_counts = np.concatenate([self._known_counts, counts[is_miss]])
        return counts
