"""Extract the set of word shingles from a text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm import words

_FIELD_TYPES = {
    "n_shingles": "bigint",
    "digest": "struct<first: bigint, second: bigint>",
    "shingles": "array<bigint>",
}


def shingle_set(text: Column | str, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the set, and sorted ``shingles``.

    Shingles are 64-bit hashes of ``width`` consecutive words after ASCII lowercasing. A shorter
    text yields one shingle, and a text without words yields none. If ``sample_fraction`` is below
    1, only shingles in that fraction of the hash range are returned; the count and digest still
    cover the full set.
    """

    def compute_shingle_fields(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        shingles, sizes = _distinct_shingles(texts, width)
        offsets = words.group_offsets(sizes)
        digest_inputs = [shingles, words.mix64(shingles.view(np.uint64)).view(np.int64)]
        digest_parts = [
            np.diff(words.group_offsets(hashes)[offsets]) for hashes in digest_inputs
        ]
        sampled = (shingles & 0xFFFF) < sample_fraction * 0x10000
        return {
            "n_shingles": sizes,
            "digest": pa.StructArray.from_arrays(digest_parts, ["first", "second"]),
            "shingles": words.to_list_array(
                shingles[sampled], np.diff(words.group_offsets(sampled)[offsets])
            ),
        }

    return words.map_text_chunks(text, compute_shingle_fields, _FIELD_TYPES)


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, n_words = words.hash_words(texts, words.LOWERCASE_TABLE)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(n_words), padding), 0)
    starts, row_ids = words.ngram_starts(n_words + padding, width)
    shingles = words.hash_ngrams(hashes, width)[starts].view(np.int64)

    for row_shingles in np.split(
        shingles, np.searchsorted(row_ids, np.arange(1, len(texts)))
    ):
        row_shingles.sort()
    is_first = np.ones(len(shingles), dtype=bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (row_ids[1:] != row_ids[:-1])
    return shingles[is_first], np.bincount(row_ids[is_first], minlength=len(texts))
