"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually
share a fingerprint, so there are about a quarter as many fingerprints as words. Identical windows
always have the same fingerprint, so there are no false negatives. Corpus fingerprints are joined
with benchmark fingerprints, each hit is expanded to the full windows around it, and the windows
that actually occur in a benchmark item are merged into spans.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm import words
from tallyhouse.llm.documents import document_key, unwrap_rows, wrap_rows
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import materialized

WINDOW = 13
CONTAMINATED_PERCENT = 5
# A bitmap of benchmark fingerprints (at most 32 MB) filters out nearly all non-matches before the
# join. A larger benchmark only raises its false positive rate.
BITS_PER_FINGERPRINT = 512
MAX_BITMAP_BITS = 1 << 28

# ``words`` covers all consecutive windows that share the fingerprint, beginning at ``start``.
_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: bigint, start: int, width: int, words: array<bigint>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``key, n_words, n_hit, spans, item_ids, contaminated`` for each document.

    Matching ignores ASCII punctuation and ASCII case. A word counts as a hit if it is part of a
    sequence matching ``window_size`` consecutive words of a benchmark item (``item_id, text``), or
    an entire shorter item. ``spans`` are the ``[start, end)`` ranges of matched words. A document
    is contaminated if at least ``percent`` of its words match.

    Null or empty texts have no words in either input. Items with a null id still match but aren't
    listed in ``item_ids``, and duplicate items count once. Duplicate documents and those with null
    ids each get a row. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    benchmark_windows = materialized(_benchmark_windows(benchmark, window_size))
    benchmark_fingerprints = materialized(
        benchmark_windows.select("fingerprint", "width").distinct()
    )
    scanned = materialized(
        docs.select(document_key(), _scan(benchmark_fingerprints).alias("scan")).select(
            "key", "scan.*"
        )
    )

    candidates = scanned.select("key", inline("fingerprints")).join(
        benchmark_fingerprints, ["fingerprint", "width"], "left_semi"
    )
    benchmark_hashes = materialized(benchmark_windows.select("window").distinct())
    matches = materialized(
        _expand_to_windows(candidates, "key").join(
            benchmark_hashes, "window", "left_semi"
        )
    )
    matched_items = (
        matches.select("key", "window")
        .distinct()
        .join(benchmark_windows, "window")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )

    n_hit = coalesce("n_hit", lit(0))
    return (
        scanned.select("key", "n_words")
        .join(_merge_spans(matches).join(matched_items, "key"), "key", "left")
        .select(
            "key",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = materialized(
        find_contamination(docs, benchmark).filter("contaminated").select("key")
    )
    keyed_docs = wrap_rows(docs, document_key())
    return unwrap_rows(
        keyed_docs.join(broadcast_if_small(contaminated_keys), "key", "left_anti")
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def winnow_items(texts: pa.Array) -> dict[str, pa.Array]:
        hashes, n_words = words.hash_words(texts, words.STRIP_PUNCTUATION_TABLE)
        widths = np.clip(n_words, 1, window_size)
        runs_by_width = (
            _winnow(hashes, n_words, width) for width in np.unique(widths).tolist()
        )
        item_runs = (
            runs[widths[runs["row"]] == runs["width"]] for runs in runs_by_width
        )
        return {"fingerprints": _group_fingerprints_by_row(item_runs, hashes, n_words)}

    winnowed = words.map_text_chunks(
        "text", winnow_items, {"fingerprints": _FINGERPRINTS_SCHEMA}
    )
    items = benchmark.select("item_id", winnowed.alias("winnowed"))
    fingerprints = items.select("item_id", inline("winnowed.fingerprints"))
    return (
        _expand_to_windows(fingerprints, "item_id", "fingerprint")
        .drop("start")
        .distinct()
    )


def _scan(benchmark_fingerprints: DataFrame) -> Column:
    """Compute each text's ``n_words`` and the ``fingerprints`` that pass the bitmap prefilter."""
    count, widths = benchmark_fingerprints.agg(
        F.count("*"), collect_set("width")
    ).first()
    n_bits = min(
        1 << (max(count, 1) * BITS_PER_FINGERPRINT).bit_length(), MAX_BITMAP_BITS
    )
    sc = benchmark_fingerprints.sparkSession.sparkContext
    bitmap = sc.broadcast(_build_bitmap(benchmark_fingerprints, n_bits))

    def prefilter(runs: np.ndarray) -> np.ndarray:
        bits = runs["fingerprint"] & (n_bits - 1)
        return runs[(bitmap.value[bits >> 6] >> (bits & 63)) & 1 == 1]

    def scan(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        hashes, n_words = words.hash_words(texts, words.STRIP_PUNCTUATION_TABLE)
        runs_by_width = (
            prefilter(_winnow(hashes, n_words, width)) for width in widths or [WINDOW]
        )
        return {
            "n_words": n_words,
            "fingerprints": _group_fingerprints_by_row(runs_by_width, hashes, n_words),
        }

    return words.map_text_chunks(
        "text", scan, {"n_words": "bigint", "fingerprints": _FINGERPRINTS_SCHEMA}
    )


def _build_bitmap(fingerprints: DataFrame, n_bits: int) -> np.ndarray:
    blocks = (
        fingerprints.select(
            col("fingerprint").bitwiseAND(n_bits - 1).cast("int").alias("bit")
        )
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(bit_or(expr("shiftleft(1L, bit & 63)")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[blocks["place"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _winnow(hashes: np.ndarray, n_words: np.ndarray, width: int) -> np.ndarray:
    """Return one record per run of consecutive windows in a text that share a fingerprint."""
    ngram_size = (width + 1) // 2
    min_hashes = words.hash_ngrams(hashes, ngram_size).view(np.int64)
    for _ in range(width - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    starts, rows = words.ngram_starts(n_words, width)
    min_hashes = min_hashes[starts]

    is_run_start = np.ones(len(starts), dtype=bool)
    is_run_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (rows[1:] != rows[:-1])
    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(starts)) + width - 1
    fields = [
        min_hashes[run_starts],
        rows[run_starts],
        starts[run_starts],
        lengths,
        np.full(len(run_starts), width),
    ]
    return np.rec.fromarrays(
        fields, names=["fingerprint", "row", "start", "length", "width"]
    )


def _group_fingerprints_by_row(
    runs_by_width: Iterable[np.ndarray], hashes: np.ndarray, n_words: np.ndarray
) -> pa.Array:
    runs = np.concatenate(list(runs_by_width))
    runs = runs[np.argsort(runs["row"], kind="stable")]
    run_words = hashes[words.concat_ranges(runs["start"], runs["length"])]
    fields = {
        "fingerprint": runs["fingerprint"],
        "start": (runs["start"] - words.group_offsets(n_words)[runs["row"]]).astype(
            np.int32
        ),
        "width": runs["width"].astype(np.int32),
        "words": words.to_list_array(run_words, runs["length"]),
    }
    structs = pa.StructArray.from_arrays(fields.values(), list(fields))
    return words.to_list_array(
        structs, np.bincount(runs["row"], minlength=len(n_words))
    )


def _expand_to_windows(fingerprints: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode fingerprints into one row per full window, with its ``start``, ``width`` and hash."""
    offsets = sequence(lit(1), size("words") - col("width") + 1)
    window_hashes = transform(
        offsets, lambda pos: xxhash64(F.slice("words", pos, col("width")))
    )
    exploded = fingerprints.select(
        *keep_cols,
        "start",
        "width",
        posexplode(window_hashes).alias("offset", "window")
    )
    return exploded.withColumn("start", col("start") + col("offset")).drop("offset")


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("key", "start", (col("start") + col("width")).alias("end"))
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
