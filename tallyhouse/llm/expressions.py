"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    crc32,
    element_at,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK_SIZE = 256


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use the much faster built-in ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def in_fold(doc_id: Column | str, n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``; false for null."""
    id_string = (col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return (crc32(id_string.cast("binary")) % n_folds).eqNullSafe(fold)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an array, such as running sums or maxima, with a leading 0.

    Appending to an array copies it, so long arrays are scanned in small chunks.
    """

    def append_result(acc: Column, number: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), number)))

    def scan(values: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            chunk = aggregate(
                F.slice(values, start, _SCAN_CHUNK_SIZE),
                F.slice(acc, -1, 1),
                append_result,
            )
            return concat(acc, F.slice(chunk, 2, _SCAN_CHUNK_SIZE))

        chunk_starts = sequence(lit(1), size(values) + 1, lit(_SCAN_CHUNK_SIZE))
        return aggregate(chunk_starts, array(lit(0)).cast("array<int>"), append_chunk)

    return evaluate_once(numbers, scan)


def running_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0."""
    return prefix_scan(numbers, lambda total, number: total + number)
