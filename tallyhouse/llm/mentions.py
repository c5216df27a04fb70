"""Extract identifier mentions and their preceding words from text. Everything runs in the JVM.

The regexes use possessive quantifiers and start only where a match can begin, so they run in linear
time and don't overflow the stack on long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import evaluate_once, prefix_scan, running_sums

CONTEXT_CHARS = 80
MIN_IDENTIFIER_CHARS = 6

# Alphanumeric runs joined by punctuation or by spaces between digits, containing a digit or an @.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9])(?=[\p{L}._%+-]{0,64}+[0-9@])"
    r"[\p{L}0-9]++(?:(?:[@._%+/:-]|(?<=[0-9])\)?\x20(?=[0-9]))[\p{L}0-9]++)*+"
)
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
_IPV4_PATTERN = (
    r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
)


class PiiFormat(NamedTuple):
    """A structured PII format: a required character, a regex and a validator."""

    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
            return when(index % 2 == 1, doubled).otherwise(digit.cast("int"))

        weighted_digits = transform(split(reverse(digits), ""), weight_digit)
        has_valid_checksum = (
            aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0
        )
        return when(length(digits).between(16, 19), has_valid_checksum).otherwise(False)

    return evaluate_once(_extract_digits(value), passes_luhn)


PII_FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiFormat(
        ".",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(_IPV4_PATTERN),
    ),
    "card": PiiFormat("", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": PiiFormat(
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}


def extract_mentions(text: Column) -> Column:
    """Return mentions sorted by position: ``start``, ``end``, ``kind``, ``instance`` and ``cues``.

    Validated ``PII_FORMATS`` matches get that format's kind. Other identifier-like strings that
    don't overlap them get a null kind. Offsets are in code points.
    """
    typed_mentions = (
        when(
            text.contains(pii_format.needs),
            _find_matches(text, pii_format.pattern, kind, pii_format.is_valid),
        )
        for kind, pii_format in PII_FORMATS.items()
    )
    untyped_mentions = _find_matches(
        text,
        IDENTIFIER_PATTERN,
        None,
        lambda value: length(value) >= MIN_IDENTIFIER_CHARS,
    )
    mentions = sort_array(
        flatten(array_compact(array(*typed_mentions, untyped_mentions)))
    )
    return when(
        text.rlike("[0-9@]"), evaluate_once(mentions, _drop_overlapping_untyped)
    ).otherwise(array())


def extract_cue_words(text: Column) -> Column:
    """Tokenize text into the lowercase words used to build lexical patterns."""
    return array_remove(split(lower(text), _WORD_SEPARATOR_PATTERN), "")


def _find_matches(
    text: Column, pattern: str, kind: str | None, is_valid: Callable[[Column], Column]
) -> Column:
    """Return a mention for each valid match of ``pattern``.

    Spark doesn't expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def build_mentions(segments: Column) -> Column:
        def build_mention(segment: Column, end: Column) -> Column:
            mention = struct(
                (end - length(segment["value"])).alias("start"),
                end.alias("end"),
                lit(kind).cast("string").alias("kind"),
                xxhash64(lower(segment["value"])).alias("instance"),
                evaluate_once(
                    extract_cue_words(right(segment["gap"], lit(CONTEXT_CHARS))),
                    _build_cues,
                ).alias("cues"),
            )
            return when(is_valid(segment["value"]), mention)

        lengths = transform(segments, lambda s: length(s["gap"]) + length(s["value"]))
        end_offsets = F.slice(running_sums(lengths), 2, size(segments))
        return array_compact(zip_with(segments, end_offsets, build_mention))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segments = zip_with(
            gaps, matches, lambda g, v: struct(g.alias("gap"), v.alias("value"))
        )
        return when(size(matches) > 0, evaluate_once(segments, build_mentions))

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _build_cues(words_before: Column) -> Column:
    """Build a mention's lexical patterns: the preceding unigram and bigram."""
    last, second_last = (try_element_at(words_before, lit(index)) for index in (-1, -2))
    return array_compact(array(last, concat(second_last, lit(" "), last)))


def _drop_overlapping_untyped(mentions: Column) -> Column:
    """Drop untyped mentions that overlap a typed one. Untyped mentions never overlap each other."""

    def filter_overlaps(running_max_ends: Column) -> Column:
        def should_keep(mention: Column, index: Column) -> Column:
            next_start = coalesce(get(mentions, index + 1)["start"], mention["end"])
            is_disjoint = (running_max_ends[index] <= mention["start"]) & (
                mention["end"] <= next_start
            )
            return mention["kind"].isNotNull() | is_disjoint

        return F.filter(mentions, should_keep)

    return evaluate_once(prefix_scan(mentions["end"], greatest), filter_overlaps)
