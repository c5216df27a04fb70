"""Strict parsers for raw order fields.

Spark's casts accept values that are invalid in an export ("1d", "NaN", control characters), and
throw and catch an exception for each value they reject, so values are validated by regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, when

from tallyhouse.functions.numbers import is_finite

INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
# M/d/yyyy H:mm, capturing month, day and year.
DATETIME_PATTERN = (
    r"\A(0?[1-9]|1[0-2])/(\d\d?)/(?!0000)(\d{4}) (?:[01]?\d|2[0-3]):[0-5]\d\z"
)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional decimal point and exponent; null if invalid."""
    parsed = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(parsed), parsed)


def parse_date(text: Column) -> Column:
    """Parse the date from a ``M/d/yyyy H:mm`` timestamp; null if the date or time is invalid."""
    iso_date = regexp_replace(text, DATETIME_PATTERN, "$3-$1-$2")
    return when(text.rlike(DATETIME_PATTERN), iso_date.try_cast("date"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``. Malformed values and empty strings become null."""
    match data_type:
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_decimal(text)
        case "date":
            return parse_date(text)
        case "string":
            return when(text != "", text)
    raise ValueError(f"no reader for type {data_type!r}")


def is_unreadable(text: Column, data_type: str) -> Column:
    """Check whether a non-null value fails to parse as ``data_type``. Always false for strings."""
    if data_type == "string":
        return lit(False)
    return text.isNotNull() & parse_as(text, data_type).isNull()
