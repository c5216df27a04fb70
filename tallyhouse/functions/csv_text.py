"""Validation checks for raw CSV lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import length, ltrim, regexp_replace

# A quoted field extends to the first unescaped quote; an unquoted field to the next comma.
FIELD_PATTERN = r'(?s)".*?(?<!\\)"[^,]*|[^,]+'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def is_invisible(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and other control characters."""
    return line.rlike(r"\A[\x00-\x20]*+\z")


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return length(regexp_replace(line, FIELD_PATTERN, "")) + 1


def is_header(line: Column, col_names: Sequence[str]) -> Column:
    """Check whether the fields match ``col_names`` in order, quoted or not, ignoring ASCII case."""
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, col_names)
    )
    return line.rlike(rf"(?i)\A{header_pattern}\z")
