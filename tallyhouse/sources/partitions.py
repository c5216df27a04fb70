"""Utilities for mapping rows to partitions and building partition paths and filters.

Not every string is a valid directory name. String partition columns are therefore kept in the data
files, and a derived *partition key* is used for the directory name.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

# The values of a partition's physical partition columns, as strings.
Partition = tuple[str | None, ...]

KEY_SUFFIX = "_key"
DIGEST_PREFIX = "__"
# Directory names are limited to 255 bytes, and escaping can triple a value's length.
MAX_KEY_BYTES = 64
MAX_LISTED_PARTITIONS = 100_000

# Spark's partition path conventions: the null placeholder and the characters to escape.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


def partition_key_sql(text: str) -> str:
    """Return SQL for a string expression's partition key: its value if path-safe, else its hash."""
    is_safe = (
        f"{text} <> '' AND octet_length({text}) <= {MAX_KEY_BYTES}"
        f" AND NOT startswith({text}, '{DIGEST_PREFIX}') AND NOT contains({text}, char(0))"
    )
    return f"if({is_safe}, {text}, concat('{DIGEST_PREFIX}', sha2({text}, 256)))"


def partition_pruning_sql(name: str) -> str:
    """Return a SQL predicate, true for all stored rows, that enables pruning on ``name = ...``."""
    return f"`{name}{KEY_SUFFIX}` <=> {partition_key_sql(f'`{name}`')}"


def with_partition_keys(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add a partition key column for each string column in ``partition_by``."""
    string_columns = [
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    ]
    return df.select(
        "*",
        *(
            expr(partition_key_sql(f"`{c}`")).alias(c + KEY_SUFFIX)
            for c in string_columns
        ),
    )


def folder_columns(columns: Sequence[str], partition_by: Sequence[str]) -> list[str]:
    """Return the physical partition columns in ``columns``. External files have no key columns."""
    return [
        name + KEY_SUFFIX if name + KEY_SUFFIX in columns else name
        for name in partition_by
    ]


def collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    """Collect the distinct partitions of ``df``. Raise if there are too many for a catalog."""
    keyed_df = with_partition_keys(df.select(*partition_by).distinct(), partition_by)
    values = [
        col(name).cast("string")
        for name in folder_columns(keyed_df.columns, partition_by)
    ]
    partitions = keyed_df.select(*values).take(MAX_LISTED_PARTITIONS + 1)
    if len(partitions) > MAX_LISTED_PARTITIONS:
        raise ValueError(f"the rows fall into over {MAX_LISTED_PARTITIONS} partitions")
    return [tuple(partition) for partition in partitions]


def partition_filter(columns: Sequence[str], partitions: Sequence[Partition]) -> Column:
    """Build a filter for ``partitions`` from simple comparisons that a metastore can evaluate."""

    def null_safe_isin(name: str, values: list[str | None]) -> Column:
        non_null = [value for value in values if value is not None]
        predicates = [col(name).isin(non_null)] * bool(non_null) + [isnull(name)] * (
            None in values
        )
        return _balanced_or(predicates)

    if len(columns) == 1:
        return null_safe_isin(columns[0], [value for (value,) in partitions])
    children = defaultdict(list)
    for first, *rest in partitions:
        children[first].append(rest)
    name, *child_columns = columns
    return _balanced_or(
        [
            null_safe_isin(name, [first])
            & partition_filter(child_columns, children[first])
            for first in children
        ]
    )


def partition_path(columns: Sequence[str], partition: Partition) -> str:
    """Return a partition's path relative to the table root."""
    escaped_values = (
        (
            _HIVE_DEFAULT_PARTITION
            if value is None
            else _ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", value)
        )
        for value in partition
    )
    return "/".join(
        f"{column}={escaped}" for column, escaped in zip(columns, escaped_values)
    )


def parse_partition_path(folder: str, depth: int) -> Partition:
    """Parse partition values from the last ``depth`` segments of a path."""
    segments = folder.split("/")
    values = (
        segment.partition("=")[2] for segment in segments[len(segments) - depth :]
    )
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


def _balanced_or(predicates: list[Column]) -> Column:
    """OR predicates as a balanced tree; chaining thousands would overflow the optimiser's stack."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else lit(False)
    return _balanced_or(predicates[: len(predicates) // 2]) | _balanced_or(
        predicates[len(predicates) // 2 :]
    )
