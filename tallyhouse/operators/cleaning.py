"""Parse raw order lines into typed columns."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.parsing import is_unreadable, parse_as
from tallyhouse.schema import ORDER_TYPES


def enforce_schema(
    raw_df: DataFrame, types: Mapping[str, str] = ORDER_TYPES
) -> DataFrame:
    """Cast string columns to their declared types. Invalid values become null; all rows are kept."""
    return raw_df.withColumns(
        {name: parse_as(col(name), dtype) for name, dtype in types.items()}
    )


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace nulls and NaN with ``value`` in every numeric column."""
    return df.na.fill(value)


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Clean raw order lines for the silver layer: invalid numbers become 0, invalid dates null."""
    return fill_numeric(enforce_schema(raw_df))


def with_order_month(lines: DataFrame) -> DataFrame:
    """Add ``order_month``, the silver layer's date partition column."""
    return lines.withColumn("order_month", month_start("orderdate"))


def has_unparseable_value() -> Column:
    """Return a predicate matching raw rows with a value that can't be parsed as its column type."""
    return reduce(or_, _unparseable_by_column().values())


def split_valid_invalid(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and invalid rows with their ``bad_columns``. Values stay unparsed."""
    is_invalid = has_unparseable_value()
    bad_columns = [
        when(condition, name) for name, condition in _unparseable_by_column().items()
    ]
    return raw_df.filter(~is_invalid), raw_df.filter(is_invalid).withColumn(
        "bad_columns", concat_ws(",", *bad_columns)
    )


def _unparseable_by_column() -> dict[str, Column]:
    non_string_types = {
        name: dtype for name, dtype in ORDER_TYPES.items() if dtype != "string"
    }
    return {
        name: is_unreadable(col(name), dtype)
        for name, dtype in non_string_types.items()
    }
