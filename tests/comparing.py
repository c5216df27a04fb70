"""Comparing a query's result with its DuckDB statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Half a cent would show on totals up to a billion; only the order of additions may differ.
RELATIVE_TOLERANCE = 1e-12
ABSOLUTE_TOLERANCE = 2e-8


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    """A statement's result over the folder's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """The same column names, types and rows, in any order of rows."""
    actual = result.toArrow()
    expected = run_duckdb(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_get_base_type, actual.schema.types)) == list(
        map(_get_base_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{got} is not {wanted}"


def _get_base_type(kind: pa.DataType) -> str:
    return str(kind).partition("[")[0].partition("<")[0]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows in an order that noise in computed doubles can't change, unless all else is equal."""
    flat = [field for field in table.schema if not pa.types.is_list(field.type)]
    keys = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    ordered = table.sort_by([(field.name, "ascending") for field in keys])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in ordered.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return got == wanted
