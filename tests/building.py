"""Helpers for building and inspecting small test DataFrames and files."""

from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.forecasting.series import build_monthly_histories
from tallyhouse.schema import ORDER_COLUMNS
from tests.odd_tables import TABLE_TYPES, create_arrow_table

FIRST_MONTH = date(2020, 5, 1)


def create_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(create_arrow_table(list(rows), TABLE_TYPES[table]))


def month(offset: int, start: date = FIRST_MONTH) -> date:
    """Return the first day of the month ``offset`` months after ``start``."""
    year, index = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return date(year, index + 1, 1)


def make_order_lines(series: Mapping[str, Iterable[float | None]]) -> list[dict]:
    """Build one order line per series and month, skipping months whose value is None."""
    return [
        {
            "productcode": name,
            "productline": name,
            "orderdate": month(t),
            "sales": float(value),
        }
        for name, values in series.items()
        for t, value in enumerate(values)
        if value is not None
    ]


def create_histories_df(
    spark: SparkSession, series: Mapping[str, Iterable[float | None]]
) -> DataFrame:
    """Create monthly histories for series that all start in ``FIRST_MONTH``."""
    return build_monthly_histories(
        create_input_df(spark, "order_lines", make_order_lines(series))
    )


def generate_noisy_series(
    count: int, length: int, seed: int = 0
) -> dict[str, np.ndarray]:
    """Generate series with a level, trend, yearly seasonality and noise, rounded to cents."""
    rng = np.random.default_rng(seed)
    t = np.arange(length)
    return {
        f"s{i}": np.round(
            rng.uniform(500, 2000)
            + rng.uniform(-5, 15) * t
            + rng.uniform(50, 300) * np.sin(2 * np.pi * (t + rng.integers(12)) / 12)
            + rng.normal(0, 80, length),
            2,
        )
        for i in range(count)
    }


def write_csv(path: Path, rows: Iterable[dict]) -> str:
    """Write an orders CSV with a header and return its path. Missing fields are left empty."""
    lines = [",".join(str(row.get(name, "")) for name in ORDER_COLUMNS) for row in rows]
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([",".join(ORDER_COLUMNS).upper(), *lines]), encoding="utf-8"
    )
    return str(path)


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    paths = Path(folder).rglob("*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
