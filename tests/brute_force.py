"""Brute-force reference implementations of the models, evaluated one series at a time."""

import itertools
from typing import NamedTuple

import numpy as np

from tallyhouse.queries.sql_parts import filled_months_cte
from tests.comparing import run_duckdb


class Series(NamedTuple):
    n_obs: int
    months: list
    y: list[float]


def monthly_series(data_dir: str, key: str = "productcode") -> dict[str, Series]:
    """Compute all gap-filled monthly series from the order lines using DuckDB."""
    statement = f"""
        WITH {filled_months_cte(key)}
        SELECT series, n_obs, list(ds ORDER BY ds) AS months, list(y ORDER BY ds) AS y
        FROM months GROUP BY ALL"""
    return {
        row.pop("series"): Series(**row)
        for row in run_duckdb(statement, data_dir).to_pylist()
    }


def run_holt_winters(series: Series, smoothing_params, level, trend, season):
    """Return the final level, trend, seasonal terms and SSE. Seasonal terms start in January."""
    (alpha, beta, gamma), season, sse = smoothing_params, list(season), 0.0
    for ds, value in zip(series.months, series.y):
        error = value - (level + trend + season[ds.month - 1])
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        season[ds.month - 1] = season[ds.month - 1] + gamma * error
        sse = sse + error**2
    return level, trend, season, sse


def min_grid_search_error(series: Series) -> float:
    """Return the minimum SSE over a 0.1-step smoothing grid, using textbook initial values."""
    y = series.y
    season = [0.0] * 12
    seasonal = series.n_obs >= 24
    trend = (sum(y[12:24]) - sum(y[:12])) / 144 if seasonal else y[1] - y[0]
    level = sum(y[:12]) / 12 - 6.5 * trend if seasonal else y[0] - trend
    for t in range(12 * seasonal):
        season[series.months[t].month - 1] = y[t] - (level + (t + 1) * trend)
    candidates = itertools.product(range(11), repeat=3)
    grid = (
        np.array(
            [(a, b, g) for a, b, g in candidates if b <= a and g <= (10 - a) * seasonal]
        )
        / 10
    )
    return run_holt_winters(series, grid.T, level, trend, season)[3].min()


def assert_optimal_piecewise_fit(y, trend, seasonal) -> None:
    """Assert that the fit is feasible and its objective is within 0.1% of the dual lower bound."""
    n, scale = len(y), np.abs(y).max() or 1.0
    y, trend, seasonal = (np.array(values) / scale for values in (y, trend, seasonal))
    last = int(0.8 * n) - 1
    changepoints = np.array(
        [round(j * last / min(25, last)) for j in range(1, min(25, last) + 1)], int
    )
    slope_changes = np.diff(trend, 2) * (n - 1)
    assert np.allclose(np.delete(slope_changes, changepoints - 1), 0, atol=1e-8)
    assert (
        np.array_equal(seasonal[12:], seasonal[:-12])
        and abs(seasonal[:12].sum()) < 1e-9
    )
    assert n >= 25 or not seasonal.any()

    t, residuals = np.arange(n), y - trend - seasonal
    variance = (residuals**2).mean()
    if variance < 1e-8:
        return
    unpenalized_features = [
        np.ones(n),
        t,
        *(t % 12 == month for month in range(12) if n >= 25),
    ]
    assert np.allclose(np.array(unpenalized_features) @ residuals, 0, atol=1e-8)
    max_gradient = np.abs(residuals @ np.maximum(t[:, None] - changepoints, 0)).max(
        initial=0
    ) / (n - 1)
    dual = residuals / max(1.0, max_gradient * 0.05 / variance)
    lower_bound = (dual @ y - dual @ dual / 2) / variance
    assert n / 2 + np.abs(slope_changes).sum() / 0.05 <= 1.001 * lower_bound


def min_absolute_error(y) -> float:
    """Return the minimum total absolute error of a linear fit.

    At least one optimal line passes through two data points, so every pair is tried.
    """
    y, t = np.array(y, float), np.arange(len(y))
    i, j = np.triu_indices(len(y), 1)
    candidate_fits = y[i, None] + ((y[j] - y[i]) / (j - i))[:, None] * (t - i[:, None])
    return np.abs(y - candidate_fits).sum(axis=1).min()


def group_by_series(rows: list, key: str = "series") -> dict[str, list]:
    """Group result rows by series, sorted by ``ds``."""
    sorted_rows = sorted(rows, key=lambda row: (row[key], row["ds"]))
    return {
        name: list(group)
        for name, group in itertools.groupby(sorted_rows, lambda row: row[key])
    }
