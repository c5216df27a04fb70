"""Exponential smoothing with weights and initial state fitted per series.

The search evaluates hundreds of candidates per series, which is too many for column expressions.
It runs in NumPy on the executors, vectorised over all candidates and batches of series.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.forecasting.batching import solve_in_batches
from tallyhouse.forecasting.series import SEASONAL, TREND, select_method
from tallyhouse.functions.dates import MONTHS_PER_YEAR as PERIOD
from tallyhouse.functions.seasons import rotate_season_to_january

FINE_GRID_STEPS, COARSE_GRID_STEPS = 10, 5
REFINEMENT_STEP_SIZES = (0.05, 0.02, 0.01)

# A state vector holds the level, the trend and the seasonal effects of the first twelve months.
STATE_SIZE = 2 + PERIOD
FIT_TYPES = {
    "weights": "array<double>",
    "start": "array<double>",
    "end": "array<double>",
    "sse": "double",
    "mean_size": "double",
}


def fit_smoothing(histories: DataFrame) -> DataFrame:
    """Add to each history the smoothing model with the lowest one-step squared error.

    ``method`` is seasonal with at least two observed years and trend-only with at least two
    observed months. Shorter series are kept, with null weights and states.
    """
    method = select_method(col("n_obs"))
    fits = [
        solve_in_batches(
            when(method == name, col("y")),
            partial(search, seasonal=is_seasonal),
            FIT_TYPES,
        )
        for name, is_seasonal in {SEASONAL: True, TREND: False}.items()
    ]
    weights = col("fit.weights")
    init_state = col("fit.start")
    end_state = col("fit.end")
    model_columns = {
        "method": method,
        "alpha": weights[0],
        "beta": weights[1],
        "gamma": weights[2],
        "start_level": init_state[0],
        "start_trend": init_state[1],
        "start_season": rotate_season_to_january(
            F.slice(init_state, 3, PERIOD), "first_ds"
        ),
        "level": end_state[0],
        "trend": end_state[1],
        "season": rotate_season_to_january(F.slice(end_state, 3, PERIOD), "first_ds"),
        "sse": col("fit.sse"),
        "mean_size": col("fit.mean_size"),
    }
    return (
        histories.withColumn("fit", coalesce(*fits))
        .withColumns(model_columns)
        .drop("fit")
    )


def search(y: np.ndarray, seasonal: bool) -> dict[str, np.ndarray]:
    """Fit smoothing weights and an initial state to each row of ``y``.

    The SSE has several local minima, so the grid search runs from two initial states: the standard
    heuristic and a regression on the whole series. The best candidate is refined by alternating a
    local search over the weights with refitting the initial state. No step can increase the SSE.
    """
    state_shape = (STATE_SIZE, len(y), 1)
    offsets = np.array(list(itertools.product((0, -1, 1), repeat=3))).T[:, None, :]

    with np.errstate(over="ignore", invalid="ignore"):
        heuristic_state = _heuristic_initial_state(y, seasonal)
        regression_state = _fit_initial_state(
            y, np.zeros((3, len(y), 1)), np.zeros(state_shape), seasonal
        )
        grid_results = [
            _select_best_candidate(
                y, _build_weight_grid(COARSE_GRID_STEPS, seasonal), regression_state
            ),
            _select_best_candidate(
                y, _build_weight_grid(FINE_GRID_STEPS, seasonal), heuristic_state
            ),
        ]
        weights, init_state = _select_best_candidate(
            y, *(np.concatenate(arrays, axis=2) for arrays in zip(*grid_results))
        )
        for step in REFINEMENT_STEP_SIZES:
            weights, init_state = _select_best_candidate(
                y, _clip_weights(weights + step * offsets, seasonal), init_state
            )
            init_states = np.concatenate(
                [init_state, _fit_initial_state(y, weights, init_state, seasonal)],
                axis=2,
            )
            weights, init_state = _select_best_candidate(y, weights, init_states)

    end_state = init_state.copy()
    sse = sum(error**2 for error in _iter_errors(y, weights, end_state))
    mean_abs = np.abs(y).mean(axis=1, keepdims=True)
    fit = {
        "weights": weights,
        "start": init_state,
        "end": end_state,
        "sse": sse,
        "mean_size": mean_abs,
    }
    return {name: values[..., 0].T for name, values in fit.items()}


def _iter_errors(
    y: np.ndarray, weights: np.ndarray, state: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one-step errors, updating ``state`` in place. Trailing axes are (series, candidate)."""
    alpha, beta, gamma = weights
    trend_gain = alpha * beta
    level = state[0]
    trend = state[1]
    season = state[2:]
    for month in range(y.shape[1]):
        level += trend
        error = y[:, month, None] - (level + season[month % PERIOD])
        level += alpha * error
        trend += trend_gain * error
        season[month % PERIOD] += gamma * error
        yield error


def _select_best_candidate(
    y: np.ndarray, weights: np.ndarray, init_states: np.ndarray
) -> list[np.ndarray]:
    """Return each series' lowest-SSE weights and initial state; ties go to the first candidate."""
    batch_shape = (len(y), max(weights.shape[2], init_states.shape[2]))
    weights, init_states = (
        np.broadcast_to(arr, (len(arr), *batch_shape)) for arr in (weights, init_states)
    )
    sse = sum(error**2 for error in _iter_errors(y, weights, init_states.copy()))
    best_index = np.nan_to_num(sse, nan=np.inf).argmin(axis=1)[None, :, None]
    return [
        np.take_along_axis(arr, best_index, axis=2) for arr in (weights, init_states)
    ]


def _clip_weights(weights: np.ndarray, seasonal: bool) -> np.ndarray:
    """Clip weights to 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha."""
    alpha = np.clip(weights[0], 0, 1)
    gamma_limit = (1 - alpha) * seasonal
    return np.stack(
        [alpha, np.clip(weights[1], 0, alpha), np.clip(weights[2], 0, gamma_limit)]
    )


def _build_weight_grid(steps: int, seasonal: bool) -> np.ndarray:
    """Build the grid of valid weights in increments of 1 / steps, shared by all series."""
    alpha, beta, gamma = grid = np.indices((steps + 1,) * 3).reshape(3, -1)
    is_valid = (beta <= alpha) & (gamma <= (steps - alpha) * seasonal)
    return _clip_weights(grid[:, None, is_valid] / steps, seasonal)


def _heuristic_initial_state(y: np.ndarray, seasonal: bool) -> np.ndarray:
    """Initialise the state from a line through the first values, as in ``functions.smoothing``."""
    width = PERIOD if seasonal else 1
    first_mean = y[:, :width].mean(axis=1)
    second_mean = y[:, width : 2 * width].mean(axis=1)
    state = np.zeros((STATE_SIZE, len(y)))
    state[1] = (second_mean - first_mean) / width
    state[0] = first_mean - (width + 1) / 2 * state[1]
    if seasonal:
        state[2:] = y[:, :PERIOD].T - (
            state[0] + np.arange(1, PERIOD + 1)[:, None] * state[1]
        )
    return state[..., None]


def _fit_initial_state(
    y: np.ndarray, weights: np.ndarray, init_state: np.ndarray, seasonal: bool
) -> np.ndarray:
    """Fit the initial state by least squares; with fixed weights, the errors are linear in it."""
    basis = np.eye(STATE_SIZE)[:, : STATE_SIZE - 1 if seasonal else 2]
    basis[-1, 2:] = -1
    perturbations = np.repeat(basis[:, None, :], len(y), axis=1)
    jacobian = np.stack(
        list(_iter_errors(np.zeros_like(y), weights, perturbations)), axis=1
    )
    errors = np.stack(list(_iter_errors(y, weights, init_state.copy())), axis=1)

    gram = jacobian.mT @ jacobian
    gram += 1e-10 * gram * np.eye(basis.shape[1])
    correction = basis @ np.linalg.solve(gram, jacobian.mT @ errors)
    return init_state - correction.transpose(1, 0, 2)
