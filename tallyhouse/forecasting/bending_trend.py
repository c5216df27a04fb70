"""Piecewise linear trend regression (Taylor and Letham, *Forecasting at Scale*, 2018).

Values are max-abs scaled and time is scaled to 0..1. Candidate changepoints are evenly spaced
over the earlier part of the history. Each slope change has a Laplace prior, so most are 0.
"""

from typing import NamedTuple

import numpy as np

# Up to 25 changepoints in the first 80% of the history, with a Laplace prior of scale 0.05.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE_PERCENT = 80
CHANGEPOINT_PRIOR_SCALE = 0.05

TOLERANCE = 1e-9
MAX_PATH_STEPS = 2_000


class PiecewiseTrendFit(NamedTuple):
    """Fit results with one row per series, in input units and with slopes per period."""

    intercept: np.ndarray
    slope: np.ndarray
    bends: np.ndarray
    slope_changes: np.ndarray
    effects: np.ndarray
    last_level: np.ndarray
    last_slope: np.ndarray
    fitted: np.ndarray
    sse: np.ndarray


def get_changepoints(length: int) -> np.ndarray:
    """Return the zero-based period indices of the candidate changepoints."""
    last_index = length * CHANGEPOINT_RANGE_PERCENT // 100 - 1
    n_changepoints = max(min(MAX_CHANGEPOINTS, last_index), 0)
    return np.rint(np.linspace(0, last_index, n_changepoints + 1)[1:]).astype(np.int32)


def build_zero_sum_basis(period: int) -> np.ndarray:
    """Build a sum-to-zero contrast matrix with one row for each of ``period`` positions."""
    return np.vstack([np.eye(period - 1), -np.ones(period - 1)])


def fit_piecewise_trend(y: np.ndarray, regressors: np.ndarray) -> PiecewiseTrendFit:
    """Fit the maximum a posteriori trend for each row of ``y``, with unpenalized ``regressors``."""
    length = y.shape[1]
    span = length - 1
    t = np.arange(length)
    changepoints = get_changepoints(length)
    scale = np.abs(y).max(axis=1, keepdims=True)
    y_scaled = y / np.where(scale > 0, scale, 1)

    design = np.column_stack([np.ones(length), t / span, regressors])
    hinges = np.maximum(t[:, None] - changepoints, 0) / span
    design_pinv = np.linalg.pinv(design)
    slope_changes = _fit_lasso_slope_changes(
        y_scaled - np.matvec(design, np.matvec(design_pinv, y_scaled)),
        hinges - design @ (design_pinv @ hinges),
    )
    y_adjusted = (y_scaled - np.matvec(hinges, slope_changes)) * scale
    coefficients = np.matvec(design_pinv, y_adjusted)
    residuals = y_adjusted - np.matvec(design, coefficients)

    intercept = coefficients[:, 0]
    slope = coefficients[:, 1] / span
    slope_changes *= scale / span
    return PiecewiseTrendFit(
        intercept=intercept,
        slope=slope,
        bends=np.tile(changepoints, (len(y), 1)),
        slope_changes=slope_changes,
        effects=coefficients[:, 2:],
        last_level=intercept
        + slope * span
        + (slope_changes * (span - changepoints)).sum(axis=1),
        last_slope=slope + slope_changes.sum(axis=1),
        fitted=y - residuals,
        sse=(residuals**2).sum(axis=1),
    )


def _fit_lasso_slope_changes(y: np.ndarray, hinges: np.ndarray) -> np.ndarray:
    """Fit a lasso whose penalty equals its own residual variance divided by the prior scale.

    The lasso solution is piecewise linear in the penalty (Osborne, Presnell and Turlach, 2000).
    Each series follows this regularization path from the linear fit, adding or removing one active
    changepoint at a time. On each segment the squared error is quadratic in the penalty, so the
    penalty consistent with the variance has a closed form.
    """
    n_changepoints = hinges.shape[1]
    slope_changes, signs = np.zeros((2, len(y), n_changepoints))
    if not n_changepoints:
        return slope_changes
    gram = hinges.T @ hinges
    correlations = np.vecmat(y, hinges)
    total_sum_squares = np.vecdot(y, y)
    sse_per_penalty = y.shape[1] * CHANGEPOINT_PRIOR_SCALE

    rows = np.arange(len(y))
    for _ in range(MAX_PATH_STEPS):
        sign = signs[rows]
        correlation = correlations[rows]
        active = sign != 0
        active_gram = np.where(
            active[:, :, None] & active[:, None, :], gram, np.eye(n_changepoints)
        )
        solution = np.linalg.solve(
            active_gram, np.stack([correlation * active, sign], axis=2)
        )
        ols_coefficients = solution[..., 0]
        shrinkage = solution[..., 1]

        residual_corr = correlation - np.matvec(gram, ols_coefficients)
        slack_rate = 1 - np.sign(residual_corr) * np.matvec(gram, shrinkage)
        knot_penalties = np.zeros_like(sign)
        can_enter = (
            ~active
            & (slack_rate > TOLERANCE)
            & (np.abs(residual_corr) > TOLERANCE**1.5)
        )
        np.divide(
            np.abs(residual_corr), slack_rate, out=knot_penalties, where=can_enter
        )
        np.divide(
            ols_coefficients, shrinkage, out=knot_penalties, where=sign * shrinkage < 0
        )

        ols_sse = np.maximum(
            total_sum_squares[rows] - np.vecdot(correlation, ols_coefficients), 0
        )
        discriminant = sse_per_penalty**2 - 4 * ols_sse * np.vecdot(sign, shrinkage)
        penalty = 2 * ols_sse / (sse_per_penalty + np.sqrt(np.maximum(discriminant, 0)))
        slope_changes[rows] = ols_coefficients - penalty[:, None] * shrinkage

        unconverged = np.flatnonzero(
            knot_penalties.max(axis=1) > np.maximum(penalty, TOLERANCE)
        )
        if not len(unconverged):
            return slope_changes
        changepoint = knot_penalties[unconverged].argmax(axis=1)
        rows = rows[unconverged]
        signs[rows, changepoint] = np.where(
            active[unconverged, changepoint],
            0,
            np.sign(residual_corr[unconverged, changepoint]),
        )
    raise ArithmeticError(f"the lasso path did not end within {MAX_PATH_STEPS} steps")
