"""Additive exponential smoothing (Holt, 1957; Winters, 1960) over an array of monthly values.

A state is a struct of ``level``, ``trend``, ``season`` and ``sse``. The seasonal components are
stored as a queue with the next month first, so updates don't need the calendar month.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from tallyhouse.functions.dates import MONTHS_PER_YEAR
from tallyhouse.functions.seasons import flat_season

MONTHS_PER_DECADE = 10 * MONTHS_PER_YEAR


class SmoothingWeights(NamedTuple):
    """Smoothing parameters for the level (alpha), trend (beta) and seasonality (gamma)."""

    alpha: float | Column = 0.3
    beta: float | Column = 0.1
    gamma: float | Column = 0.2


def smoothing_state(level: Column, trend: Column, season: Column) -> Column:
    """Build a state struct with the sum of squared errors set to zero."""
    return struct(
        level.alias("level"),
        trend.alias("trend"),
        season.alias("season"),
        lit(0.0).alias("sse"),
    )


def initial_trend_state(y: Column) -> Column:
    """Initialize a non-seasonal state from the line through the first two values."""
    trend = y[1] - y[0]
    return smoothing_state(y[0] - trend, trend, flat_season())


def initial_seasonal_state(y: Column) -> Column:
    """Initialize a seasonal state from the line through the means of the first two years.

    The seasonal components are the first year's residuals from that line.
    """
    months = sequence(lit(1), lit(MONTHS_PER_YEAR))

    def add_month(sums: Column, month: Column) -> Column:
        return array(sums[0] + y[month - 1], sums[1] + y[month + MONTHS_PER_YEAR - 1])

    def build_state(sums: Column) -> Column:
        first_mean = sums[0] / MONTHS_PER_YEAR
        second_mean = sums[1] / MONTHS_PER_YEAR
        trend = (second_mean - first_mean) / MONTHS_PER_YEAR
        level = first_mean - (MONTHS_PER_YEAR + 1) / 2 * trend
        season = transform(months, lambda month: y[month - 1] - (level + month * trend))
        return smoothing_state(level, trend, season)

    return aggregate(months, array_repeat(lit(0.0), 2), add_month, build_state)


def predict(state: Column, step: Column | int = 1) -> Column:
    """Forecast ``step`` months ahead from the given state."""
    return (
        state["level"]
        + step * state["trend"]
        + state["season"][(step - 1) % MONTHS_PER_YEAR]
    )


def update_state(state: Column, value: Column, weights: SmoothingWeights) -> Column:
    """Update the state with one monthly observation."""
    error = value - predict(state)
    season_tail = F.slice(state["season"], 2, MONTHS_PER_YEAR - 1)
    return struct(
        (state["level"] + state["trend"] + weights.alpha * error).alias("level"),
        (state["trend"] + weights.alpha * weights.beta * error).alias("trend"),
        concat(season_tail, array(state["season"][0] + weights.gamma * error)).alias(
            "season"
        ),
        (state["sse"] + error * error).alias("sse"),
    )


def final_state(y: Column, initial_state: Column, weights: SmoothingWeights) -> Column:
    """Return the state after smoothing the whole series."""
    return aggregate(
        y, initial_state, lambda state, value: update_state(state, value, weights)
    )


def all_states(y: Column, initial_state: Column, weights: SmoothingWeights) -> Column:
    """Return an array of all states, initial to final, where entry i is the state after i months.

    Appending to an array copies it, so states are accumulated in ten-year chunks. This matters
    because a single mistyped year can extend a series to thousands of months.
    """

    def add_month(states: Column, value: Column) -> Column:
        return concat(
            states, array(update_state(element_at(states, -1), value, weights))
        )

    def add_decade(decades: Column, first_month: Column) -> Column:
        last_state = F.slice(element_at(decades, -1), -1, 1)
        states = aggregate(
            F.slice(y, first_month, MONTHS_PER_DECADE), last_state, add_month
        )
        return concat(decades, array(F.slice(states, 2, MONTHS_PER_DECADE)))

    decade_starts = sequence(lit(1), size(y), lit(MONTHS_PER_DECADE))
    return flatten(aggregate(decade_starts, array(array(initial_state)), add_decade))
