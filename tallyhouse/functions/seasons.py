"""Helpers for seasonal components: arrays of twelve additive effects, stored January first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    concat,
    get,
    lit,
    month,
    sequence,
    transform,
)

from tallyhouse.functions.dates import MONTHS_PER_YEAR
from tallyhouse.functions.numbers import finite_or_zero


def flat_season() -> Column:
    """Return all-zero seasonal effects for a non-seasonal model."""
    return array_repeat(lit(0.0), MONTHS_PER_YEAR)


def season_effect(season: Column | str, date: Column | str) -> Column:
    """Look up the stored seasonal effect for the month of ``date``; 0 if missing or not finite."""
    return finite_or_zero(get(season, month(date) - 1))


def rotate_season_to_month(season: Column | str, date: Column) -> Column:
    """Rotate January-first seasonal effects to start at the month of ``date``."""
    offsets = sequence(lit(0), lit(MONTHS_PER_YEAR - 1))
    return transform(
        offsets, lambda offset: season_effect(season, add_months(date, offset))
    )


def rotate_season_to_january(effects: Column, start_date: Column | str) -> Column:
    """Invert ``rotate_season_to_month`` for effects that start at the month of ``start_date``."""
    january_position = MONTHS_PER_YEAR + 2 - month(start_date)
    return F.slice(concat(effects, effects), january_position, MONTHS_PER_YEAR)
