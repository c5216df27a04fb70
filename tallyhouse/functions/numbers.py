"""Numeric helpers that handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

REPORTED_PLACES = 8


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_zero(value: Column) -> Column:
    """Replace nulls, NaN and infinities with 0."""
    return when(F.abs(value) < math.inf, value).otherwise(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def round_for_reporting(value: Column | str) -> Column:
    """Round a model output to remove floating-point noise."""
    return F.round(value, REPORTED_PLACES)
