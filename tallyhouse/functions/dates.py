"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    trunc,
    unix_seconds,
    year,
)

MONTHS_PER_YEAR = 12
SECONDS_PER_DAY = 86_400


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year(day) * MONTHS_PER_YEAR + month(day)


def year_and_month(day: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` (1 to 12) columns from a date."""
    return [year(day).alias("year"), month(day).alias("month")]


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
