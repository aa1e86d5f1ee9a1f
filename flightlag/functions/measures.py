"""Metrics and predicates derived from a single flight record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive delay thresholds in minutes, used respectively for rankings, counts and rates, and the model label.
ANY_DELAY = 0
NOTABLE_DELAY = 20
LONG_DELAY = 40

DAYS_IN_MONTH = 31
DAYS_IN_WEEK = 7

# Doubles of this magnitude or greater have no fractional part.
_LARGEST_FRACTIONAL = float(2**52)


def speed() -> Column:
    """Compute speed in miles per scheduled hour; null if the duration is 0 or an input is null."""
    return F.try_divide("distance", F.col("sched_elapsed") / 60)


def is_delayed(
    delay_col: str = "dep_delay", threshold: float = NOTABLE_DELAY
) -> Column:
    """Check that the delay is strictly greater than the threshold."""
    return F.col(delay_col) > threshold


def is_on_time(delay_col: str = "dep_delay") -> Column:
    """Check that the delay is exactly 0. A negative delay counts as neither delayed nor on time."""
    return F.col(delay_col) == 0


def has_tail_number() -> Column:
    """Check that the tail number is neither null nor empty."""
    return F.col("tail_number") != ""


def days_in_range() -> Column:
    """Check that ``day_of_month`` and ``day_of_week`` are within their valid ranges."""
    return F.col("day_of_month").between(1, DAYS_IN_MONTH) & F.col(
        "day_of_week"
    ).between(1, DAYS_IN_WEEK)


def clock_hour(time_col: str) -> Column:
    """Extract the hour (0 to 23) from an hhmm time. 2400 is midnight; values outside 0 to 2400 return null."""
    time = F.col(time_col)
    return F.when(time.between(0, 2400), (F.floor(time / 100) % 24).cast("int"))


def truncate_double(col_name: str) -> Column:
    """Truncate a double toward zero. Unlike a plain integer cast, this cannot overflow."""
    value = F.col(col_name)
    return F.when(
        F.abs(value) < _LARGEST_FRACTIONAL, value.cast("bigint").cast("double")
    ).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)
