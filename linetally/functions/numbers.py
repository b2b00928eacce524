"""Arithmetic on measures that may be null, non-finite or zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, try_divide, when

BITS_PER_BYTE = 8
SECONDS_PER_HOUR = 3600


def all_finite(columns: Iterable[str]) -> Column:
    """Return whether all columns are finite, or null (dropped by filters) if any is null.

    Multiplying by zero yields zero only for finite values. A single comparison on the summed
    products is much faster than branching on each column.
    """
    return expr(" + ".join(f"{column} * 0D" for column in columns) + " = 0D")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to ``[lower, upper]``, treating null as 0. The range must include 0."""
    return greatest(lit(lower), least(lit(upper), coalesce(value, lit(0.0))))


def mbit_per_second(hourly_mb: Column) -> Column:
    """Convert an hourly volume in MB to mean throughput in Mbit/s."""
    return hourly_mb * BITS_PER_BYTE / SECONDS_PER_HOUR


def comparable_mb(volume: Column | str) -> Column:
    """Round a summed volume to the feed's two decimals so summation order does not affect ties."""
    return F.round(volume, 2)
