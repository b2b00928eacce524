"""Expressions over the 24 hourly volume columns.

Large datasets keep the hourly volumes as separate columns because Spark can sum them in a
code-generated hash aggregate, which it cannot do for arrays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, getbit, lit, posexplode, sequence

from linetally.layout import HOURS, VOLUME_FIELDS


def daily_volume() -> Column:
    """Return the sum of a row's 24 hourly volumes, in MB."""
    return expr(" + ".join(VOLUME_FIELDS))


def hourly_volumes() -> Column:
    """Return a row's 24 volumes as an array indexed by hour."""
    return expr(f"array({', '.join(VOLUME_FIELDS)})")


def hourly_exprs(template: str) -> list[Column]:
    """Apply a SQL template such as ``"sum({})"`` to each volume column, preserving its name."""
    return [expr(f"{template.format(column)} AS {column}") for column in VOLUME_FIELDS]


def explode_hours(value_name: str) -> Column:
    """Explode a row into 24 rows of ``hour_of_day`` and the corresponding volume."""
    return posexplode(hourly_volumes()).alias("hour_of_day", value_name)


def hour_mask(predicate: str) -> Column:
    """Build a bitmask with bit ``h`` set if hour ``h`` meets a SQL predicate like ``"{} > 0"``."""
    bits = (
        f"if({predicate.format(column)}, {1 << h}, 0)"
        for h, column in enumerate(VOLUME_FIELDS)
    )
    return expr(" | ".join(bits))


def all_hours() -> Column:
    """Return the hours 0 to 23 as an array."""
    return sequence(lit(HOURS[0]), lit(HOURS[-1]))


def hours_from_mask(mask: Column) -> Column:
    """Return the hours whose bits are set in ``mask``, in ascending order."""
    return F.filter(all_hours(), lambda hour: getbit(mask, hour) == 1)
