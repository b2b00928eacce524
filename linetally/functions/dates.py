"""Date and time helpers for the feed. All are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    concat_ws,
    timestamp_add,
    translate,
    trunc,
    unix_date,
    weekday,
    when,
)

DAYS_PER_WEEK = 7

_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_day(column: str = "usage_date") -> Column:
    """Parse a column as a strict ``dd/MM/yyyy`` date, returning null for invalid values."""
    text = col(column)
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(_DATE_PATTERN), iso_text.try_cast("date"))


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def week_start(day: Column | str = "usage_day") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week").alias("week_start")


def month_start(day: Column | str = "usage_day") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month").alias("month_start")


def is_weekend(day: Column | str = "usage_day") -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def hour_start(day: Column, hours: Column) -> Column:
    """Return midnight on ``day`` plus ``hours`` as a ``timestamp_ntz``."""
    return timestamp_add("HOUR", hours, day.cast("timestamp_ntz"))


def calendar_window(*keys: Column | str, first: int, last: int) -> WindowSpec:
    """Build a range window from ``first`` to ``last`` calendar days relative to ``usage_day``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("usage_day"))
        .rangeBetween(first, last)
    )


def format_run_stamp(column: str) -> Column:
    """Format a ``timestamp_ntz`` column as ``yyyyMMddHHmm``."""
    return translate(col(column).cast("string"), "-: ", "").substr(1, 12)


def make_run_stamp(run_time: datetime | None = None) -> str:
    """Format the run time as ``yyyyMMddHHmm``, defaulting to the current UTC time."""
    return f"{run_time or datetime.now(UTC):%Y%m%d%H%M}"


USAGE_DAY_SQL = """CASE
    WHEN regexp_full_match(usage_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND usage_date NOT LIKE '%0000'
    THEN try_strptime(usage_date, '%d/%m/%Y')::DATE
END"""
