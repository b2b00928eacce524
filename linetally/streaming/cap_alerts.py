"""Emit one alert per service and month when streamed usage reaches the fair-use allowance.

The state table stores daily volumes in one row per service and month. A late-arriving or negative
record can therefore change an alert's date, or retract it, without reprocessing earlier records.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, date_add, expr, lit, struct, when

from linetally.functions.dates import month_start
from linetally.functions.numbers import comparable_mb
from linetally.layout import doubles_schema
from linetally.operators.records import (
    RECORDS_SQL,
    filter_dated,
    filter_has_service_id,
    get_valid_records,
)
from linetally.storage.merge_table import MergeTable
from linetally.streaming.replay import replay_table
from linetally.streaming.runner import merge_available_now

ALLOWANCE_MB = 50_000.0

_KEY = ("service_id", "month_start")
_DAY_VOLUME_COLUMNS = tuple(f"day_{day:02d}_mb" for day in range(1, 32))
_SCHEMA = (
    "service_id string, month_start date, reached_day date, used_mb double, "
    + doubles_schema(_DAY_VOLUME_COLUMNS)
)


def update_cap_alerts(
    history: DataFrame, output_path: str, allowance_mb: float = ALLOWANCE_MB
) -> DataFrame:
    """Merge new rows from the history stream into the state table and return the active alerts."""
    if allowance_mb <= 0:
        raise ValueError("the allowance must be positive")
    usage = filter_has_service_id(filter_dated(get_valid_records(history))).select(
        "service_id", month_start(), F.day("usage_day").alias("day"), "volume_mb"
    )
    table = MergeTable(
        history.sparkSession, output_path, _SCHEMA, period=col("month_start")
    )
    months = merge_available_now(
        usage, table, partial(_add_usage, allowance_mb=allowance_mb)
    )
    return months.filter(col("reached_day").isNotNull()).select(
        *_KEY, "reached_day", "used_mb"
    )


def stream_usage_cap_alerts(
    spark: SparkSession, data_dir: str, allowance_mb: float = ALLOWANCE_MB
) -> DataFrame:
    """Return the day on which each service's monthly usage reached the fair-use allowance."""
    job = partial(update_cap_alerts, allowance_mb=allowance_mb)
    return replay_table(spark, data_dir, "usage_history", job)


def _add_usage(months: DataFrame, usage: DataFrame, allowance_mb: float) -> DataFrame:
    daily_volume_exprs = (
        f"if(day = {day}, volume_mb, 0D) AS {name}"
        for day, name in enumerate(_DAY_VOLUME_COLUMNS, 1)
    )
    running_total = col("tally")
    cap_reached = comparable_mb(running_total.used_mb) >= allowance_mb
    return (
        months.drop("reached_day", "used_mb")
        .unionByName(usage.selectExpr(*_KEY, *daily_volume_exprs))
        .groupBy(*_KEY)
        .agg(*(expr(f"sum({name}) AS {name}") for name in _DAY_VOLUME_COLUMNS))
        .withColumn("tally", _accumulate_until_cap(allowance_mb))
        .withColumn(
            "reached_day",
            when(cap_reached, date_add("month_start", running_total.days - 1)),
        )
        .withColumn("used_mb", when(cap_reached, running_total.used_mb))
        .drop("tally")
    )


def _accumulate_until_cap(allowance_mb: float) -> Column:
    """Accumulate ``days`` and ``used_mb`` until the allowance is reached or the month ends."""

    def add_day(acc: Column, volume: Column) -> Column:
        next_acc = struct(
            (acc.days + 1).alias("days"), (acc.used_mb + volume).alias("used_mb")
        )
        return when(comparable_mb(acc.used_mb) >= allowance_mb, acc).otherwise(next_acc)

    initial_value = struct(lit(0).alias("days"), lit(0.0).alias("used_mb"))
    return aggregate(
        expr(f"array({', '.join(_DAY_VOLUME_COLUMNS)})"), initial_value, add_day
    )


USAGE_CAP_ALERTS_SQL = f"""
WITH {RECORDS_SQL},
running AS (
    SELECT service_id, month_start, usage_day,
           sum(volume) OVER (PARTITION BY service_id, month_start ORDER BY usage_day) AS total
    FROM named
)
SELECT service_id, month_start, min(usage_day) AS reached_day, arg_min(total, usage_day) AS used_mb
FROM running
WHERE round(total, 2) >= 50000
GROUP BY ALL
"""
