"""Forecast a week of hourly network volume for capacity planning.

The forecast is *shape* times *level* times *growth*, adjusted towards last week's actuals. Shape is
the seasonal profile: the typical volume per record for an hour and day type. Level is recent daily
volume as a multiple of that profile, and growth is its rate of change. All three use medians, so a
missing file, duplicate file or outlier does not propagate into the forecast as it does with the
seasonal naive baseline of repeating last week.

The model is fitted to the network totals of all earlier days, 24 per direction and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    unix_date,
    weekday,
    when,
)

from linetally.functions.dates import DAYS_PER_WEEK, is_weekend
from linetally.functions.hours import all_hours
from linetally.functions.numbers import clamp, finite_or_null, ratio
from linetally.operators.hourly import aggregate_hourly_totals
from linetally.sources.tables import read_dated_records
from linetally.storage.partitions import create_table
from linetally.storage.scratch import materialise, scratch_path

FORECAST_CUTOFF = date(2024, 1, 29)
LEVEL_DAYS = 14
# Faster growth would triple traffic within a year, so it is treated as a temporary fluctuation.
MAX_DAILY_GROWTH = 0.003
# Weight of last week's residual in the forecast, and its cap as a fraction of the expected volume.
LAST_WEEK_WEIGHT = 0.3
LAST_WEEK_LIMIT = 0.5

_HOUR_KEYS = ["direction", "usage_day", "hour_of_day"]
_WEEKLY_SLOT_KEYS = ["direction", "weekday", "hour_of_day"]


def fit_traffic_model(hourly_totals: DataFrame) -> DataFrame:
    """Fit ``usual_mb`` as of ``level_day`` and daily ``growth`` per direction, weekday and hour.

    The shape averages two medians: one by day of week, which captures that day's pattern, and one
    over all working days or all weekend days, which is more stable.
    """

    def median(value: Column, *keys: Column | str) -> Column:
        return percentile(value, 0.5).over(Window.partitionBy("direction", *keys))

    def recent_and_earlier_medians(value: Column) -> tuple[Column, Column]:
        is_recent = col("age") <= LEVEL_DAYS
        return median(when(is_recent, value)), median(when(~is_recent, value))

    recency_rank = dense_rank().over(
        Window.partitionBy("direction").orderBy(desc("usage_day"))
    )
    mb_per_record = col("volume_mb") / col("records")
    shape = (
        sum(
            median(mb_per_record, key, "hour_of_day")
            for key in ("weekday", is_weekend())
        )
        / 2
    )
    by_day = Window.partitionBy("direction", "usage_day")
    level, earlier_level = recent_and_earlier_medians(col("day_level"))
    level_day, earlier_day = recent_and_earlier_medians(unix_date("usage_day"))
    growth = ratio(level - earlier_level, level * (level_day - earlier_day))
    return (
        hourly_totals.withColumns(
            {"age": recency_rank, "weekday": weekday("usage_day")}
        )
        .withColumn("shape", shape)
        .withColumn(
            "day_level",
            ratio(F.sum("volume_mb").over(by_day), F.sum("shape").over(by_day)),
        )
        .select(
            *_WEEKLY_SLOT_KEYS,
            (col("shape") * level).alias("usual_mb"),
            level_day.alias("level_day"),
            clamp(growth, -MAX_DAILY_GROWTH, MAX_DAILY_GROWTH).alias("growth"),
        )
        .distinct()
    )


def forecast_week(records: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the seven days starting at ``cutoff`` using only earlier data.

    Each hourly row also includes ``actual_mb``, the observed volume, and ``baseline_mb``, the
    volume in the same hour a week earlier. Both default to 0 when there are no records.
    """
    hourly_totals = materialise(aggregate_hourly_totals(records))
    history = hourly_totals.filter(col("usage_day") < cutoff)
    forecast_days = sequence(lit(cutoff), lit(cutoff + timedelta(DAYS_PER_WEEK - 1)))
    grid = (
        history.select("direction")
        .distinct()
        .withColumn("usage_day", explode(forecast_days))
        .withColumn("hour_of_day", explode(all_hours()))
        .withColumn("weekday", weekday("usage_day"))
    )
    volumes = hourly_totals.select(*_HOUR_KEYS, "volume_mb")
    lagged_volumes = volumes.withColumn(
        "usage_day", date_add("usage_day", DAYS_PER_WEEK)
    )

    hourly_fallback = avg("usual_mb").over(
        Window.partitionBy("direction", "hour_of_day")
    )
    growth_factor = 1 + col("growth") * (unix_date("usage_day") - col("level_day"))
    prediction = finite_or_null(
        coalesce(col("usual_mb") * growth_factor, hourly_fallback)
    )
    expected = col("expected_mb")
    max_residual = LAST_WEEK_LIMIT * expected
    residual = clamp(col("baseline_mb") - expected, -max_residual, max_residual)
    return (
        grid.join(
            volumes.withColumnRenamed("volume_mb", "actual_mb"), _HOUR_KEYS, "left"
        )
        .join(
            lagged_volumes.withColumnRenamed("volume_mb", "baseline_mb"),
            _HOUR_KEYS,
            "left",
        )
        .join(fit_traffic_model(history), _WEEKLY_SLOT_KEYS, "left")
        .fillna(0.0, ["actual_mb", "baseline_mb"])
        .withColumn("expected_mb", greatest(prediction, lit(0.0)))
        .withColumn("forecast_mb", expected + LAST_WEEK_WEIGHT * residual)
        .select(*_HOUR_KEYS, "actual_mb", "baseline_mb", "forecast_mb")
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the last-week baseline per direction."""
    return forecast.groupBy("direction").agg(
        avg(F.abs(col("forecast_mb") - col("actual_mb"))).alias("forecast_error_mb"),
        avg(F.abs(col("baseline_mb") - col("actual_mb"))).alias("baseline_error_mb"),
    )


def publish_forecast(
    records: DataFrame, output_path: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Create the ``forecast`` and ``errors`` tables for the week starting at ``cutoff``."""
    forecast = create_table(forecast_week(records, cutoff), f"{output_path}/forecast")
    return forecast, create_table(forecast_errors(forecast), f"{output_path}/errors")


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return a one-week forecast of hourly network volume alongside the actuals."""
    records = read_dated_records(spark, data_dir)
    forecast, _ = publish_forecast(records, scratch_path(spark, "forecast"), cutoff)
    return forecast


def hourly_forecast_errors(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Compare the one-week forecast error with the seasonal naive baseline for each direction."""
    return forecast_errors(forecast_week(read_dated_records(spark, data_dir), cutoff))
