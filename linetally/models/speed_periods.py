"""Detect change points in each service's line speed using binary segmentation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    log,
    sort_array,
    struct,
)

from linetally.operators.ranking import exact_percentiles
from linetally.operators.records import RECORD_KEY, filter_has_service_id
from linetally.sources.tables import read_dated_records

MIN_PERIOD_DAYS = 7
MIN_SPEED_RATIO = 1.5


def find_speed_periods(records: DataFrame) -> DataFrame:
    """Find periods separated by a sustained change of at least 1.5x in typical off-peak speed.

    Records are aggregated to daily medians, so each series is bounded by the number of days.
    """
    speeds = filter_has_service_id(records).filter(col("offpeak_kbps") > 0)
    daily_point = struct("usage_day", log("p50").alias("level"))
    series = (
        exact_percentiles(speeds, RECORD_KEY, "offpeak_kbps", [50])
        .groupBy("direction", "service_id")
        .agg(sort_array(collect_list(daily_point)).alias("series"))
    )
    return series.select("*", inline(_detect_periods(col("series.level")))).selectExpr(
        "direction",
        "service_id",
        "series[start].usage_day AS first_day",
        "series[start + days - 1].usage_day AS last_day",
        "days",
        "exp(level) AS speed_kbps",
    )


def service_speed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's stable-speed periods, showing when upgrades or lasting faults began."""
    return find_speed_periods(read_dated_records(spark, data_dir))


def _detect_periods(log_speeds: Column) -> Column:
    """Split a series into periods. The helpers are nested so they are serialised with the job."""

    def split(values: np.ndarray, start: int) -> list[tuple[int, int, float]]:
        left_sizes = np.arange(MIN_PERIOD_DAYS, len(values) - MIN_PERIOD_DAYS + 1)
        if len(left_sizes):
            centred = values - values.mean()
            left_sums = np.cumsum(centred)[left_sizes - 1]
            mean_shifts = left_sums / left_sizes + left_sums / (
                len(values) - left_sizes
            )
            best = np.round(centred @ centred - left_sums * mean_shifts, 6).argmin()
            if round(np.exp(abs(mean_shifts[best])), 6) >= MIN_SPEED_RATIO:
                split_at = left_sizes[best]
                return split(values[:split_at], start) + split(
                    values[split_at:], start + split_at
                )
        return [(start, len(values), values.mean())]

    @arrow_udf("array<struct<start: int, days: int, level: double>>")
    def segment_series(series: pa.Array) -> pa.Array:
        period_type = pa.struct(
            {"start": pa.int32(), "days": pa.int32(), "level": pa.float64()}
        )
        return pa.array(
            [split(row.values.to_numpy(), 0) for row in series], pa.list_(period_type)
        )

    return segment_series(log_speeds)
