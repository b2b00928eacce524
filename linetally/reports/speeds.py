"""Speed statistics that are more robust to outliers than the raw mean, minimum and maximum."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from linetally.functions.dates import month_start
from linetally.layout import RECORD_SPEEDS
from linetally.operators.clipping import clip_outliers
from linetally.operators.ranking import exact_percentiles
from linetally.operators.records import RECORDS_SQL, filter_has_service_id
from linetally.sources.tables import read_dated_records, read_valid_records

SPEED_PERCENTILES = (10, 50, 90)
BAND_LIMITS_KBPS = (1_000, 2_000, 10_000, 30_000, 100_000)
CLIP_SIGMAS = 3.0
CLIP_TOLERANCE_KBPS = 1e-6


def compute_speed_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of peak and off-peak speed per direction and day."""
    day_keys = ["direction", "usage_day"]
    speeds = records.unpivot(day_keys, list(RECORD_SPEEDS), "speed", "kbps")
    percentiles = exact_percentiles(
        speeds, [*day_keys, "speed"], "kbps", SPEED_PERCENTILES
    )
    pivot_exprs = (
        F.max(when(col("speed") == speed, col(f"p{p}"))).alias(
            speed.replace("kbps", f"p{p}")
        )
        for speed in RECORD_SPEEDS
        for p in SPEED_PERCENTILES
    )
    return percentiles.groupBy(*day_keys, "records").agg(*pivot_exprs)


def count_speed_bands(records: DataFrame) -> DataFrame:
    """Count services per direction, month and speed band.

    A service's band is the number of thresholds that its median peak speed meets or exceeds.
    """
    month_keys = ["direction", "month_start"]
    band = sum(
        _is_median_at_least(col("peak_kbps"), limit).cast("int")
        for limit in BAND_LIMITS_KBPS
    )
    band_counts = (
        filter_has_service_id(records)
        .groupBy("direction", month_start(), "service_id")
        .agg(band.alias("band"))
        .groupBy(*month_keys, "band")
        .agg(count("*").alias("services"))
    )
    total_services = F.sum("services").over(Window.partitionBy(*month_keys))
    return band_counts.withColumn("service_share", col("services") / total_services)


def clip_speeds(records: DataFrame) -> DataFrame:
    """Compute peak speed statistics per service after removing outliers by 3-sigma clipping."""
    keys = ["direction", "service_id"]
    clipped = clip_outliers(
        filter_has_service_id(records),
        keys,
        "peak_kbps",
        CLIP_SIGMAS,
        CLIP_TOLERANCE_KBPS,
    )
    return clipped.withColumnsRenamed(
        {"mean": "avg_speed", "least": "min_speed", "greatest": "max_speed"}
    )


def daily_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact p10, p50 and p90 of each day's peak and off-peak speeds."""
    return compute_speed_percentiles(read_dated_records(spark, data_dir))


def speed_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly distribution of services by median peak speed."""
    return count_speed_bands(read_dated_records(spark, data_dir))


def service_clipped_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's mean, minimum and maximum peak speed, excluding outliers."""
    return clip_speeds(read_valid_records(spark, data_dir))


def _is_median_at_least(value: Column, threshold: float) -> Column:
    """Build an aggregate that tests ``median >= threshold`` exactly, without buffering values.

    Counts are sufficient unless exactly half the values meet the threshold. In that case, the two
    middle values are the maximum below the threshold and the minimum at or above it.
    """
    below = when(value < threshold, value)
    above = when(value >= threshold, value)
    midpoint_meets_threshold = (F.max(below) + F.min(above)) / 2 >= threshold
    count_diff = 2 * count(above) - count("*")
    return when(count_diff == 0, midpoint_meets_threshold).otherwise(count_diff > 0)


DAILY_SPEED_PERCENTILES_SQL = f"""
WITH {RECORDS_SQL}
SELECT direction, usage_day, count(*) AS records,
       quantile_cont(peak_kbps, 0.1) AS peak_p10,
       quantile_cont(peak_kbps, 0.5) AS peak_p50,
       quantile_cont(peak_kbps, 0.9) AS peak_p90,
       quantile_cont(offpeak_kbps, 0.1) AS offpeak_p10,
       quantile_cont(offpeak_kbps, 0.5) AS offpeak_p50,
       quantile_cont(offpeak_kbps, 0.9) AS offpeak_p90
FROM dated
GROUP BY ALL
"""

SPEED_BAND_DISTRIBUTION_SQL = f"""
WITH {RECORDS_SQL},
services AS (
    SELECT direction, month_start, median(peak_kbps) AS kbps,
           count(*) OVER (PARTITION BY direction, month_start) AS all_services
    FROM named
    GROUP BY direction, month_start, service_id
)
SELECT direction, month_start,
       len([l FOR l IN [1000, 2000, 10000, 30000, 100000] IF kbps >= l])::INT AS band,
       count(*) AS services, count(*) / max(all_services) AS service_share
FROM services
GROUP BY 1, 2, 3
"""

SERVICE_CLIPPED_SPEED_SQL = f"""
WITH RECURSIVE {RECORDS_SQL},
clipped AS (
    SELECT direction, service_id, count(*) AS records, 0 AS rounds, list(peak_kbps) AS speeds
    FROM valid WHERE service_id <> '' GROUP BY direction, service_id
    UNION ALL
    SELECT direction, service_id, records, rounds + 1,
           [s FOR s IN speeds IF abs(s - mean) <= 3 * deviation + 0.000001] AS kept
    FROM (SELECT *, list_avg(speeds) AS mean, coalesce(list_stddev_samp(speeds), 0) AS deviation
          FROM clipped)
    WHERE len(kept) < len(speeds)
)
SELECT direction, service_id, records, len(speeds) AS kept_records, rounds,
       list_avg(speeds) AS avg_speed, list_min(speeds) AS min_speed, list_max(speeds) AS max_speed
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY direction, service_id)
"""
