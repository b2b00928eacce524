"""Hourly network traffic reports: time series, weekly profile, anomalies and percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    median,
    percentile,
    when,
)

from linetally.functions.dates import (
    DAYS_PER_WEEK,
    calendar_window,
    hour_start,
    month_start,
)
from linetally.functions.hours import hourly_exprs, hour_mask, explode_hours
from linetally.functions.numbers import mbit_per_second, ratio
from linetally.layout import HOURS
from linetally.operators.hourly import aggregate_hourly_totals
from linetally.operators.records import RECORD_KEY, RECORDS_SQL, filter_has_service_id
from linetally.sources.tables import read_dated_records

BASELINE_WEEKS = 4
MIN_BASELINE_WEEKS = 2
SURGE_RATIO = 2.0
DROP_RATIO = 0.5

VOLUME_PERCENTILES = (50, 95, 99)
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def build_hourly_traffic_series(records: DataFrame) -> DataFrame:
    """Compute hourly volume, mean throughput and the exact count of active service IDs.

    Only a bitmask of active hours is shuffled per service and day. Volumes are aggregated
    separately because they do not need service-level granularity.
    """
    day_keys = ["direction", "usage_day"]
    counts_sql = ", ".join(f"sum(getbit(active_hours, {hour}))" for hour in HOURS)
    active_counts = (
        filter_has_service_id(records)
        .groupBy(*RECORD_KEY)
        .agg(bit_or(hour_mask("{} > 0")).alias("active_hours"))
        .groupBy(*day_keys)
        .agg(expr(f"array({counts_sql}) AS active_counts"))
    )
    hour = col("hour_of_day")
    return (
        aggregate_hourly_totals(records)
        .join(active_counts, day_keys, "left")
        .select(
            "direction",
            hour_start(col("usage_day"), hour).alias("hour_start"),
            "volume_mb",
            mbit_per_second(col("volume_mb")).alias("mean_mbit_s"),
            coalesce(get("active_counts", hour), lit(0)).alias("active_services"),
        )
    )


def build_weekday_hour_profile(records: DataFrame) -> DataFrame:
    """Compute the mean, median and max total volume per weekday and hour over days with records."""
    weekday = (F.weekday("usage_day") + 1).alias("weekday")
    return (
        aggregate_hourly_totals(records)
        .groupBy("direction", weekday, "hour_of_day")
        .agg(
            count("*").alias("days"),
            avg("volume_mb").alias("mean_mb"),
            median("volume_mb").alias("median_mb"),
            F.max("volume_mb").alias("max_mb"),
        )
    )


def find_anomalous_hours(records: DataFrame) -> DataFrame:
    """Find hours whose mean volume is at least double or at most half the baseline.

    The baseline is the median for the same weekday and hour in the preceding weeks. Comparing
    per-record means instead of totals avoids flagging a missing or duplicate file as an anomaly.
    """
    hourly_means = (
        records.groupBy("direction", "usage_day")
        .agg(*hourly_exprs("avg({})"))
        .select("direction", "usage_day", explode_hours("mean_mb"))
    )
    partition_cols = ("direction", F.weekday("usage_day"), "hour_of_day")
    baseline_window = calendar_window(
        *partition_cols, first=-BASELINE_WEEKS * DAYS_PER_WEEK, last=-1
    )
    baseline_mb = when(
        count("*").over(baseline_window) >= MIN_BASELINE_WEEKS,
        percentile("mean_mb", 0.5).over(baseline_window),
    )
    rounded_ratio = F.round("ratio", 6)
    anomaly_type = when(rounded_ratio >= SURGE_RATIO, "surge").when(
        rounded_ratio <= DROP_RATIO, "drop"
    )
    return (
        hourly_means.withColumn("usual_mb", baseline_mb)
        .withColumn("ratio", ratio(col("mean_mb"), col("usual_mb")))
        .withColumn("kind", anomaly_type)
        .filter(col("kind").isNotNull())
    )


def estimate_hourly_percentiles(records: DataFrame) -> DataFrame:
    """Estimate volume percentiles per month and hour of day using mergeable quantile sketches."""
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in VOLUME_PERCENTILES)
    monthly_percentiles = records.groupBy("direction", month_start()).agg(
        count("*").alias("records"),
        *hourly_exprs(
            f"percentile_approx({{}}, array({quantiles_sql}), {PERCENTILE_ACCURACY})"
        ),
    )
    return monthly_percentiles.select("*", explode_hours("estimates")).select(
        "direction",
        "month_start",
        "hour_of_day",
        "records",
        *(
            get("estimates", i).alias(f"p{p}_mb")
            for i, p in enumerate(VOLUME_PERCENTILES)
        ),
    )


def hourly_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network load and active services as an hourly time series."""
    return build_hourly_traffic_series(read_dated_records(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical network volume by weekday (1 is Monday) and hour."""
    return build_weekday_hour_profile(read_dated_records(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours in which traffic per record surged or dropped relative to previous weeks."""
    return find_anomalous_hours(read_dated_records(spark, data_dir))


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p95 and p99 volume per record by month and hour of day."""
    return estimate_hourly_percentiles(read_dated_records(spark, data_dir))


HOURLY_TRAFFIC_SERIES_SQL = f"""
WITH {RECORDS_SQL}
SELECT direction, usage_day + to_hours(hour_of_day) AS hour_start, sum(mb) AS volume_mb,
       sum(mb) * 8 / 3600 AS mean_mbit_s,
       count(DISTINCT service_id) FILTER (service_id <> '' AND mb > 0) AS active_services
FROM record_hours
GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {RECORDS_SQL},
hours AS (SELECT direction, usage_day, hour_of_day, sum(mb) AS total FROM record_hours GROUP BY ALL)
SELECT direction, isodow(usage_day)::INT AS weekday, hour_of_day, count(*) AS days,
       avg(total) AS mean_mb, median(total) AS median_mb, max(total) AS max_mb
FROM hours
GROUP BY ALL
"""

HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
WITH {RECORDS_SQL},
hours AS (
    SELECT direction, usage_day, hour_of_day, avg(mb) AS mean_mb FROM record_hours GROUP BY ALL
),
compared AS (
    SELECT h.direction, h.usage_day, h.hour_of_day, h.mean_mb, median(e.mean_mb) AS usual_mb
    FROM hours h JOIN hours e USING (direction, hour_of_day)
    WHERE h.usage_day - e.usage_day IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) >= 2 AND usual_mb > 0
)
SELECT *, mean_mb / usual_mb AS ratio, if(ratio > 1, 'surge', 'drop') AS kind
FROM compared
WHERE round(ratio, 6) >= 2 OR round(ratio, 6) <= 0.5
"""
