"""Data quality reports on the feed's timeliness, completeness and validity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lit,
    percentile,
    posexplode,
    when,
)

from linetally.functions.dates import DAYS_PER_WEEK, calendar_window
from linetally.functions.numbers import finite_or_null
from linetally.functions.paths import parse_direction
from linetally.layout import DIRECTIONS, MEASURE_FIELDS
from linetally.operators.records import RECORDS_SQL, filter_date_range
from linetally.sources.tables import read_dated_records, read_table

CALENDAR_FIRST_DAY = date(2023, 11, 27)
CALENDAR_LAST_DAY = date(2024, 2, 4)
LOW_FACTOR = 0.75
HIGH_FACTOR = 1.25


def compute_arrival_lags(records: DataFrame) -> DataFrame:
    """Aggregate each day's records by arrival lag in days, with the cumulative share loaded."""
    day_keys = ("direction", "usage_day")
    lag_days = datediff(col("loaded_at").cast("date"), "usage_day").alias("lag_days")
    lags = records.groupBy(*day_keys, lag_days).agg(
        F.count("*").alias("records"), F.sum("volume_mb").alias("volume_mb")
    )
    day_window = Window.partitionBy(*day_keys)
    cumulative_count = F.sum("records").over(day_window.orderBy("lag_days"))
    return lags.withColumn(
        "arrived_share", cumulative_count / F.sum("records").over(day_window)
    )


def profile_measures(history: DataFrame) -> DataFrame:
    """Count each measure's null and non-finite values, and compute statistics on the finite ones.

    Invalid rows are included. Rows from files without a direction are grouped under ``none``.
    """
    direction = coalesce(parse_direction("file_name"), lit("none")).alias("direction")
    values = history.select(direction, *MEASURE_FIELDS).select(
        "direction", posexplode(array(*MEASURE_FIELDS)).alias("position", "value")
    )
    finite = finite_or_null(col("value"))
    profile = values.groupBy("direction", "position").agg(
        get(lit(list(MEASURE_FIELDS)), "position").alias("column_name"),
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count("value")).alias("null_values"),
        (F.count("value") - F.count(finite)).alias("nonfinite_values"),
        count_if(finite < 0).alias("negative_values"),
        count_if(finite == 0).alias("zero_values"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        avg(finite).alias("mean_value"),
    )
    return profile.drop("position")


def build_feed_gap_calendar(
    records: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Classify each day's record count per direction against the median of the previous 7 days."""
    daily_counts = (
        filter_date_range(records, first_day - timedelta(DAYS_PER_WEEK), last_day)
        .groupBy("direction", "usage_day")
        .agg(F.count("*").alias("records"))
    )
    calendar = records.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(
        explode(lit(list(DIRECTIONS))).alias("direction"),
        date_add(lit(first_day), col("id").cast("int")).alias("usage_day"),
    )
    count = col("records")
    baseline = col("usual_records")
    baseline_window = calendar_window("direction", first=-DAYS_PER_WEEK, last=-1)
    status = (
        when(count == 0, "missing")
        .when(count < LOW_FACTOR * baseline, "low")
        .when(count > HIGH_FACTOR * baseline, "high")
        .otherwise("ok")
    )
    return (
        daily_counts.join(calendar, ["direction", "usage_day"], "full")
        .withColumn("usual_records", percentile(count, 0.5).over(baseline_window))
        .filter(col("usage_day") >= first_day)
        .fillna(0, "records")
        .withColumn("status", status)
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record arrival lags, which show when a day's summary is complete."""
    return compute_arrival_lags(read_dated_records(spark, data_dir))


def measure_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, non-finite and implausible values in the history's speed and volume columns."""
    return profile_measures(read_table(spark, data_dir, "usage_history"))


def feed_gap_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_FIRST_DAY,
    last_day: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Report feed status per calendar day, flagging missing, incomplete or duplicated days."""
    return build_feed_gap_calendar(
        read_dated_records(spark, data_dir), first_day, last_day
    )


LATE_RECORD_REPORT_SQL = f"""
WITH {RECORDS_SQL},
lagged AS (
    SELECT direction, usage_day, (loaded_at::DATE - usage_day)::INT AS lag_days, volume,
           cume_dist() OVER (PARTITION BY direction, usage_day ORDER BY loaded_at::DATE) AS arrived
    FROM dated
)
SELECT direction, usage_day, lag_days, count(*) AS records, sum(volume) AS volume_mb,
       max(arrived) AS arrived_share
FROM lagged
GROUP BY ALL
"""

MEASURE_QUALITY_PROFILE_SQL = f"""
WITH {RECORDS_SQL},
cells AS (
    SELECT coalesce(direction, 'none') AS direction, unnest({list(MEASURE_FIELDS)}) AS column_name,
           unnest([{", ".join(MEASURE_FIELDS)}]) AS v
    FROM history
)
SELECT direction, column_name, count(*) AS total_rows,
       count(*) FILTER (v IS NULL) AS null_values,
       count(*) FILTER (NOT isfinite(v)) AS nonfinite_values,
       count(*) FILTER (isfinite(v) AND v < 0) AS negative_values,
       count(*) FILTER (v = 0) AS zero_values,
       min(v) FILTER (isfinite(v)) AS min_value,
       max(v) FILTER (isfinite(v)) AS max_value,
       avg(v) FILTER (isfinite(v)) AS mean_value
FROM cells
GROUP BY ALL
"""

FEED_GAP_CALENDAR_SQL = f"""
WITH {RECORDS_SQL},
counts AS (SELECT direction, usage_day, count(*) AS n FROM dated GROUP BY ALL),
calendar AS (
    SELECT unnest(['UL', 'DL']) AS direction, d::DATE AS usage_day
    FROM generate_series(DATE '2023-11-27', DATE '2024-02-04', INTERVAL 1 DAY) days(d)
),
compared AS (
    SELECT c.direction, c.usage_day,
           coalesce(max(n) FILTER (o.usage_day = c.usage_day), 0) AS records,
           median(n) FILTER (o.usage_day < c.usage_day) AS usual_records
    FROM calendar c
    LEFT JOIN counts o
      ON o.direction = c.direction AND o.usage_day BETWEEN c.usage_day - 7 AND c.usage_day
    GROUP BY ALL
)
SELECT *, CASE WHEN records = 0 THEN 'missing' WHEN usual_records IS NULL THEN 'ok'
               WHEN records < 0.75 * usual_records THEN 'low'
               WHEN records > 1.25 * usual_records THEN 'high' ELSE 'ok' END AS status
FROM compared
"""
