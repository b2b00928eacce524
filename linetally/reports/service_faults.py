"""Per-service fault detection: stuck counters, congestion, outages and usage spikes.

Each report first aggregates to one row per service and day, so window partitions are bounded by
the number of days, even for the skewed service ID that unattributed traffic is assigned to.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_and,
    bitwise_not,
    col,
    count,
    date_from_unix_date,
    explode,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    stddev_samp,
    unix_date,
    when,
    xxhash64,
)

from linetally.functions.dates import calendar_window, hour_start
from linetally.functions.hours import hour_mask, hourly_volumes, hours_from_mask
from linetally.functions.numbers import ratio
from linetally.layout import HOURS, HOURS_PER_DAY, VOLUME_FIELDS
from linetally.operators.intervals import group_consecutive_days, merge_intervals
from linetally.operators.records import (
    RECORD_KEY,
    RECORDS_SQL,
    get_latest_records,
    aggregate_daily_volumes,
    filter_has_service_id,
    normalise_negative_zeros,
)
from linetally.sources.tables import read_dated_records
from linetally.storage.scratch import broadcast_if_small, materialise

MIN_STUCK_DAYS = 3
MIN_SLOW_DAYS = 3
SLOW_RATIO = 0.5
MIN_IDLE_HOURS = 8
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
MIN_BASELINE_DEVIATION_MB = 0.01
SPIKE_Z_SCORE = 4

_METER_KEY = ("direction", "service_id")


def find_stuck_counters(
    records: DataFrame, min_days: int = MIN_STUCK_DAYS
) -> DataFrame:
    """Find runs of consecutive days whose latest records have the same 24 volumes, not all zero.

    A first pass finds candidate runs by hashing the volumes, which reduces shuffle size, and
    excludes idle days. A second pass compares the actual values for the candidate days only.
    """
    readings = normalise_negative_zeros(filter_has_service_id(records), VOLUME_FIELDS)
    hash_if_active = when(hour_mask("{} != 0") != 0, xxhash64(hourly_volumes()))
    hash_runs = _find_constant_runs(readings, hash_if_active, min_days).filter(
        "reading IS NOT NULL"
    )
    candidate_days = materialise(
        hash_runs.select(
            *_METER_KEY, explode(sequence("first_day", "last_day")).alias("usage_day")
        )
    )
    candidates = readings.join(
        broadcast_if_small(candidate_days), list(RECORD_KEY), "left_semi"
    )
    return _find_constant_runs(candidates, hourly_volumes(), min_days).drop("reading")


def find_slowdowns(records: DataFrame, min_days: int = MIN_SLOW_DAYS) -> DataFrame:
    """Find runs of consecutive days on which the peak speed is below half the off-peak speed."""
    slow_days = (
        filter_has_service_id(records)
        .groupBy(*RECORD_KEY)
        .agg(ratio(F.sum("peak_kbps"), F.sum("offpeak_kbps")).alias("ratio"))
        .filter(col("ratio") < SLOW_RATIO)
    )
    streaks = group_consecutive_days(
        slow_days, _METER_KEY, F.min("ratio").alias("worst_ratio")
    )
    return streaks.filter(col("days") >= min_days)


def find_idle_periods(records: DataFrame, min_hours: int = MIN_IDLE_HOURS) -> DataFrame:
    """Find intervals of consecutive hours in which all of a service's records have zero volume.

    Intervals can span midnight. A day without records is treated as unknown rather than idle,
    and ends the interval.
    """
    idle_mask = col("idle_hours")
    daily_masks = (
        filter_has_service_id(records)
        .groupBy("service_id", "usage_day")
        .agg(bit_and(hour_mask("{} = 0")).alias("idle_hours"))
        .filter(idle_mask != 0)
    )
    start_hours = hours_from_mask(
        idle_mask.bitwiseAND(bitwise_not(shiftleft(idle_mask, 1)))
    )
    end_hours = hours_from_mask(
        idle_mask.bitwiseAND(bitwise_not(shiftright(idle_mask, 1)))
    )
    first, last = col("first"), col("last")
    duration = last - first + 1
    hour_offset = unix_date("usage_day") * HOURS_PER_DAY
    intervals = (
        daily_masks.select(
            "*", inline(arrays_zip(start_hours, end_hours)).alias("first", "last")
        )
        .filter((duration >= min_hours) | (first == HOURS[0]) | (last == HOURS[-1]))
        .select(
            "service_id",
            (hour_offset + first).alias("first"),
            (hour_offset + last).alias("last"),
        )
    )
    epoch = date_from_unix_date(lit(0))
    return (
        merge_intervals(intervals, ["service_id"], "first", "last")
        .filter(duration >= min_hours)
        .select(
            "service_id",
            hour_start(epoch, first).alias("idle_from"),
            hour_start(epoch, last + 1).alias("idle_until"),
            duration.alias("hours"),
        )
    )


def find_usage_spikes(records: DataFrame) -> DataFrame:
    """Find days whose volume has a z-score above 4 against the service's previous four weeks."""
    volume = col("volume_mb")
    baseline_window = calendar_window(*_METER_KEY, first=-BASELINE_DAYS, last=-1)
    return (
        aggregate_daily_volumes(records)
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window).cast("int"),
                "baseline_mb": avg(volume).over(baseline_window),
                "deviation": stddev_samp(volume).over(baseline_window),
            }
        )
        .filter(col("baseline_days") >= MIN_BASELINE_DAYS)
        .filter(col("deviation") >= MIN_BASELINE_DEVIATION_MB)
        .withColumn("z_score", ratio(volume - col("baseline_mb"), col("deviation")))
        .filter(F.round("z_score", 6) > SPIKE_Z_SCORE)
        .drop("deviation")
    )


def stuck_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report meters with the same 24 hourly volumes for at least three consecutive days."""
    return find_stuck_counters(read_dated_records(spark, data_dir))


def peak_slowdown_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report services whose peak speed stays below half of off-peak for at least three days."""
    return find_slowdowns(read_dated_records(spark, data_dir))


def service_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report possible outages: intervals of at least eight hours with no traffic on a service."""
    return find_idle_periods(read_dated_records(spark, data_dir))


def service_usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a service's volume is far above its rolling baseline."""
    return find_usage_spikes(read_dated_records(spark, data_dir))


def _find_constant_runs(
    records: DataFrame, reading: Column, min_days: int
) -> DataFrame:
    daily_readings = get_latest_records(
        records.withColumn("reading", reading), ["reading", "volume_mb"]
    )
    runs = group_consecutive_days(
        daily_readings, [*_METER_KEY, "reading"], F.max("volume_mb").alias("daily_mb")
    )
    return runs.filter(col("days") >= min_days)


STUCK_COUNTER_RUNS_SQL = f"""
WITH {RECORDS_SQL},
days AS (
    SELECT * FROM named
    QUALIFY 1 = row_number() OVER (PARTITION BY direction, service_id, usage_day
                                   ORDER BY loaded_at DESC, record_id DESC)
),
marked AS (
    SELECT *,
           if(lag(usage_day) OVER s = usage_day - 1 AND lag(volumes) OVER s = volumes, 0, 1)
               AS opens
    FROM days
    WINDOW s AS (PARTITION BY direction, service_id ORDER BY usage_day)
),
runs AS (
    SELECT *, sum(opens) OVER (PARTITION BY direction, service_id ORDER BY usage_day) AS run
    FROM marked
)
SELECT direction, service_id, min(usage_day) AS first_day, max(usage_day) AS last_day,
       count(*)::INT AS days, max(volume) AS daily_mb
FROM runs
WHERE len([v FOR v IN volumes IF v <> 0]) > 0
GROUP BY direction, service_id, run
HAVING count(*) >= 3
"""

PEAK_SLOWDOWN_STREAKS_SQL = f"""
WITH {RECORDS_SQL},
slow_days AS (
    SELECT direction, service_id, usage_day, sum(peak_kbps) / sum(offpeak_kbps) AS ratio,
           row_number() OVER (PARTITION BY direction, service_id ORDER BY usage_day) AS place
    FROM named
    GROUP BY direction, service_id, usage_day
    HAVING sum(offpeak_kbps) > 0 AND ratio < 0.5
)
SELECT direction, service_id, min(usage_day) AS first_day, max(usage_day) AS last_day,
       count(*)::INT AS days, min(ratio) AS worst_ratio
FROM slow_days
GROUP BY direction, service_id, usage_day - place::INT
HAVING count(*) >= 3
"""

SERVICE_IDLE_PERIODS_SQL = f"""
WITH {RECORDS_SQL},
idle_hours AS (
    SELECT service_id, usage_day + to_hours(hour_of_day) AS hour_start,
           row_number() OVER (PARTITION BY service_id ORDER BY usage_day, hour_of_day) AS place
    FROM record_hours
    WHERE service_id <> ''
    GROUP BY service_id, usage_day, hour_of_day
    HAVING bool_and(mb = 0)
)
SELECT service_id, min(hour_start) AS idle_from, max(hour_start) + INTERVAL 1 HOUR AS idle_until,
       count(*)::INT AS hours
FROM idle_hours
GROUP BY service_id, hour_start - to_hours(place)
HAVING count(*) >= 8
"""

SERVICE_USAGE_SPIKES_SQL = f"""
WITH {RECORDS_SQL},
days AS (SELECT direction, service_id, usage_day, sum(volume) AS mb FROM named GROUP BY ALL)
SELECT direction, service_id, d.usage_day, d.mb AS volume_mb, count(*)::INT AS baseline_days,
       avg(e.mb) AS baseline_mb, (d.mb - avg(e.mb)) / stddev_samp(e.mb) AS z_score
FROM days d JOIN days e USING (direction, service_id)
WHERE d.usage_day - e.usage_day BETWEEN 1 AND 28
GROUP BY direction, service_id, d.usage_day, d.mb
HAVING count(*) >= 14 AND stddev_samp(e.mb) >= 0.01 AND round(z_score, 6) > 4
"""
