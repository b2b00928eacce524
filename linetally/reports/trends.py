"""Traffic trend and service churn reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    lit,
)

from linetally.functions.dates import (
    DAYS_PER_WEEK,
    calendar_window,
    month_start,
    week_start,
)
from linetally.functions.numbers import ratio
from linetally.operators.records import RECORDS_SQL, filter_has_service_id
from linetally.sources.tables import read_dated_records
from linetally.storage.scratch import materialise


def compute_traffic_trend(records: DataFrame) -> DataFrame:
    """Compute daily volume and rolling metrics. Missing days are omitted, not zero-filled."""
    daily_totals = records.groupBy("direction", "usage_day").agg(
        F.sum("volume_mb").alias("volume_mb")
    )
    volume = col("volume_mb")
    rolling_7d_window = calendar_window("direction", first=1 - DAYS_PER_WEEK, last=0)
    lag_7d_window = calendar_window(
        "direction", first=-DAYS_PER_WEEK, last=-DAYS_PER_WEEK
    )
    month_to_date_window = Window.partitionBy("direction", month_start()).orderBy(
        "usage_day"
    )
    return daily_totals.withColumns(
        {
            "mean_7d_mb": avg(volume).over(rolling_7d_window),
            "week_ratio": ratio(volume, F.max(volume).over(lag_7d_window)),
            "month_to_date_mb": F.sum(volume).over(month_to_date_window),
        }
    )


def compute_service_churn(records: DataFrame) -> DataFrame:
    """Count weekly active services (new, retained, reactivated) and week-on-week churn."""
    prev_active_week = lag("week_start").over(
        Window.partitionBy("service_id").orderBy("week_start")
    )
    gap_days = col("days_away")
    weekly_counts = materialise(
        filter_has_service_id(records)
        .select("service_id", week_start())
        .distinct()
        .withColumn("days_away", datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            count("*").alias("active_services"),
            count_if(gap_days.isNull()).alias("new_services"),
            count_if(gap_days == DAYS_PER_WEEK).alias("kept_services"),
            count_if(gap_days > DAYS_PER_WEEK).alias("returned_services"),
        )
    )
    prev_week_counts = weekly_counts.select(
        date_add("week_start", DAYS_PER_WEEK).alias("week_start"),
        col("active_services").alias("active_before"),
    )
    churned_count = coalesce("active_before", lit(0)) - col("kept_services")
    return weekly_counts.join(prev_week_counts, "week_start", "left").select(
        *weekly_counts.columns, churned_count.alias("lost_services")
    )


def rolling_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume with its 7-day mean, week-on-week ratio and month-to-date total."""
    return compute_traffic_trend(read_dated_records(spark, data_dir))


def weekly_service_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly counts of new, retained, reactivated and churned services."""
    return compute_service_churn(read_dated_records(spark, data_dir))


ROLLING_TRAFFIC_TREND_SQL = f"""
WITH {RECORDS_SQL},
days AS (SELECT direction, usage_day, month_start, sum(volume) AS mb FROM dated GROUP BY ALL)
SELECT direction, d.usage_day, d.mb AS volume_mb,
       avg(e.mb) FILTER (d.usage_day - e.usage_day < 7) AS mean_7d_mb,
       max(d.mb / e.mb) FILTER (d.usage_day - e.usage_day = 7 AND e.mb > 0) AS week_ratio,
       sum(e.mb) FILTER (e.month_start = d.month_start) AS month_to_date_mb
FROM days d JOIN days e USING (direction)
WHERE d.usage_day - e.usage_day BETWEEN 0 AND 30
GROUP BY ALL
"""

WEEKLY_SERVICE_MOVEMENT_SQL = f"""
WITH {RECORDS_SQL},
services AS (SELECT list(DISTINCT week_start) AS weeks FROM named GROUP BY service_id),
active AS (SELECT unnest(weeks) AS week_start, weeks FROM services),
lost AS (
    SELECT week_start + 7 AS week_start, count(*) AS services
    FROM active WHERE NOT list_contains(weeks, active.week_start + 7) GROUP BY 1
)
SELECT week_start, count(*) AS active_services,
       count(*) FILTER (list_min(weeks) = week_start) AS new_services,
       count(*) FILTER (list_contains(weeks, week_start - 7)) AS kept_services,
       active_services - new_services - kept_services AS returned_services,
       coalesce(max(lost.services), 0) AS lost_services
FROM active LEFT JOIN lost USING (week_start)
GROUP BY week_start
"""
