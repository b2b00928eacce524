"""Network busy hours, which drive capacity cost, and each service's contribution to them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    get,
    transform,
)

from linetally.functions.dates import month_start
from linetally.functions.hours import daily_volume, hourly_volumes
from linetally.functions.numbers import comparable_mb, ratio
from linetally.layout import HOURS_PER_DAY
from linetally.operators.hourly import aggregate_daily_totals
from linetally.operators.records import RECORDS_SQL
from linetally.sources.tables import read_dated_records
from linetally.storage.scratch import broadcast_if_small, materialise


def find_busy_hours(records: DataFrame) -> DataFrame:
    """Find each day's highest- and lowest-volume hours, breaking ties by earliest hour."""
    daily_totals = aggregate_daily_totals(records).select(
        "direction",
        "usage_day",
        hourly_volumes().alias("totals"),
        daily_volume().alias("day_mb"),
    )
    rounded = transform("totals", comparable_mb)

    def find_hour(total: Column) -> Column:
        return (array_position(rounded, total) - 1).cast("int")

    busy_hour = find_hour(array_max(rounded))
    quiet_hour = find_hour(array_min(rounded))
    return daily_totals.select(
        "direction",
        "usage_day",
        busy_hour.alias("busy_hour"),
        get("totals", busy_hour).alias("busy_mb"),
        quiet_hour.alias("quiet_hour"),
        get("totals", quiet_hour).alias("quiet_mb"),
        "day_mb",
    ).withColumn("peak_to_mean", ratio(HOURS_PER_DAY * col("busy_mb"), col("day_mb")))


def compute_busy_hour_contributions(records: DataFrame) -> DataFrame:
    """Compute each service's monthly busy-hour volume and its share of the busy-hour total.

    Records without a service id are grouped under an empty id, so that the shares sum to 1.
    """
    month_mb = F.sum("busy_mb").over(Window.partitionBy("direction", month_start()))
    busy_hours = materialise(
        find_busy_hours(records).select(
            "direction",
            "usage_day",
            "busy_hour",
            month_start(),
            month_mb.alias("month_mb"),
        )
    )
    busy_mb = F.sum(get(hourly_volumes(), "busy_hour"))
    return (
        records.join(broadcast_if_small(busy_hours), ["direction", "usage_day"])
        .groupBy("direction", "month_start", "service_id")
        .agg(
            busy_mb.alias("busy_mb"),
            ratio(busy_mb, F.max("month_mb")).alias("busy_share"),
        )
    )


def daily_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's busiest and quietest hour for capacity and maintenance planning."""
    return find_busy_hours(read_dated_records(spark, data_dir))


def busy_hour_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's busy-hour load by service."""
    return compute_busy_hour_contributions(read_dated_records(spark, data_dir))


_BUSY_HOURS_SQL = """
hours AS (
    SELECT direction, usage_day, hour_of_day, sum(mb) AS total FROM record_hours GROUP BY ALL
),
busy_hours AS (
    SELECT direction, usage_day,
           first(hour_of_day ORDER BY round(total, 2) DESC, hour_of_day) AS busy_hour,
           first(total ORDER BY round(total, 2) DESC, hour_of_day) AS busy_mb,
           first(hour_of_day ORDER BY round(total, 2), hour_of_day) AS quiet_hour,
           first(total ORDER BY round(total, 2), hour_of_day) AS quiet_mb,
           sum(total) AS day_mb
    FROM hours
    GROUP BY ALL
)"""

DAILY_BUSY_HOUR_SQL = f"""
WITH {RECORDS_SQL}, {_BUSY_HOURS_SQL}
SELECT *, CASE WHEN day_mb > 0 THEN 24 * busy_mb / day_mb END AS peak_to_mean FROM busy_hours
"""

BUSY_HOUR_CONTRIBUTION_SQL = f"""
WITH {RECORDS_SQL}, {_BUSY_HOURS_SQL},
services AS (
    SELECT direction, month_start, service_id, sum(volumes[busy_hour + 1]) AS busy_mb
    FROM dated JOIN busy_hours USING (direction, usage_day)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(busy_mb) OVER m > 0 THEN busy_mb / sum(busy_mb) OVER m END AS busy_share
FROM services
WINDOW m AS (PARTITION BY direction, month_start)
"""
