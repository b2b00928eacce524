"""Reports on the highest-volume services and their share of total traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from linetally.functions.dates import month_start, week_start
from linetally.functions.numbers import comparable_mb, ratio
from linetally.operators.ranking import with_ranks
from linetally.operators.records import (
    RECORDS_SQL,
    aggregate_daily_volumes,
    filter_has_service_id,
)
from linetally.sources.tables import read_dated_records
from linetally.storage.scratch import broadcast_if_small, materialise

TOP_N = 10
HEAVY_HITTER_SHARE = 0.001
# Hash buckets per possible heavy hitter, sized so that collisions rarely cause false positives.
BUCKETS_PER_HEAVY_HITTER = 8


def rank_daily_services(records: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top services by volume per direction and day, with their share of the total.

    The total excludes records without a service id. Spark applies the ``place`` limit in every
    task before the shuffle, so each day's window receives only the top rows from each task.
    """
    day_keys = ["direction", "usage_day"]
    volumes = aggregate_daily_volumes(records)
    totals = volumes.groupBy(*day_keys).agg(F.sum("volume_mb").alias("day_mb"))
    rank = row_number().over(
        Window.partitionBy(*day_keys).orderBy(*_volume_desc_order())
    )
    share = ratio(col("volume_mb"), col("day_mb"))
    return (
        volumes.withColumn("place", rank)
        .filter(col("place") <= places)
        .join(totals, day_keys)
        .select(
            *day_keys, "place", "service_id", "volume_mb", share.alias("volume_share")
        )
    )


def compute_concentration_curve(records: DataFrame) -> DataFrame:
    """Split each month's services into percentiles by descending volume, with cumulative share."""
    month_keys = ["direction", "month_start"]
    service_volumes = (
        filter_has_service_id(records)
        .groupBy("direction", month_start(), "service_id")
        .agg(F.sum("volume_mb").alias("volume_mb"))
    )
    groups = (
        with_ranks(service_volumes, month_keys, _volume_desc_order())
        .groupBy(
            *month_keys,
            expr("int(1 + rows_before * 100 div group_rows) AS percent_group"),
        )
        .agg(count("*").alias("services"), F.sum("volume_mb").alias("volume_mb"))
    )
    month_window = Window.partitionBy(*month_keys)
    cumulative_mb = F.sum("volume_mb").over(month_window.orderBy("percent_group"))
    return groups.withColumn(
        "cumulative_share", ratio(cumulative_mb, F.sum("volume_mb").over(month_window))
    )


def find_heavy_hitters(
    records: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find services with at least ``share`` of a week's traffic. Negative volumes count as 0.

    To avoid shuffling one row per service, the first pass sums volumes into a fixed number of hash
    buckets, like one row of a count-min sketch. A heavy hitter's bucket always meets the
    threshold, so the second pass computes exact totals only for the services in those buckets.
    """
    week_keys = ["direction", "week_start"]
    bucket = pmod(xxhash64("service_id"), lit(round(BUCKETS_PER_HEAVY_HITTER / share)))
    volumes = filter_has_service_id(records).select(
        "direction",
        week_start(),
        "service_id",
        bucket.alias("bucket"),
        greatest("volume_mb", lit(0.0)).alias("estimated_mb"),
    )
    total_mb = F.sum("estimated_mb").alias("estimated_mb")
    # Allow for floating-point summation order, so a service exactly at the threshold is kept.
    meets_threshold = ratio(col("estimated_mb"), col("week_mb")) >= share * (1 - 1e-9)
    candidate_buckets = materialise(
        volumes.groupBy(*week_keys, "bucket")
        .agg(total_mb)
        .withColumn(
            "week_mb", F.sum("estimated_mb").over(Window.partitionBy(*week_keys))
        )
        .filter(meets_threshold)
        .drop("estimated_mb")
    )
    return (
        volumes.join(broadcast_if_small(candidate_buckets), [*week_keys, "bucket"])
        .groupBy(*week_keys, "service_id")
        .agg(total_mb, F.max("week_mb").alias("week_mb"))
        .filter(meets_threshold)
    )


def top_services_per_day(
    spark: SparkSession, data_dir: str, places: int = TOP_N
) -> DataFrame:
    """Report the top services by volume for each day and direction (ten by default)."""
    return rank_daily_services(read_dated_records(spark, data_dir), places)


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's traffic generated by the top 1%, 2%, ... of services."""
    return compute_concentration_curve(read_dated_records(spark, data_dir))


def approx_heavy_services(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Report the services with at least ``share`` of a week's traffic (0.1% by default)."""
    return find_heavy_hitters(read_dated_records(spark, data_dir), share)


def _volume_desc_order() -> list[Column]:
    return [comparable_mb("volume_mb").desc(), col("service_id").asc()]


TOP_SERVICES_PER_DAY_SQL = f"""
WITH {RECORDS_SQL},
services AS (SELECT direction, usage_day, service_id, sum(volume) AS mb FROM named GROUP BY ALL)
SELECT direction, usage_day,
       (row_number() OVER (d ORDER BY round(mb, 2) DESC, service_id))::INT AS place, service_id,
       mb AS volume_mb, CASE WHEN sum(mb) OVER d > 0 THEN mb / sum(mb) OVER d END AS volume_share
FROM services
WINDOW d AS (PARTITION BY direction, usage_day)
QUALIFY place <= 10
"""

TRAFFIC_CONCENTRATION_SQL = f"""
WITH {RECORDS_SQL},
services AS (SELECT direction, month_start, service_id, sum(volume) AS mb FROM named GROUP BY ALL),
placed AS (
    SELECT *, count(*) OVER m AS n,
           row_number() OVER (m ORDER BY round(mb, 2) DESC, service_id) AS r
    FROM services
    WINDOW m AS (PARTITION BY direction, month_start)
),
percents AS (
    SELECT direction, month_start, (1 + (r - 1) * 100 // n)::INT AS percent_group,
           count(*) AS services, sum(mb) AS volume_mb
    FROM placed
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(volume_mb) OVER m > 0
               THEN sum(volume_mb) OVER (m ORDER BY percent_group) / sum(volume_mb) OVER m
          END AS cumulative_share
FROM percents
WINDOW m AS (PARTITION BY direction, month_start)
"""

HEAVY_SERVICES_SQL = f"""
WITH {RECORDS_SQL}
SELECT direction, week_start, service_id, sum(greatest(volume, 0)) AS estimated_mb,
       sum(estimated_mb) OVER (PARTITION BY direction, week_start) AS week_mb
FROM named
GROUP BY direction, week_start, service_id
QUALIFY week_mb > 0 AND estimated_mb >= 0.001 * week_mb
"""
