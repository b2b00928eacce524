"""Track each service's continuous activity intervals (spells) to expose gaps and disconnections.

The stored intervals are the only state: each new record becomes a one-day interval and is merged
with stored intervals within the maximum gap. The table is partitioned by the week in which an
interval ends, so a batch skips intervals that ended too early to merge with its earliest record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub

from linetally.functions.dates import week_start
from linetally.operators.intervals import merge_intervals
from linetally.operators.records import (
    RECORDS_SQL,
    filter_dated,
    filter_has_service_id,
    get_valid_records,
)
from linetally.storage.merge_table import MergeTable
from linetally.streaming.replay import replay_table
from linetally.streaming.runner import merge_available_now

MAX_DAYS_APART = 3

_SCHEMA = (
    "service_id string, first_day date, last_day date, records bigint, volume_mb double"
)


def update_spells(history: DataFrame, output_path: str) -> DataFrame:
    """Update activity intervals from new history rows. A late record can extend one or merge two."""
    records = filter_has_service_id(filter_dated(get_valid_records(history)))
    earliest_affected_week = week_start(date_sub("usage_day", MAX_DAYS_APART))
    table = MergeTable(
        history.sparkSession,
        output_path,
        _SCHEMA,
        week_start("last_day"),
        earliest_affected_week,
    )
    return merge_available_now(
        records.select("service_id", "usage_day", "volume_mb"),
        table,
        _merge_activity_intervals,
    )


def stream_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's activity intervals, merging usage days at most three days apart."""
    return replay_table(spark, data_dir, "usage_history", update_spells)


def _merge_activity_intervals(spells: DataFrame, records: DataFrame) -> DataFrame:
    day = col("usage_day")
    total_volume = F.sum("volume_mb").alias("volume_mb")
    new_intervals = records.groupBy(
        "service_id", day.alias("first_day"), day.alias("last_day")
    ).agg(count("*").alias("records"), total_volume)
    return merge_intervals(
        spells.unionByName(new_intervals),
        ["service_id"],
        "first_day",
        "last_day",
        F.sum("records").alias("records"),
        total_volume,
        reach=MAX_DAYS_APART,
    )


SERVICE_SPELLS_SQL = f"""
WITH {RECORDS_SQL},
days AS (
    SELECT service_id, usage_day, count(*) AS n, sum(volume) AS mb,
           usage_day - lag(usage_day) OVER (PARTITION BY service_id ORDER BY usage_day) AS apart
    FROM named
    GROUP BY service_id, usage_day
),
numbered AS (
    SELECT *, sum(if(apart <= 3, 0, 1)) OVER (PARTITION BY service_id ORDER BY usage_day) AS spell
    FROM days
)
SELECT service_id, min(usage_day) AS first_day, max(usage_day) AS last_day,
       sum(n)::BIGINT AS records, sum(mb) AS volume_mb
FROM numbered
GROUP BY service_id, spell
"""
