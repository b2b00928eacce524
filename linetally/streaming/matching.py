"""Match each service's upload and download records in a stream.

Both directions are aggregated into one row per service and day. A stream-stream join would instead
pair every upload record of a high-volume service with every download record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from linetally.functions.dates import week_start
from linetally.layout import DL, UL
from linetally.operators.records import (
    RECORDS_SQL,
    filter_dated,
    when_direction,
    filter_has_service_id,
    get_valid_records,
)
from linetally.storage.merge_table import MergeTable
from linetally.streaming.replay import replay_table
from linetally.streaming.runner import merge_available_now

_SCHEMA = (
    "service_id string, usage_day date, dl_mb double, ul_mb double, dl_arrived_at timestamp_ntz, "
    "ul_arrived_at timestamp_ntz, matched_at timestamp_ntz, wait_seconds bigint"
)


def update_matches(history: DataFrame, output_path: str) -> DataFrame:
    """Merge a stream's new history rows and return the service days that have both directions.

    Unmatched rows stay in the table with a null ``matched_at`` and never expire.
    """
    directional_records = filter_has_service_id(
        filter_dated(get_valid_records(history))
    ).select(
        "service_id",
        "usage_day",
        when_direction(DL, "volume_mb").alias("dl_mb"),
        when_direction(UL, "volume_mb").alias("ul_mb"),
        when_direction(DL, "loaded_at").alias("dl_arrived_at"),
        when_direction(UL, "loaded_at").alias("ul_arrived_at"),
    )
    table = MergeTable(history.sparkSession, output_path, _SCHEMA, period=week_start())
    daily_totals = merge_available_now(
        directional_records, table, _merge_direction_totals
    )
    return daily_totals.filter(col("matched_at").isNotNull()).drop(
        "dl_arrived_at", "ul_arrived_at"
    )


def stream_ul_dl_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's matched days and the delay between upload and download arrivals."""
    return replay_table(spark, data_dir, "usage_history", update_matches)


def _merge_direction_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    dl_arrived_at = F.min("dl_arrived_at")
    ul_arrived_at = F.min("ul_arrived_at")
    wait_seconds = F.abs(dl_arrived_at - ul_arrived_at).cast("bigint")
    return (
        stored.unionByName(batch, allowMissingColumns=True)
        .groupBy("service_id", "usage_day")
        .agg(
            F.sum("dl_mb").alias("dl_mb"),
            F.sum("ul_mb").alias("ul_mb"),
            dl_arrived_at.alias("dl_arrived_at"),
            ul_arrived_at.alias("ul_arrived_at"),
            when(
                wait_seconds.isNotNull(), greatest(dl_arrived_at, ul_arrived_at)
            ).alias("matched_at"),
            wait_seconds.alias("wait_seconds"),
        )
    )


MATCHED_DAYS_SQL = f"""
WITH {RECORDS_SQL},
sides AS (
    SELECT direction, service_id, usage_day, sum(volume) AS mb, min(loaded_at) AS arrived_at
    FROM named GROUP BY ALL
)
SELECT service_id, usage_day, dl.mb AS dl_mb, ul.mb AS ul_mb,
       greatest(dl.arrived_at, ul.arrived_at) AS matched_at,
       abs(epoch_us(dl.arrived_at) - epoch_us(ul.arrived_at)) // 1000000 AS wait_seconds
FROM sides dl JOIN sides ul USING (service_id, usage_day)
WHERE dl.direction = 'DL' AND ul.direction = 'UL'
"""
