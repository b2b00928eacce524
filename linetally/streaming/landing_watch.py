"""Monitor file arrivals and report whether each daily poll's files pass the gate."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from linetally.operators.gate import gate_decision
from linetally.sources.landing import POLL_TIME
from linetally.sources.tables import read_table
from linetally.storage.merge_table import MergeTable
from linetally.storage.scratch import broadcast_if_small
from linetally.streaming.replay import replay_table
from linetally.streaming.runner import upsert_available_now

_SCHEMA = (
    "site string, poll_at timestamp_ntz, files bigint, overdue_files bigint, "
    "last_landed_at timestamp_ntz, decision string"
)


def next_poll_time(timestamp: Column) -> Column:
    """Return the first daily poll time at or after a timezone-naive timestamp."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    same_day_poll = midnight + expr(f"INTERVAL '{POLL_TIME:%H:%M}' HOUR TO MINUTE")
    return when(timestamp <= same_day_poll, same_day_poll).otherwise(
        same_day_poll + expr("INTERVAL 1 DAY")
    )


def watch_landing(
    files: DataFrame, output_path: str, deliveries: DataFrame
) -> DataFrame:
    """Upsert per-poll aggregates from a file listing stream, ignoring unknown deliveries."""
    landed_at = col("modified_at")
    polls = (
        files.join(broadcast_if_small(deliveries), "delivery")
        .groupBy("site", next_poll_time(landed_at).alias("poll_at"))
        .agg(
            count("*").alias("files"),
            count_if(landed_at > col("due_at")).alias("overdue_files"),
            F.max(landed_at).alias("last_landed_at"),
            gate_decision(count("*")).alias("decision"),
        )
    )
    table = MergeTable(files.sparkSession, output_path, _SCHEMA)
    return upsert_available_now(polls, table, "site", "poll_at")


def stream_landing_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals since the previous poll and the gate decision, per site and daily poll."""
    job = partial(watch_landing, deliveries=read_table(spark, data_dir, "deliveries"))
    return replay_table(spark, data_dir, "landing_files", job)


POLLED_ARRIVALS_SQL = """
SELECT site,
       modified_at::DATE + (modified_at::TIME > TIME '11:15')::INT + TIME '11:15' AS poll_at,
       count(*) AS files, count(*) FILTER (modified_at > due_at) AS overdue_files,
       max(modified_at) AS last_landed_at, if(count(*) = 2, 'process', 'quarantine') AS decision
FROM landing_files JOIN deliveries USING (delivery)
GROUP BY site, poll_at
"""
