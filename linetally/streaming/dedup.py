"""Deduplicate a stream of records, regardless of how often or how late duplicates arrive.

The output table also serves as the deduplication state. Duplicates share a usage date, so each
batch is compared only with existing records for the dates it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linetally.functions.dates import parse_day, week_start
from linetally.layout import RECORD_MEASURES, doubles_schema
from linetally.operators.columns import with_columns_barrier
from linetally.operators.records import RECORDS_SQL, get_valid_records
from linetally.storage.partitions import (
    read_partitions,
    read_table_or_empty,
    replace_partitions,
)
from linetally.storage.scratch import temporary_table
from linetally.streaming.replay import replay_table
from linetally.streaming.runner import run_available_now

_DEDUP_KEY = ["direction", "service_id", "usage_date", *RECORD_MEASURES]
_SCHEMA = (
    f"direction string, service_id string, usage_date string, {doubles_schema(RECORD_MEASURES)}, "
    "day string, week string, batch_id bigint"
)


def pass_on_new_records(history: DataFrame, output_path: str) -> DataFrame:
    """Append previously unseen records from a stream to the ``records`` table and return it."""
    table_path = f"{output_path}/records"
    undated = lit("undated")
    records = with_columns_barrier(
        get_valid_records(history), usage_day=parse_day()
    ).select(
        *_DEDUP_KEY,
        coalesce(col("usage_day").cast("string"), undated).alias("day"),
        coalesce(week_start().cast("string"), undated).alias("week"),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df) as staged_df:
            _append_new_records(staged_df, batch_id, table_path)

    run_available_now(records, output_path, append_batch)
    return read_table_or_empty(history.sparkSession, table_path, _SCHEMA).selectExpr(
        *_DEDUP_KEY
    )


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct history records, dropping duplicates from retried loads and resent lines."""
    return replay_table(spark, data_dir, "usage_history", pass_on_new_records)


def _append_new_records(batch_df: DataFrame, batch_id: int, table_path: str) -> None:
    """Write the records first seen in this batch. Retries are idempotent."""
    day_to_week = dict(batch_df.select("day", "week").distinct().collect())
    existing_df = read_partitions(
        batch_df.sparkSession, table_path, _SCHEMA, "week", day_to_week.values()
    )
    new_records_df = (
        existing_df.filter(col("day").isin(*day_to_week) & (col("batch_id") < batch_id))
        .unionByName(batch_df.withColumn("batch_id", lit(batch_id)))
        .groupBy(*batch_df.columns)
        .agg(F.min("batch_id").alias("batch_id"))
        .filter(col("batch_id") == batch_id)
    )
    replace_partitions(new_records_df, table_path, "week", "batch_id")


DISTINCT_RECORDS_SQL = f"""
WITH {RECORDS_SQL}
SELECT DISTINCT {", ".join(_DEDUP_KEY)} FROM valid
"""
