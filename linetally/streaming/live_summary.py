"""Incrementally update daily upload and download summaries from a stream of records."""

from pyspark.sql import DataFrame, SparkSession

from linetally.layout import SUMMARY_SCHEMA
from linetally.operators.records import RECORDS_SQL, get_valid_records
from linetally.operators.summary import SUMMARY_METRICS_SQL, merge_summaries, summarise
from linetally.storage.merge_table import MergeTable
from linetally.streaming.replay import replay_table
from linetally.streaming.runner import run_available_now

_GROUP_KEYS = ("direction", "usage_date")
_SCHEMA = f"direction string, usage_date string, {SUMMARY_SCHEMA}"


def update_daily_summary(history: DataFrame, output_path: str) -> DataFrame:
    """Merge new history rows into the daily summaries, with no cutoff for late records.

    The output table is the only state. A state store would duplicate the same few rows and commit
    one file per shuffle partition in every batch.
    """
    table = MergeTable(history.sparkSession, output_path, _SCHEMA)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            f"stream-{batch_id}", batch, _merge_history_batch, forget_earlier=True
        )

    run_available_now(history, output_path, merge_batch)
    return table.read()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the usage history as a stream and return the daily summaries for both directions."""
    return replay_table(spark, data_dir, "usage_history", update_daily_summary)


def _merge_history_batch(stored: DataFrame, history: DataFrame) -> DataFrame:
    return merge_summaries(
        stored.unionByName(summarise(get_valid_records(history), *_GROUP_KEYS)),
        *_GROUP_KEYS,
    )


DAILY_SUMMARIES_SQL = f"""
WITH {RECORDS_SQL}
SELECT direction, usage_date, {SUMMARY_METRICS_SQL} FROM valid GROUP BY ALL
"""
