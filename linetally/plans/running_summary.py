"""A running summary per date, updated incrementally without rescanning earlier records."""

from pyspark.sql import DataFrame, SparkSession

from linetally.layout import RECORD_MEASURES, SUMMARY_SCHEMA
from linetally.operators.batches import split_by_hash
from linetally.operators.lines import (
    LINES_SQL,
    get_valid_lines,
    validate_lines,
    filter_csv_data_lines,
)
from linetally.operators.records import RECORDS_SQL
from linetally.operators.summary import SUMMARY_METRICS_SQL, merge_summaries, summarise
from linetally.sources.tables import read_table, read_valid_records
from linetally.storage.merge_table import MergeTable
from linetally.storage.scratch import scratch_path

_KEY = ("direction", "usage_date")


class RunningSummary:
    """The stored daily summary of all records added so far."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"direction string, usage_date string, {SUMMARY_SCHEMA}"
        self._table = MergeTable(spark, path, schema)

    def add(self, batch_name: str, records: DataFrame) -> bool:
        """Update existing dates and insert new ones. Returns False for an already added batch."""
        return self._table.merge(
            batch_name,
            summarise(records, *_KEY),
            lambda existing, batch: merge_summaries(existing.unionByName(batch), *_KEY),
        )

    def read(self) -> DataFrame:
        """Return one row per direction and usage date."""
        return self._table.read()


def summary_incremental_merge(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Summarise the history, then merge in the landed files in batches, retrying one batch."""
    summary = RunningSummary(spark, scratch_path(spark, "running-summary"))
    summary.add("history", read_valid_records(spark, data_dir))
    lines = filter_csv_data_lines(read_table(spark, data_dir, "usage_lines"))
    new_batches = split_by_hash(
        get_valid_lines(validate_lines(lines)), "file_path", batches
    )
    for batch_name, records in [*new_batches, new_batches[0]]:
        summary.add(batch_name, records)
    return summary.read()


RUNNING_SUMMARY_SQL = f"""
WITH {RECORDS_SQL}, {LINES_SQL},
records AS (
    SELECT direction, usage_date, {", ".join(RECORD_MEASURES)} FROM valid
    UNION ALL
    SELECT direction, usage_date, {", ".join(RECORD_MEASURES)} FROM csv_lines WHERE is_valid
)
SELECT direction, usage_date, {SUMMARY_METRICS_SQL} FROM records GROUP BY ALL
"""
