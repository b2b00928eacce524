"""The latest record per service, day and direction, where corrections replace earlier records."""

from pyspark.sql import DataFrame, SparkSession

from linetally.functions.dates import week_start
from linetally.layout import RECORD_MEASURES, doubles_schema
from linetally.operators.batches import split_by_range
from linetally.operators.records import (
    RECORD_KEY,
    RECORDS_SQL,
    get_latest_records,
    filter_dated,
    filter_has_service_id,
    get_valid_records,
)
from linetally.sources.tables import read_table
from linetally.storage.merge_table import MergeTable
from linetally.storage.scratch import scratch_path

_VALUES = ("record_id", "loaded_at", *RECORD_MEASURES)
_SCHEMA = (
    "direction string, service_id string, usage_day date, record_id bigint, "
    f"loaded_at timestamp_ntz, {doubles_schema(RECORD_MEASURES)}"
)


class CurrentRecords:
    """A table of the latest records. Each batch rewrites only the weekly partitions it touches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _SCHEMA, period=week_start())

    def upsert(self, batch_name: str, records: DataFrame) -> bool:
        """Upsert dated records. Batches may arrive in any order: the latest record is always kept.

        Returns False if this batch was already applied.
        """
        return self._table.merge(
            batch_name,
            filter_has_service_id(records).selectExpr(*RECORD_KEY, *_VALUES),
            lambda existing, batch: get_latest_records(
                existing.unionByName(batch), _VALUES
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per direction, service and day."""
        return self._table.read()


def current_records_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert history batches newest first, replay one of them, and return the current records."""
    table = CurrentRecords(spark, scratch_path(spark, "current-records"))
    history_batches = split_by_range(
        read_table(spark, data_dir, "usage_history"), "record_id", batches
    )
    for batch_name, batch in [*reversed(history_batches), history_batches[-1]]:
        table.upsert(batch_name, filter_dated(get_valid_records(batch)))
    return table.read()


CURRENT_RECORDS_SQL = f"""
WITH {RECORDS_SQL}
SELECT direction, service_id, usage_day, {", ".join(_VALUES)}
FROM named
QUALIFY 1 = row_number() OVER (PARTITION BY direction, service_id, usage_day
                               ORDER BY loaded_at DESC, record_id DESC)
"""
