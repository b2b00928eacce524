"""Erase the personal data (IDs and free text) of departed subscribers from the stored history.

Their rows, dates and measures are retained, so daily summaries are unaffected. The table is
partitioned by load week, and an erasure swaps in the rewritten partitions atomically: an
interruption loses no rows, and the next run completes the remaining work.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    substring_index,
    when,
)

from linetally.functions.dates import week_start
from linetally.operators.lines import filter_data_lines
from linetally.sources.tables import SCHEMAS, read_table
from linetally.storage.merge_table import MergeTable
from linetally.storage.scratch import broadcast_if_small, scratch_path, temporary_table

PERSONAL_FIELDS = ("service_id", "unused_2", "unused_3", "unused_4")
CUTOFF = datetime(2024, 1, 8)

_SCHEMA = f"{SCHEMAS['usage_history']}, erased boolean"


class ErasureResult(NamedTuple):
    """Erasure counts. Erased values may stay on disk until ``folders_to_remove`` are deleted."""

    services: int
    rows: int
    folders_to_remove: list[str]


class StoredHistory:
    """A table of all history rows, valid or not, with an ``erased`` flag."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _SCHEMA, period=_load_week())

    def add(self, batch_name: str, history: DataFrame) -> bool:
        """Append history rows. Returns False if this batch was already added."""
        rows = history.withColumn("erased", lit(False))
        return self._table.merge(
            batch_name, rows, lambda existing, batch: existing.unionByName(batch)
        )

    def erase_departed(self, lines: DataFrame, cutoff: datetime) -> ErasureResult:
        """Null the personal fields of services last loaded before ``cutoff`` and not in ``lines``.

        IDs are matched exactly against data lines, and null or empty IDs are ignored. Superseded
        folders written by this instance are deleted. Those from earlier runs are only reported,
        for the operator to delete.
        """
        with temporary_table(
            find_departed_services(self.read(), lines, cutoff)
        ) as departed:
            service_count, row_count = departed.agg(count("*"), F.sum("rows")).first()
            affected_weeks = departed.select(explode("weeks").alias("loaded_at"))
            folders_to_remove = self._table.purge(
                affected_weeks, lambda df: _erase_personal_fields(df, departed)
            )
        return ErasureResult(service_count, row_count or 0, folders_to_remove)

    def read(self) -> DataFrame:
        """Return every row added, including erased rows."""
        return self._table.read()


def find_departed_services(
    history: DataFrame, lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each departed ``service_id`` with its number of ``rows`` and its load ``weeks``."""
    active_ids = filter_data_lines(lines).select(
        substring_index("line_text", ",", 1).alias("service_id")
    )
    return (
        history.filter(col("service_id") != "")
        .groupBy("service_id")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            count("*").alias("rows"),
            collect_set(_load_week()).alias("weeks"),
        )
        .filter(col("last_loaded_at") < lit(cutoff.isoformat()).cast("timestamp_ntz"))
        .join(active_ids.distinct(), "service_id", "left_anti")
    )


def departed_service_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the stored history with departed subscribers' IDs and free text erased."""
    history = StoredHistory(spark, scratch_path(spark, "history"))
    history.add("history", read_table(spark, data_dir, "usage_history"))
    history.erase_departed(read_table(spark, data_dir, "usage_lines"), cutoff)
    return history.read()


def _load_week() -> Column:
    return week_start(col("loaded_at").cast("date"))


def _erase_personal_fields(history: DataFrame, departed: DataFrame) -> DataFrame:
    departed_ids = broadcast_if_small(departed.selectExpr("service_id AS departed_id"))
    is_retained = col("departed_id").isNull()
    return (
        history.join(departed_ids, col("service_id") == col("departed_id"), "left")
        .withColumns(
            {field: when(is_retained, col(field)) for field in PERSONAL_FIELDS}
        )
        .withColumn("erased", col("erased") | ~is_retained)
        .drop("departed_id")
    )


ERASED_HISTORY_SQL = f"""
WITH departed AS (
    SELECT service_id FROM usage_history WHERE service_id <> ''
    GROUP BY service_id HAVING max(loaded_at) < TIMESTAMP '{CUTOFF}'
    EXCEPT
    SELECT split_part(line_text, ',', 1) FROM usage_lines
    WHERE line_no > 1 AND replace(line_text, ' ', '') <> ''
)
SELECT * REPLACE ({", ".join(f"if(erased, NULL, {f}) AS {f}" for f in PERSONAL_FIELDS)})
FROM (SELECT *, coalesce(service_id IN (FROM departed), false) AS erased FROM usage_history)
"""
