"""A daily summary table partitioned by day, with backfills for late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linetally.functions.dates import date_range
from linetally.layout import SUMMARY_SCHEMA
from linetally.operators.records import RECORDS_SQL, filter_date_range
from linetally.operators.summary import SUMMARY_METRICS_SQL, summarise
from linetally.sources.tables import read_dated_records
from linetally.storage.partitions import (
    read_partitions,
    read_table_or_empty,
    replace_partition,
    replace_small_partitions,
)
from linetally.storage.scratch import materialise, scratch_path

FIRST_PUBLISHED_ON = date(2024, 1, 15)
BACKFILL_FIRST_DAY = date(2024, 1, 8)
BACKFILL_LAST_DAY = date(2024, 1, 21)

_SCHEMA = f"direction string, usage_day date, backfilled boolean, {SUMMARY_SCHEMA}"


def write_daily_summaries(records: DataFrame, table_path: str) -> None:
    """Summarise dated records and overwrite only the day partitions they cover."""
    replace_small_partitions(_summarise_days(records, False), table_path, "usage_day")


def backfill(
    records: DataFrame, table_path: str, first_day: date, last_day: date
) -> DataFrame:
    """Recompute an inclusive date range from all records and return the full table.

    Partitions in the range that no longer have any source records are cleared.
    """
    spark = records.sparkSession
    backfill_days = date_range(first_day, last_day)
    summaries = materialise(
        _summarise_days(filter_date_range(records, first_day, last_day), True)
    )
    existing = read_partitions(spark, table_path, _SCHEMA, "usage_day", backfill_days)
    for stale_partition in (
        existing.select("usage_day").subtract(summaries.select("usage_day")).collect()
    ):
        replace_partition(summaries.limit(0), table_path, stale_partition.asDict())
    replace_small_partitions(summaries, table_path, "usage_day")
    return read_table_or_empty(spark, table_path, _SCHEMA)


def summary_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
    published_on: date = FIRST_PUBLISHED_ON,
) -> DataFrame:
    """Build the summary as of ``published_on``, then backfill a date range to include late data."""
    records = read_dated_records(spark, data_dir)
    table_path = scratch_path(spark, "daily-summary")
    loaded_before_publish = col("loaded_at") < lit(published_on).cast("timestamp_ntz")
    write_daily_summaries(records.filter(loaded_before_publish), table_path)
    return backfill(records, table_path, first_day, last_day)


def _summarise_days(records: DataFrame, backfilled: bool) -> DataFrame:
    return summarise(records, "direction", "usage_day").withColumn(
        "backfilled", lit(backfilled)
    )


BACKFILLED_SUMMARY_SQL = f"""
WITH {RECORDS_SQL}
SELECT direction, usage_day, usage_day BETWEEN '2024-01-08' AND '2024-01-21' AS backfilled,
       {SUMMARY_METRICS_SQL}
FROM dated
WHERE backfilled OR loaded_at < TIMESTAMP '2024-01-15'
GROUP BY ALL
"""
