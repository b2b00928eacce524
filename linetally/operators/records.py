"""Transform typed but unvalidated history rows into the records that feed every report.

A *record* has a ``direction`` and that direction's ``peak_kbps`` and ``offpeak_kbps``. It is
*valid* if those and its 24 volumes are finite, *dated* if it also has a ``usage_day``, and *named*
if its ``service_id`` is not empty.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from linetally.functions.dates import USAGE_DAY_SQL, date_range, parse_day
from linetally.functions.hours import daily_volume
from linetally.functions.numbers import all_finite
from linetally.functions.paths import DIRECTION_SQL, parse_direction
from linetally.layout import (
    DL,
    RECORD_MEASURES,
    RECORD_SPEEDS,
    UL,
    VOLUME_FIELDS,
    directional_column_name,
)
from linetally.operators.columns import filter_with_barrier, with_columns_barrier

RECORD_KEY = ("direction", "service_id", "usage_day")


def with_direction_speeds(df: DataFrame) -> DataFrame:
    """Add ``peak_kbps`` and ``offpeak_kbps`` from the speed fields of each row's direction."""
    is_upload = F.col("direction") == UL
    return df.withColumns(
        {
            speed: when(is_upload, F.col(directional_column_name(speed, UL))).otherwise(
                F.col(directional_column_name(speed, DL))
            )
            for speed in RECORD_SPEEDS
        }
    )


def get_unvalidated_records(history: DataFrame) -> DataFrame:
    """Return the history rows whose file name has a direction.

    Nulls in ``service_id`` and ``usage_date`` are filled with empty strings.
    """
    df = with_columns_barrier(
        history, direction=parse_direction("file_name"), volume_mb=daily_volume()
    )
    return (
        with_direction_speeds(df.filter(F.col("direction").isNotNull()))
        .withColumn("stored_date", F.col("usage_date"))
        .fillna("", ["service_id", "usage_date"])
    )


def filter_valid(records: DataFrame) -> DataFrame:
    """Return records whose measures are all finite. Zero and negative values are valid."""
    # A separate null filter is pushed down to the scan and lets later steps skip null checks.
    non_null_df = records.filter(
        " AND ".join(f"{measure} IS NOT NULL" for measure in RECORD_MEASURES)
    )
    return filter_with_barrier(non_null_df, all_finite(RECORD_MEASURES))


def get_valid_records(history: DataFrame) -> DataFrame:
    """Return the valid history records, including duplicates."""
    return filter_valid(get_unvalidated_records(history))


def filter_dated(records: DataFrame) -> DataFrame:
    """Parse ``usage_date`` into ``usage_day`` and drop records without a valid date."""
    return with_columns_barrier(records, usage_day=parse_day()).filter(
        F.col("usage_day").isNotNull()
    )


def filter_date_range(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the history records within an inclusive date range.

    Formatted date strings are matched against the raw ``stored_date``. Unlike a comparison of
    parsed dates, this predicate is pushed down to the Parquet scan and enables row group skipping.
    """
    date_strings = [
        f"{day:%d/%m}/{day.year:04d}" for day in date_range(start_date, end_date)
    ]
    return records.filter(F.col("stored_date").isin(date_strings))


def filter_has_service_id(records: DataFrame) -> DataFrame:
    """Return records with a non-empty ``service_id``."""
    return records.filter(F.col("service_id") != "")


def normalise_negative_zeros(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert -0.0 to 0.0 so that numerically equal measures have the same representation."""
    return records.withColumns({column: expr(f"{column} + 0D") for column in columns})


def when_direction(direction: str, column: str) -> Column:
    """Return ``column`` for records in ``direction``, otherwise null, which aggregates ignore."""
    return when(F.col("direction") == direction, F.col(column))


def latest_record_agg(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of the latest record by ``loaded_at``, then highest ``record_id``."""
    return expr(f"max_by(struct({', '.join(columns)}), struct(loaded_at, record_id))")


def get_latest_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest record for each direction, service and day."""
    # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
    grouped = records.groupBy("service_id", "usage_day", "direction")
    return grouped.agg(latest_record_agg(columns).alias("latest")).select(
        *RECORD_KEY, "latest.*"
    )


def aggregate_daily_volumes(records: DataFrame) -> DataFrame:
    """Sum ``volume_mb`` by service, direction and day, excluding records without a service id."""
    return (
        filter_has_service_id(records)
        .groupBy(*RECORD_KEY)
        .agg(F.sum("volume_mb").alias("volume_mb"))
    )


def select_direction(df: DataFrame, direction: str) -> DataFrame:
    """Filter records or summaries to one direction and move it into the speed column names."""
    filtered_df = df.filter(F.col("direction") == direction).drop("direction")
    speed_cols = (column for column in filtered_df.columns if "peak_" in column)
    return filtered_df.withColumnsRenamed(
        {col: directional_column_name(col, direction) for col in speed_cols}
    )


RECORDS_SQL = f"""
history AS (
    SELECT * REPLACE (coalesce(service_id, '') AS service_id,
                      coalesce(usage_date, '') AS usage_date),
           {DIRECTION_SQL.format(path="file_name")} AS direction,
           {USAGE_DAY_SQL} AS usage_day,
           date_trunc('week', usage_day)::DATE AS week_start,
           date_trunc('month', usage_day)::DATE AS month_start,
           if(direction = 'UL', peak_ul_kbps, peak_dl_kbps) AS peak_kbps,
           if(direction = 'UL', offpeak_ul_kbps, offpeak_dl_kbps) AS offpeak_kbps,
           [{", ".join(VOLUME_FIELDS)}] AS volumes,
           {" + ".join(VOLUME_FIELDS)} AS volume
    FROM usage_history
),
valid AS (
    SELECT * FROM history
    WHERE direction IS NOT NULL AND {" AND ".join(f"isfinite({m})" for m in RECORD_MEASURES)}
),
dated AS (SELECT * FROM valid WHERE usage_day IS NOT NULL),
named AS (SELECT * FROM dated WHERE service_id <> ''),
record_hours AS (
    SELECT direction, service_id, usage_day, month_start,
           unnest(range(24))::INT AS hour_of_day, unnest(volumes) AS mb
    FROM dated
)"""
