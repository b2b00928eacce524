"""Gaps-and-islands operators that merge days and intervals into maximal contiguous ranges.

Both operators use a window partitioned by key. Callers pre-aggregate to a few rows per key and
day, so window size is bounded by the date range regardless of how many records a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, when


def group_consecutive_days(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per run of consecutive days, with ``first_day``, ``last_day`` and ``days``.

    The input must have one row per key and ``usage_day``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("usage_day"))
    return (
        df.withColumn("run", unix_date("usage_day") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("usage_day").alias("first_day"),
            F.max("usage_day").alias("last_day"),
            count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("run")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *aggregates: Column,
    reach: int = 1,
) -> DataFrame:
    """Merge each key's inclusive intervals that overlap or are at most ``reach`` apart.

    ``start_col`` and ``end_col`` name date or integer columns.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merges_with_prev = col(start_col) <= prev_max_end + reach
    return (
        intervals.withColumn(
            "opens_at", when(merges_with_prev, None).otherwise(col(start_col))
        )
        .withColumn("opened_at", F.max("opens_at").over(window))
        .groupBy(*keys, col("opened_at").alias(start_col))
        .agg(F.max(end_col).alias(end_col), *aggregates)
    )
