"""Measure distribution drift between landed files and the history, e.g. after a unit change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from linetally.functions.hours import daily_volume
from linetally.functions.numbers import comparable_mb
from linetally.layout import RECORD_SPEEDS
from linetally.operators.lines import (
    get_valid_lines,
    validate_lines,
    filter_csv_data_lines,
)
from linetally.operators.ranking import with_ranks
from linetally.sources.tables import read_table, read_valid_records
from linetally.storage.scratch import materialise

_CDF_POINT_KEY = ["direction", "measure", "value"]


def measure_drift(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each file's speeds and volumes from history.

    The maximum CDF difference occurs at or just before one of the file's values, so only those
    points are looked up in the history, which is ranked once for all files.
    """
    file_counts = materialise(
        _unpivot_measures(landed, "file_path")
        .groupBy("file_path", *_CDF_POINT_KEY)
        .count()
    )
    points = (
        _unpivot_measures(history)
        .withColumn("past", lit(1))
        .union(file_counts.select(*_CDF_POINT_KEY, lit(0)))
    )
    history_counts = points.groupBy(*_CDF_POINT_KEY).agg(F.sum("past").alias("past"))
    history_ranks = with_ranks(
        history_counts, _CDF_POINT_KEY[:2], [col("value")], weight="past"
    ).withColumnsRenamed(
        {"rows_before": "past_before", "group_rows": "history_records"}
    )
    cdf_diff = greatest(
        *(
            expr(
                f"abs(({file_rank}) / group_rows - try_divide({history_rank}, history_records))"
            )
            for file_rank, history_rank in (
                ("rows_before", "past_before"),
                ("rows_before + count", "past_before + past"),
            )
        )
    )
    return (
        with_ranks(
            file_counts, ["file_path", "measure"], [col("value")], weight="count"
        )
        .join(history_ranks, _CDF_POINT_KEY)
        .groupBy("file_path", "measure", "direction")
        .agg(
            F.sum("count").alias("file_records"),
            F.max("history_records").alias("history_records"),
            F.max(cdf_diff).alias("distance"),
        )
    )


def file_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift of each landed file's speed and volume distributions from the history."""
    landed = get_valid_lines(
        validate_lines(
            filter_csv_data_lines(read_table(spark, data_dir, "usage_lines"))
        )
    )
    return measure_drift(landed, read_valid_records(spark, data_dir))


def _unpivot_measures(records: DataFrame, *keys: str) -> DataFrame:
    measures = records.withColumn("volume_mb", comparable_mb(daily_volume()))
    return measures.unpivot(
        [*keys, "direction"], [*RECORD_SPEEDS, "volume_mb"], "measure", "value"
    )
