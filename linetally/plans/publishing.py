"""Publish the history summary as a table with a preview, or as keyed text."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from linetally.functions.dates import parse_day, make_run_stamp
from linetally.layout import DL
from linetally.operators.records import RECORDS_SQL
from linetally.operators.summary import DL_SUMMARY_METRICS_SQL, summarise
from linetally.reports.daily_summary import build_daily_summary
from linetally.sources.summary_text import read_summary_text, render_summaries
from linetally.sources.tables import read_valid_records
from linetally.storage.partitions import create_table, replace_partition
from linetally.storage.scratch import scratch_path

PREVIEW_ROWS = 20


def preview_summary(summary: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows, numbered in date order. Unparseable dates sort last, as strings."""
    sort_keys = [col("usage_day").asc_nulls_last(), col("usage_date")]
    first_rows = (
        summary.withColumn("usage_day", parse_day()).orderBy(*sort_keys).limit(rows)
    )
    row_no = row_number().over(Window.orderBy(*sort_keys))
    return first_rows.select(row_no.alias("row_no"), "*").drop("usage_day")


def export_summary_text(
    records: DataFrame, output_path: str, run_time: datetime | None = None
) -> DataFrame:
    """Publish both directions' daily summaries as keyed text, and read this run's lines back.

    Fully overwrites the run stamp's partition and leaves other partitions untouched.
    """
    run_stamp = make_run_stamp(run_time)
    lines = render_summaries(summarise(records, "direction", "usage_date"))
    replace_partition(
        lines, output_path, {"run_stamp": run_stamp}, "direction", file_format="text"
    )
    return (
        read_summary_text(records.sparkSession, output_path)
        .filter(col("run_stamp") == run_stamp)
        .select("direction", "usage_date", "total_customers", "line_text")
    )


def summary_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Write the full download summary and return its first rows (20 by default)."""
    summary = build_daily_summary(read_valid_records(spark, data_dir), DL)
    return preview_summary(create_table(summary, scratch_path(spark, "summary")), rows)


def summary_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily summaries in the keyed single-line format that downstream consumers expect."""
    return export_summary_text(
        read_valid_records(spark, data_dir), scratch_path(spark, "export")
    )


SUMMARY_PREVIEW_SQL = f"""
WITH {RECORDS_SQL}
SELECT (row_number() OVER (ORDER BY usage_day NULLS LAST, usage_date))::INT AS row_no, usage_date,
       {DL_SUMMARY_METRICS_SQL}
FROM valid
WHERE direction = 'DL'
GROUP BY usage_date, usage_day
QUALIFY row_no <= 20
"""
