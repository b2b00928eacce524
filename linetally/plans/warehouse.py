"""Load the text summaries from multiple runs into a single typed warehouse table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring

from linetally.functions.dates import month_start, parse_day, make_run_stamp
from linetally.layout import SUMMARY_FIGURES, SUMMARY_SCHEMA
from linetally.operators.records import RECORDS_SQL
from linetally.operators.summary import SUMMARY_METRICS_SQL, summarise
from linetally.plans.delivery import DeliveryRun, read_delivered_text, prepare_dry_run
from linetally.sources.landing import LandingArea
from linetally.sources.summary_text import read_summary_text, write_summary_text
from linetally.sources.tables import read_valid_records
from linetally.storage.merge_table import MergeTable, upsert_by_key
from linetally.storage.scratch import materialise, scratch_path

_KEY = ("file_name", "usage_date")
_SCHEMA = f"file_name string, usage_date string, direction string, usage_day date, {SUMMARY_SCHEMA}"
_DELIVERED_KEY = ("delivery", "direction", "usage_date")
_DELIVERED_SCHEMA = (
    f"delivery string, run_stamp string, direction string, usage_date string, {SUMMARY_SCHEMA}, "
    "line_text string"
)


def read_published(spark: SparkSession, text_path: str) -> DataFrame:
    """Read the file job's published summaries as warehouse rows, keeping each file's latest run."""
    latest_metrics = expr(
        f"max_by(struct({', '.join(SUMMARY_FIGURES)}), run_stamp) AS figures"
    )
    return materialise(
        read_summary_text(spark, text_path, "file_path")
        .groupBy(col("file_path").alias("file_name"), "usage_date", "direction")
        .agg(latest_metrics)
        .select(*_KEY, "direction", parse_day().alias("usage_day"), "figures.*")
    )


def load_warehouse(updates: DataFrame, table_path: str) -> DataFrame:
    """Upsert rows by file name and usage date, so that reloading is idempotent."""
    table = MergeTable(updates.sparkSession, table_path, _SCHEMA, period=month_start())
    table.merge(
        f"load-{uuid.uuid4().hex}", updates, upsert_by_key(*_KEY), forget_earlier=True
    )
    return table.read()


def load_deliveries(
    spark: SparkSession, output_root: str, table_path: str
) -> DataFrame:
    """Sync the warehouse table with the text output of the delivery runs and return it.

    Rows whose source text was replaced or retracted are deleted. Only run days on which source
    and target differ are rewritten, so reloading is a no-op.
    """
    run_day = substring("run_stamp", 1, len("yyyyMMdd"))
    table = MergeTable(spark, table_path, _DELIVERED_SCHEMA, period=run_day)
    existing = table.read()
    published = materialise(
        read_delivered_text(spark, output_root).select(*existing.columns)
    )
    changed_days = materialise(
        published.union(existing)
        .groupBy("run_stamp", *_DELIVERED_KEY, "line_text")
        .count()
        .filter("count = 1")
        .select(run_day.alias("run_stamp"))
        .distinct()
    )

    def get_published_rows(_: DataFrame, days: DataFrame) -> DataFrame:
        return published.join(days.toDF("day"), run_day == col("day"), "left_semi")

    if not changed_days.isEmpty():
        table.merge(
            f"load-{uuid.uuid4().hex}",
            changed_days,
            get_published_rows,
            forget_earlier=True,
        )
    return table.read()


def run_daily_cycle(
    area: LandingArea, ledger_path: str, output_root: str, table_path: str
) -> DataFrame:
    """Complete a delivery run, then load its text output. Safe to retry after any failure."""
    DeliveryRun(area, ledger_path, output_root).complete()
    return load_deliveries(area.spark, output_root, table_path)


def delivery_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily cycle (validate, publish, archive, load) twice and return the warehouse."""
    cycle_args = (*prepare_dry_run(spark, data_dir), scratch_path(spark, "warehouse"))
    run_daily_cycle(*cycle_args)
    return run_daily_cycle(*cycle_args)


def summary_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each history file's summary as text, then load it into a warehouse table twice."""
    records = read_valid_records(spark, data_dir).withColumnRenamed(
        "file_name", "file_path"
    )
    text_path = scratch_path(spark, "published")
    table_path = scratch_path(spark, "warehouse")
    summaries = summarise(records, "file_path", "direction", "usage_date")
    write_summary_text(summaries, text_path, make_run_stamp(), "file_path")
    published = read_published(spark, text_path)
    load_warehouse(published, table_path)
    return load_warehouse(published, table_path)


WAREHOUSE_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_name, usage_date, direction, usage_day, {SUMMARY_METRICS_SQL} FROM valid GROUP BY ALL
"""
