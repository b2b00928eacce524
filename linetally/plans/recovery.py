"""Recover summaries from quarantined deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.paths import parse_direction
from linetally.operators.line_summaries import summarise_leniently
from linetally.operators.lines import filter_data_lines
from linetally.operators.summary import SUMMARY_METRICS_SQL
from linetally.plans.delivery import (
    OUTCOMES_SQL,
    DeliveryRun,
    read_output,
    prepare_dry_run,
)
from linetally.storage.partitions import create_table, repartition_across_cores
from linetally.storage.scratch import scratch_path


def replay_quarantine(quarantine: DataFrame, output_path: str) -> DataFrame:
    """Summarise quarantined lines into new ``summaries`` and ``rejects`` tables.

    Deliveries are usually quarantined because a file was sharded or sent twice. Within a delivery
    and direction, each line is therefore weighted by its maximum count in any single file, so
    shards are combined and duplicate files are not double-counted.
    """
    lines = (
        filter_data_lines(quarantine)
        .groupBy("delivery", "file_path", "file_version", "line_text")
        .count()
        .groupBy(
            "delivery", parse_direction("file_path").alias("direction"), "line_text"
        )
        .agg(F.max("count").alias("repeats"), F.min("file_path").alias("file_path"))
        .drop("direction")
    )
    partition_columns = ("delivery", "direction")
    summaries, rejects = summarise_leniently(
        lines, *partition_columns, "usage_date", weight="repeats"
    )
    create_table(rejects, f"{output_path}/rejects")
    return create_table(
        repartition_across_cores(summaries, *partition_columns),
        f"{output_path}/summaries",
        *partition_columns,
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover summaries from the quarantine, combining shards and deduplicating resent files."""
    landing_area, ledger_path, output_root = prepare_dry_run(spark, data_dir)
    DeliveryRun(landing_area, ledger_path, output_root).quarantine()
    quarantine = read_output(spark, output_root, "quarantine")
    return replay_quarantine(quarantine, scratch_path(spark, "recovered"))


RECOVERED_SUMMARIES_SQL = f"""
WITH {OUTCOMES_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_text) AS occurrence
    FROM delivered_lines
    WHERE outcome IN ('file_count', 'unpaired') AND file_path LIKE '%.csv' AND is_data AND is_valid
)
SELECT delivery, direction, usage_date, {SUMMARY_METRICS_SQL}
FROM (SELECT DISTINCT ON (delivery, direction, line_text, occurrence) * FROM numbered)
GROUP BY ALL
"""
