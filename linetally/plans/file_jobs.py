"""Daily jobs that aggregate usage files into summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linetally.functions.dates import make_run_stamp
from linetally.functions.paths import path_partition_key
from linetally.operators.line_summaries import (
    LenientSummary,
    StrictSummary,
    log_failures,
    summarise_leniently,
    summarise_strictly,
)
from linetally.sources.summary_text import read_text_partitions, write_summary_text
from linetally.sources.usage_files import (
    UsageFiles,
    resolve_base_folder,
    read_csv_lines,
)
from linetally.storage.filesystem import Location
from linetally.storage.partitions import replace_partition


def summarise_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    direction: str | None = None,
    run_time: datetime | None = None,
) -> StrictSummary:
    """Summarise each ``.csv`` file at ``input_path`` by usage date, and publish the rows as text.

    Each file is processed independently into its own partition under ``output_path``. A file fails
    if it contains an invalid line or its name has no direction: it is logged and returned in the
    failures, and nothing is published for it. If ``direction`` is set, files for the other
    direction are not read. A rerun with the same run stamp overwrites all output for its files.
    """
    files = UsageFiles.at(spark, [input_path], resolve_base_folder(spark, input_path))
    result = summarise_strictly(files.csv_lines(direction))
    run_stamp = make_run_stamp(run_time)
    if Location(spark, f"{output_path}/run_stamp={run_stamp}").exists():
        unsummarised_files = files.csv_paths(direction).join(
            result.summaries, "file_path", "left_anti"
        )
        _clear_published_text(unsummarised_files, output_path, run_stamp)
    write_summary_text(result.summaries, output_path, run_stamp, "file_path")
    log_failures(result.failures)
    return result


def summarise_folder(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    run_time: datetime | None = None,
) -> LenientSummary:
    """Summarise all ``.csv`` files in a folder together, routing invalid lines to rejects.

    Writes the Parquet tables ``summaries`` (partitioned by run stamp and direction) and ``rejects``
    (partitioned by run stamp). Summary customer counts plus reject occurrences equal the number of
    data lines. A rerun with the same run stamp fully overwrites that partition in both tables.
    """
    result = summarise_leniently(
        read_csv_lines(spark, input_folder), "direction", "usage_date"
    )
    partition = {"run_stamp": make_run_stamp(run_time)}
    replace_partition(result.rejects, f"{output_path}/rejects", partition)
    replace_partition(
        result.summaries, f"{output_path}/summaries", partition, "direction"
    )
    return result


def _clear_published_text(files: DataFrame, output_path: str, run_stamp: str) -> None:
    """Clear the text partitions that an earlier attempt published for the given files."""
    spark = files.sparkSession
    lines = read_text_partitions(
        spark, output_path, "run_stamp", "direction", "file_path"
    )
    stale = lines.filter(col("run_stamp") == run_stamp).join(
        files, "file_path", "left_semi"
    )
    partitions = stale.select(
        "run_stamp", "direction", path_partition_key("file_path").alias("file_path")
    )
    for partition in partitions.distinct().collect():
        replace_partition(
            lines.limit(0), output_path, partition.asDict(), file_format="text"
        )
