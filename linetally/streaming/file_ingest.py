"""Incrementally ingest usage files and summarise each file exactly once.

The output folder holds the stream's checkpoint and the Parquet tables ``lines`` and ``summaries``,
partitioned by run stamp and batch. Each line is parsed and written once, as a typed or rejected
record, and the summaries are computed from the stored records. This job bypasses the gate and the
ledger: every new ``.csv`` file is ingested, and a file overwritten at the same path is not reread.
"""

import hashlib
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linetally.functions.dates import make_run_stamp
from linetally.functions.paths import COMPRESSIONS, resolve_logical_path
from linetally.layout import RECORD_MEASURES, SUMMARY_SCHEMA, doubles_schema
from linetally.operators.lines import REJECT_COLUMNS, validate_lines
from linetally.operators.summary import merge_summaries, summarise
from linetally.plans.record_load import RECORD_COLUMNS
from linetally.sources.file_streams import file_stream_reader
from linetally.sources.usage_files import (
    CSV_GLOB,
    UsageFiles,
    list_hidden_csv_files,
    create_listing_session,
)
from linetally.storage.filesystem import Location
from linetally.storage.partitions import (
    read_partitions,
    read_table_or_empty,
    replace_partitions,
)
from linetally.streaming.runner import run_available_now

FILES_PER_BATCH = 10_000

_SUMMARY_GROUP_KEYS = ("file_path", "direction", "usage_date")
_SUMMARY_SCHEMA = (
    f"file_path string, direction string, usage_date string, {SUMMARY_SCHEMA}"
)
_LINE_SCHEMA = (
    "run_stamp string, batch_id bigint, is_valid boolean, direction string, file_path string, "
    f"service_id string, usage_date string, {doubles_schema(RECORD_MEASURES)}, line_text string, "
    "reason string"
)
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_new_files(
    spark: SparkSession,
    landing_folder: str,
    output_path: str,
    run_time: datetime | None = None,
) -> None:
    """Ingest files that arrived since the last run, then stop. Write nothing if there are none."""
    arrivals = _stream_new_file_paths(
        create_listing_session(spark), landing_folder, f"{output_path}/notices"
    )
    batch_handler = partial(
        _write_batch, landing_folder, output_path, make_run_stamp(run_time)
    )
    run_available_now(arrivals, output_path, batch_handler)


def read_ingested_summaries(spark: SparkSession, output_path: str) -> DataFrame:
    """Return one summary per file and usage date, merging file parts from different batches."""
    summaries = read_table_or_empty(spark, f"{output_path}/summaries", _SUMMARY_SCHEMA)
    return merge_summaries(summaries, *_SUMMARY_GROUP_KEYS).withColumn(
        "file_path", resolve_logical_path("file_path")
    )


def read_ingested_valid_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the valid lines as typed records, with the stamp of the run that ingested them."""
    lines = read_table_or_empty(spark, f"{output_path}/lines", _LINE_SCHEMA)
    return lines.filter("is_valid").select("run_stamp", *RECORD_COLUMNS)


def read_ingested_rejected_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    lines = read_table_or_empty(spark, f"{output_path}/lines", _LINE_SCHEMA)
    return lines.filter("NOT is_valid").select("run_stamp", *REJECT_COLUMNS)


def _stream_new_file_paths(
    spark: SparkSession, landing_folder: str, notices: str
) -> DataFrame:
    """Return a stream of new file paths.

    Spark's file source skips hidden files, so each hidden file's path is written to a visible
    marker file in ``notices``.
    """
    Location(spark, notices).make_folder()
    existing_markers = set(Location(spark, notices).names())
    for hidden_path in list_hidden_csv_files(spark, landing_folder):
        for file in Location(spark, hidden_path).files():
            if (
                marker_name := hashlib.sha256(file.path.encode()).hexdigest()
            ) not in existing_markers:
                temp_file = Location(spark, f"{notices}/_{uuid.uuid4().hex}")
                temp_file.write_text(file.path)
                temp_file.move_to(f"{notices}/{marker_name}")

    def stream_files(folder: str, glob_pattern: str) -> DataFrame:
        reader = file_stream_reader(spark).options(
            pathGlobFilter=glob_pattern, recursiveFileLookup=True
        )
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
        return reader.load(folder, "binaryFile", _LISTING_SCHEMA)

    hidden_paths = stream_files(notices, "*").select(col("content").cast("string"))
    return stream_files(landing_folder, CSV_GLOB).select("path").union(hidden_paths)


def _write_batch(
    landing_folder: str,
    output_path: str,
    run_stamp: str,
    arrivals: DataFrame,
    batch_id: int,
) -> None:
    spark = arrivals.sparkSession
    run_stamp = _get_or_create_run_stamp(
        spark, f"{output_path}/stamps/{batch_id}", run_stamp
    )
    batch_columns = {"run_stamp": lit(run_stamp), "batch_id": lit(batch_id)}

    def write_partitions(df: DataFrame, table: str, *partition_columns: str) -> None:
        replace_partitions(
            df.withColumns(batch_columns),
            f"{output_path}/{table}",
            *batch_columns,
            *partition_columns,
        )

    # Store a compressed file under its own name, since an uncompressed version may arrive later.
    paths = arrivals.distinct().toArrow()["path"].to_pylist()
    compressed_paths = [
        path for path in paths if path.rpartition(".csv.")[2] in COMPRESSIONS
    ]
    validated_lines = validate_lines(
        UsageFiles.listed(spark, paths, landing_folder, compressed_paths).csv_lines()
    )
    validation_exprs = (
        "reason",
        "reason IS NULL AS is_valid",
        "nvl2(reason, line_text, NULL) AS line_text",
    )
    write_partitions(
        validated_lines.selectExpr(*RECORD_COLUMNS, *validation_exprs),
        "lines",
        "is_valid",
        "direction",
    )

    stored_lines = read_partitions(
        spark, f"{output_path}/lines", _LINE_SCHEMA, "run_stamp", [run_stamp]
    )
    valid_records = stored_lines.filter(col("is_valid") & (col("batch_id") == batch_id))
    write_partitions(
        summarise(valid_records, *_SUMMARY_GROUP_KEYS), "summaries", "direction"
    )


def _get_or_create_run_stamp(spark: SparkSession, folder: str, run_stamp: str) -> str:
    """Return the run stamp of a batch's first attempt, so retries overwrite the same partitions."""
    existing_stamps = Location(spark, folder).names()
    if existing_stamps:
        return existing_stamps[0]
    Location(spark, f"{folder}/{run_stamp}").make_folder()
    return run_stamp
