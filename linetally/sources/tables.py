"""Schemas and readers for the feed's tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from linetally.layout import MEASURE_FIELDS, TEXT_FIELDS, doubles_schema
from linetally.operators.records import filter_dated, get_valid_records
from linetally.sources.file_streams import MAX_BATCH_BYTES, file_stream_reader

SCHEMAS = {
    "usage_history": (
        "record_id bigint, file_name string, loaded_at timestamp_ntz, "
        + "".join(f"{field} string, " for field in TEXT_FIELDS)
        + doubles_schema(MEASURE_FIELDS)
    ),
    "usage_lines": "file_path string, line_no bigint, line_text string",
    "landing_files": (
        "file_path string, delivery string, size_bytes bigint, modified_at timestamp_ntz"
    ),
    "deliveries": "delivery string, site string, due_at timestamp_ntz",
    "file_ledger": (
        "file_path string, size_bytes bigint, modified_at timestamp_ntz, run_stamp string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, input_dir: str, name: str, singly: str = ""
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema.

    If ``singly`` is set, only files matching that glob are read, one per micro-batch. Files with
    glob characters in their names must be read this way first; ``streaming.replay`` handles this.
    """
    reader = file_stream_reader(spark).schema(SCHEMAS[name])
    if singly:
        return reader.option("maxFilesPerTrigger", 1).parquet(
            input_dir, pathGlobFilter=singly
        )
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(input_dir)


def read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid usage history records, regardless of their ``usage_date``."""
    return get_valid_records(read_table(spark, data_dir, "usage_history"))


def read_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid usage history records with a non-null ``usage_day``."""
    return filter_dated(read_valid_records(spark, data_dir))
