"""Load landed lines without aggregation: valid lines as typed records, the rest as rejects."""

from pyspark.sql import DataFrame, SparkSession

from linetally.functions.paths import parse_direction
from linetally.layout import DL, RECORD_MEASURES, UL, VOLUME_FIELDS
from linetally.operators.lines import (
    LINES_SQL,
    get_valid_lines,
    validate_lines,
    filter_csv_data_lines,
    get_rejected_lines,
    with_invalid_field_index,
)
from linetally.operators.records import select_direction
from linetally.sources.tables import read_table
from linetally.storage.partitions import create_table
from linetally.storage.scratch import scratch_path

RECORD_COLUMNS = (
    "direction",
    "file_path",
    "service_id",
    "usage_date",
    *RECORD_MEASURES,
)


def load_records(data_lines: DataFrame, output_path: str) -> DataFrame:
    """Write the valid lines to a new records table partitioned by direction."""
    records = get_valid_lines(validate_lines(data_lines)).selectExpr(*RECORD_COLUMNS)
    return create_table(records, output_path, "direction")


def get_direction_records(data_lines: DataFrame, direction: str) -> DataFrame:
    """Parse one direction's valid lines into 28-field records with the feed's column names."""
    direction_lines = data_lines.filter(parse_direction("file_path") == direction)
    records = get_valid_lines(validate_lines(direction_lines)).selectExpr(
        *RECORD_COLUMNS
    )
    return select_direction(records.drop("file_path"), direction)


def write_rejects(data_lines: DataFrame, output_path: str) -> DataFrame:
    """Write every invalid line to a new table with its source file and rejection reason."""
    return create_table(
        with_invalid_field_index(get_rejected_lines(validate_lines(data_lines))),
        output_path,
    )


def usage_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid landed lines into a table of typed upload and download records."""
    lines = filter_csv_data_lines(read_table(spark, data_dir, "usage_lines"))
    return load_records(lines, scratch_path(spark, "records"))


def dl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the landed download files as typed 28-field records."""
    return get_direction_records(
        filter_csv_data_lines(read_table(spark, data_dir, "usage_lines")), DL
    )


def ul_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the landed upload files as typed 28-field records."""
    return get_direction_records(
        filter_csv_data_lines(read_table(spark, data_dir, "usage_lines")), UL
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed line that would fail the daily job, so it can be fixed upstream."""
    lines = filter_csv_data_lines(read_table(spark, data_dir, "usage_lines"))
    return write_rejects(lines, scratch_path(spark, "rejects"))


USAGE_RECORDS_SQL = f"""
WITH {LINES_SQL}
SELECT {", ".join(RECORD_COLUMNS)} FROM csv_lines WHERE is_valid
"""

DL_RECORDS_SQL = f"""
WITH {LINES_SQL}
SELECT service_id, usage_date, peak_dl_kbps, offpeak_dl_kbps, {", ".join(VOLUME_FIELDS)}
FROM csv_lines
WHERE is_valid AND direction = 'DL'
"""

UL_RECORDS_SQL = f"""
WITH {LINES_SQL}
SELECT service_id, usage_date, peak_ul_kbps, offpeak_ul_kbps, {", ".join(VOLUME_FIELDS)}
FROM csv_lines
WHERE is_valid AND direction = 'UL'
"""

REJECTED_LINES_SQL = f"""
WITH {LINES_SQL}
SELECT file_path, line_text,
       CASE WHEN direction IS NULL THEN 'no_direction' WHEN field_count < 33 THEN 'short_line'
            ELSE 'bad_number' END AS reason,
       CASE WHEN reason = 'bad_number' THEN first_bad_field END AS bad_field
FROM csv_lines
WHERE NOT is_valid
"""
