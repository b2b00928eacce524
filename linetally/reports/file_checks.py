"""Pre-run content checks for landed files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from linetally.functions.paths import parse_direction
from linetally.layout import FIELDS
from linetally.operators.lines import (
    LINES_SQL,
    validate_lines,
    filter_data_lines,
    has_more_fields_than,
    is_blank,
    is_header,
)
from linetally.sources.tables import read_table
from linetally.storage.scratch import broadcast_if_small, materialise


def validate_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by category and flag whether the strict job would accept the file.

    ``header_is_record`` flags a file without a header, whose first record would be skipped.
    """
    is_valid = col("reason").isNull()
    is_data = ~is_header() & ~is_blank()
    file_stats = (
        validate_lines(lines)
        .groupBy("file_path")
        .agg(
            count("*").alias("total_lines"),
            count_if(is_header()).alias("header_lines"),
            count_if(~is_header() & is_blank()).alias("blank_lines"),
            count_if(is_data & is_valid).alias("valid_lines"),
            count_if(is_data & ~is_valid).alias("invalid_lines"),
            count_if(is_data & has_more_fields_than(len(FIELDS))).alias("long_lines"),
            bool_or((col("line_no") == 1) & is_valid).alias("header_is_record"),
        )
    )
    passes = parse_direction("file_path").isNotNull() & (col("invalid_lines") == 0)
    return file_stats.withColumn("passes", passes)


def find_duplicate_files(
    lines: DataFrame, line_hash: Column | None = None
) -> DataFrame:
    """Find files that contain the same data lines with the same counts, in any order.

    Summing ``line_hash`` per file identifies candidates without shuffling any text. Each candidate
    is then compared line by line with only the first file in its group, not pairwise. Files that
    differ are regrouped and compared again, so hash collisions cannot affect the result.
    """
    lines = filter_data_lines(lines)
    line_hash = F.hash("line_text") if line_hash is None else line_hash
    pending = materialise(
        lines.groupBy("file_path").agg(
            count("*").alias("data_lines"),
            F.sum(line_hash.cast("decimal(20,0)")).alias("checksum"),
        )
    )
    matches = []
    while True:
        compared = materialise(
            _compare_with_first(lines, materialise(_find_duplicate_candidates(pending)))
        )
        matches.append(compared.filter("is_copy"))
        pending = compared.filter("NOT is_copy").select(*pending.columns)
        if pending.isEmpty():
            break
    files = reduce(DataFrame.unionByName, matches)
    groups = (
        files.groupBy("first_path").agg(count("*").alias("copies")).filter("copies > 1")
    )
    duplicates = files.join(groups, "first_path")
    return duplicates.select("file_path", "first_path", "copies", "data_lines")


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's line counts and whether the strict job would accept it."""
    return validate_files(read_table(spark, data_dir, "usage_lines"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files delivered more than once, regardless of name or directory."""
    return find_duplicate_files(read_table(spark, data_dir, "usage_lines"))


def _find_duplicate_candidates(files: DataFrame) -> DataFrame:
    """Return files that share a line count and checksum, with the first path in each group."""
    group_keys = ["data_lines", "checksum"]
    groups = files.groupBy(*group_keys).agg(
        F.min("file_path").alias("first_path"), count("*").alias("n")
    )
    return files.join(groups.filter("n > 1").drop("n"), group_keys)


def _compare_with_first(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    counts = (
        lines.join(broadcast_if_small(candidates), "file_path")
        .groupBy("first_path", "file_path", "line_text")
        .count()
    )
    is_first = col("file_path") == col("first_path")
    match_counts = (
        counts.join(
            counts.filter(is_first), ["first_path", "line_text", "count"], "left_semi"
        )
        .groupBy("file_path")
        .agg(F.sum("count").alias("shared_lines"))
    )
    is_copy = is_first | col("shared_lines").eqNullSafe(col("data_lines"))
    return candidates.join(match_counts, "file_path", "left").withColumn(
        "is_copy", is_copy
    )


FILE_VALIDATION_REPORT_SQL = f"""
WITH {LINES_SQL}
SELECT file_path, count(*) AS total_lines,
       count(*) FILTER (line_no <= 1) AS header_lines,
       count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data AND is_valid) AS valid_lines,
       count(*) FILTER (is_data AND NOT is_valid) AS invalid_lines,
       count(*) FILTER (is_data AND field_count > 33) AS long_lines,
       bool_or(line_no = 1 AND is_valid) AS header_is_record,
       count(direction) > 0 AND invalid_lines = 0 AS passes
FROM checked_lines
GROUP BY file_path
"""

DUPLICATE_FILES_SQL = f"""
WITH {LINES_SQL},
files AS (
    SELECT file_path, list(line_text ORDER BY line_text) AS content FROM data_lines GROUP BY ALL
)
SELECT file_path, min(file_path) OVER same AS first_path, count(*) OVER same AS copies,
       len(content) AS data_lines
FROM files
WINDOW same AS (PARTITION BY content)
QUALIFY copies > 1
"""
