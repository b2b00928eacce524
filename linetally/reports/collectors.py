"""Check the usage history for missing or duplicate daily files from each collector.

A file name starts with the collector and contains the date the file covers, as in
``AAA1_IPV4_DL_2023_11_27_000000000000.csv``. When the feed gap calendar shows an incomplete or
duplicated day, this report identifies the file to request or remove.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    regexp_extract,
    row_number,
    translate,
    when,
    xxhash64,
)

from linetally.functions.paths import DIRECTION_SQL, base_name, parse_direction
from linetally.layout import FIELDS
from linetally.sources.tables import read_table

_FILE_NAME_PATTERN = "^([^_]*)_[^_]*_[^_]*_([1-9][0-9]{3}_[0-9]{2}_[0-9]{2})_"


def find_file_gaps(history: DataFrame) -> DataFrame:
    """Find the ``missing`` date ranges and ``repeated`` days in each collector's files.

    A file is a duplicate if it was already loaded under the same name, or if an earlier file for
    the same day has the same records. Shards differ in name and content, so they are not flagged.
    """
    feed_keys = ("collector", "direction")
    collector, day = (
        regexp_extract(base_name("file_name"), _FILE_NAME_PATTERN, group)
        for group in (1, 2)
    )
    # xxhash64 ignores nulls, so include null flags to capture their positions.
    row_hash = xxhash64(*FIELDS, *map(isnull, FIELDS)).cast("decimal(28, 0)")
    file_loads = history.groupBy("file_name", "loaded_at").agg(
        collector.alias("collector"),
        parse_direction("file_name").alias("direction"),
        translate(day, "_", "-").try_cast("date").alias("sent_for"),
        count("*").alias("records"),
        F.sum(row_hash).alias("content"),
    )

    def is_duplicate_by(column: str) -> Column:
        window = Window.partitionBy(*feed_keys, "sent_for", column).orderBy(
            "loaded_at", "file_name"
        )
        return row_number().over(window) > 1

    sent_for = col("sent_for")
    daily_stats = (
        file_loads.filter(sent_for.isNotNull())
        .withColumn(
            "is_repeat", is_duplicate_by("file_name") | is_duplicate_by("content")
        )
        .groupBy(*feed_keys, sent_for)
        .agg(
            count_if("is_repeat").alias("files"),
            F.sum(when(col("is_repeat"), col("records"))).alias("records"),
        )
        .withColumn(
            "next_day",
            lead(sent_for).over(Window.partitionBy(*feed_keys).orderBy(sent_for)),
        )
    )
    problems = expr("""stack(2,
            if(files > 0, 'repeated', NULL), sent_for, sent_for, files, records,
            if(next_day - 1 > sent_for, 'missing', NULL), sent_for + 1, next_day - 1, 0L, 0L
        ) AS (problem, first_day, last_day, surplus_files, surplus_records)""")
    return daily_stats.select(*feed_keys, problems).filter(col("problem").isNotNull())


def collector_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days for which a collector's upload or download file is missing or duplicated."""
    return find_file_gaps(read_table(spark, data_dir, "usage_history"))


COLLECTOR_FILE_GAPS_SQL = f"""
WITH loads AS (
    SELECT file_name, loaded_at, split_part(file_name, '/', -1) AS base, count(*) AS records,
           list_sort(list(row({", ".join(FIELDS)})::VARCHAR)) AS content
    FROM usage_history GROUP BY file_name, loaded_at
),
named AS (
    SELECT *, split_part(base, '_', 1) AS collector,
           {DIRECTION_SQL.format(path="file_name")} AS direction,
           try_strptime(regexp_extract(base, '{_FILE_NAME_PATTERN}', 2), '%Y_%m_%d')::DATE AS sent_for
    FROM loads WHERE sent_for IS NOT NULL
)
SELECT collector, direction, 'repeated' AS problem, sent_for AS first_day, sent_for AS last_day,
       count(*) AS surplus_files, sum(records)::BIGINT AS surplus_records
FROM named later
WHERE EXISTS (
    FROM named e
    WHERE (e.collector, e.direction) = (later.collector, later.direction)
      AND e.sent_for = later.sent_for
      AND (e.loaded_at, e.file_name) < (later.loaded_at, later.file_name)
      AND (e.file_name = later.file_name OR e.content = later.content))
GROUP BY ALL
UNION ALL
SELECT collector, direction, 'missing', a.sent_for + 1, min(b.sent_for) - 1, 0, 0
FROM named a JOIN named b USING (collector, direction)
WHERE b.sent_for > a.sent_for
GROUP BY collector, direction, a.sent_for
HAVING min(b.sent_for) > a.sent_for + 1
"""
