"""Identify pending files and complete deliveries using only file listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from linetally.functions.dates import format_run_stamp
from linetally.functions.paths import DIRECTION_SQL, base_name, parse_direction
from linetally.layout import DL, UL

FILES_PER_DELIVERY = 2
FILE_VERSION_KEY = ("file_path", "size_bytes", "modified_at")


def get_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed files whose current version is not in the ledger."""
    return files.join(ledger, list(FILE_VERSION_KEY), "left_anti")


def gate_decision(file_count: Column) -> Column:
    """Return ``skip`` for zero files, ``process`` for exactly two, and ``quarantine`` otherwise."""
    return (
        when(file_count == 0, "skip")
        .when(file_count == FILES_PER_DELIVERY, "process")
        .otherwise("quarantine")
    )


def gate_deliveries(deliveries: DataFrame, pending_files: DataFrame) -> DataFrame:
    """Return one row per expected delivery, with its decision and its upload and download files.

    All objects are counted, regardless of name or size. A name containing UL identifies the upload
    file, and one containing only DL the download file. ``is_paired`` also requires each file's
    parsed direction to match, so a misleadingly named file is not read with the wrong layout.
    """
    path = col("file_path")
    name_has_ul = base_name(path).contains(UL)
    name_has_dl = base_name(path).contains(DL)
    files_by_delivery = pending_files.groupBy("delivery").agg(
        count("*").alias("pending_files"),
        F.max(when(name_has_ul, path)).alias("ul_file"),
        F.max(when(name_has_dl & ~name_has_ul, path)).alias("dl_file"),
    )
    file_count = coalesce("pending_files", lit(0))
    is_paired = (
        (file_count == FILES_PER_DELIVERY)
        & parse_direction("ul_file").eqNullSafe(UL)
        & parse_direction("dl_file").eqNullSafe(DL)
    )
    return deliveries.join(files_by_delivery, "delivery", "left").select(
        "delivery",
        format_run_stamp("due_at").alias("run_stamp"),
        file_count.alias("pending_files"),
        gate_decision(file_count).alias("decision"),
        "ul_file",
        "dl_file",
        is_paired.alias("is_paired"),
    )


GATE_SQL = f"""
pending AS (
    SELECT *, split_part(file_path, '/', -1) AS file_name,
           {DIRECTION_SQL.format(path="file_path")} AS file_direction
    FROM landing_files ANTI JOIN file_ledger USING (file_path, size_bytes, modified_at)
),
gated AS (
    SELECT delivery, strftime(due_at, '%Y%m%d%H%M') AS run_stamp, count(file_path) AS pending_files,
           count(file_path) = 2
           AND count(*) FILTER (file_direction = 'UL') = 1
           AND count(*) FILTER (file_direction = 'DL' AND contains(file_name, 'DL')
                                AND NOT contains(file_name, 'UL')) = 1 AS is_paired
    FROM deliveries LEFT JOIN pending USING (delivery)
    GROUP BY delivery, due_at
)"""
