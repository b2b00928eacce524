"""Reconcile landed files against the gated run's outputs to detect silent data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from linetally.functions.paths import is_csv, logical_path
from linetally.operators.line_summaries import summarise_strictly
from linetally.operators.lines import filter_data_lines
from linetally.plans.delivery import (
    ARCHIVED,
    FAILED,
    file_version_id,
    read_ledger,
    read_output,
)
from linetally.sources.landing import LandingArea
from linetally.storage.partitions import create_table, read_table_or_empty
from linetally.storage.scratch import materialise


class MissingLinesError(Exception):
    """Raised when a ``.csv`` file in the ledger is not fully archived or quarantined."""


def audit_files(
    area: LandingArea, ledger_path: str, output_root: str, path: str
) -> DataFrame:
    """Write a new table with each landed file's ``state`` and counts, and return it as read back.

    A file in the ledger is ``archived`` if its delivery has a file in the archive and the file
    itself is not in quarantine, or if it has summarised records. Otherwise it is ``quarantined``.
    Files not in the ledger are ``unexpected``, ``failed`` with their delivery, or ``pending``.
    The table is written even if the audit then fails.
    """
    spark = area.spark
    listing = area.list_all()
    row_count = count("*")
    ledger = read_ledger(spark, ledger_path).select(
        file_version_id(), lit(True).alias("in_ledger")
    )
    files = materialise(
        listing.files.select("file_path", "delivery", file_version_id())
        .join(ledger.distinct(), "file_version", "left")
        .join(
            area.deliveries.selectExpr("delivery", "true AS is_expected"),
            "delivery",
            "left",
        )
        .fillna(False)
    )
    pending_df = files.filter("is_expected AND NOT in_ledger")
    lines = listing.lines([file.file_path for file in pending_df.collect()])
    failed_df = pending_df.join(
        summarise_strictly(filter_data_lines(lines)).failures, "file_path"
    )
    archive, quarantine = (
        read_output(spark, output_root, t) for t in ("archive", "quarantine")
    )
    schema = "file_version string, total_customers bigint"
    summaries = read_table_or_empty(spark, f"{output_root}/summaries", schema)
    for df, join_key, agg_expr in (
        (listing.lines(), "file_path", row_count.alias("landed_lines")),
        (archive, "file_version", row_count.alias("archived_lines")),
        (archive, "delivery", row_count.alias("delivered_lines")),
        (quarantine, "file_version", row_count.alias("quarantined_lines")),
        (
            summaries,
            "file_version",
            F.sum("total_customers").alias("summarised_records"),
        ),
        (failed_df, "delivery", row_count.alias("failures")),
    ):
        files = files.join(df.groupBy(join_key).agg(agg_expr), join_key, "left")

    state = (
        when(
            expr("in_ledger AND delivered_lines > 0 AND quarantined_lines = 0"),
            ARCHIVED,
        )
        .when(expr("in_ledger AND summarised_records > 0"), ARCHIVED)
        .when(col("in_ledger"), "quarantined")
        .when(~col("is_expected"), "unexpected")
        .when(col("failures") > 0, FAILED)
        .otherwise("pending")
    )
    stored_lines = expr("archived_lines + quarantined_lines AS stored_lines")
    metrics = ("landed_lines", stored_lines, "summarised_records", "in_ledger")
    audit_df = create_table(
        files.fillna(0).select("file_path", state.alias("state"), *metrics), path
    )
    has_count_mismatch = col("in_ledger") & (col("stored_lines") != col("landed_lines"))
    if mismatch := audit_df.filter(
        has_count_mismatch & is_csv(logical_path(col("file_path")))
    ).first():
        raise MissingLinesError(
            f"not all lines of {mismatch.file_path} are stored; see {path}"
        )
    return audit_df
