"""Landing area reports: file manifest, pending files and a dry run of the delivery gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from linetally.functions.paths import DIRECTION_SQL, base_name, parse_direction, is_csv
from linetally.operators.gate import GATE_SQL, gate_deliveries, get_pending_files
from linetally.sources.landing import CapturedLandingArea, LandingArea
from linetally.sources.tables import read_table


def build_landing_manifest(area: LandingArea) -> DataFrame:
    """List each file's type, direction and line count. ``is_late`` is null in unexpected folders."""
    listing = area.list_all()
    files = listing.files
    line_counts = listing.lines().groupBy("file_path").count()
    return (
        files.join(line_counts, "file_path", "left")
        .join(area.deliveries, "delivery", "left")
        .select(
            *files.columns,
            base_name("file_path").alias("file_name"),
            is_csv("file_path").alias("is_csv"),
            parse_direction("file_path").alias("direction"),
            coalesce("count", lit(0)).alias("line_count"),
            (col("modified_at") > col("due_at")).alias("is_late"),
        )
    )


def classify_pending(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Label each pending file ``changed`` if the ledger has another version, otherwise ``new``."""
    processed_paths = ledger.select(
        "file_path", lit("changed").alias("status")
    ).distinct()
    return (
        get_pending_files(files, ledger)
        .join(processed_paths, "file_path", "left")
        .select(*files.columns, coalesce("status", lit("new")).alias("status"))
    )


def dry_run(area: LandingArea, ledger: DataFrame) -> DataFrame:
    """Return the gate decision for each expected delivery without opening any files."""
    return gate_deliveries(
        area.deliveries, get_pending_files(area.list_expected().files, ledger)
    ).drop("run_stamp")


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's type, line count and whether it arrived late."""
    return build_landing_manifest(CapturedLandingArea(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unprocessed files, including those replaced since they were last processed."""
    files = read_table(spark, data_dir, "landing_files")
    return classify_pending(files, read_table(spark, data_dir, "file_ledger"))


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the next run would skip, process or quarantine each expected delivery."""
    return dry_run(
        CapturedLandingArea(spark, data_dir), read_table(spark, data_dir, "file_ledger")
    )


LANDING_MANIFEST_SQL = f"""
SELECT f.*, split_part(file_path, '/', -1) AS file_name, file_path LIKE '%.csv' AS is_csv,
       {DIRECTION_SQL.format(path="file_path")} AS direction,
       (SELECT count(*) FROM usage_lines l WHERE l.file_path = f.file_path) AS line_count,
       modified_at > due_at AS is_late
FROM landing_files f LEFT JOIN deliveries d ON d.delivery = f.delivery
"""

PENDING_FILES_SQL = f"""
WITH {GATE_SQL}
SELECT file_path, delivery, size_bytes, modified_at,
       if(file_path IN (SELECT file_path FROM file_ledger), 'changed', 'new') AS status
FROM pending
"""

DELIVERY_GATE_SQL = f"""
WITH {GATE_SQL}
SELECT delivery, pending_files,
       CASE pending_files WHEN 0 THEN 'skip' WHEN 2 THEN 'process' ELSE 'quarantine' END
           AS decision,
       max(file_path) FILTER (contains(file_name, 'UL')) AS ul_file,
       max(file_path) FILTER (contains(file_name, 'DL') AND NOT contains(file_name, 'UL'))
           AS dl_file,
       is_paired
FROM gated LEFT JOIN pending USING (delivery)
GROUP BY ALL
"""
