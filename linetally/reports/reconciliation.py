"""Reconciliation of published metrics, which count every record, against service-level data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from linetally.layout import DL, UL
from linetally.operators.records import (
    RECORD_KEY,
    RECORDS_SQL,
    latest_record_agg,
    filter_has_service_id,
)
from linetally.sources.tables import read_dated_records, read_valid_records


def audit_customer_counts(records: DataFrame) -> DataFrame:
    """Split each date's record count into missing service IDs, distinct services and duplicates."""
    service_counts = records.groupBy("direction", "usage_date", "service_id").count()
    has_service_id = col("service_id") != ""
    count = col("count")
    return service_counts.groupBy("direction", "usage_date").agg(
        F.sum(count).alias("total_customers"),
        F.sum(when(has_service_id, 0).otherwise(count)).alias("unnamed_records"),
        count_if(has_service_id).alias("distinct_services"),
        count_if(has_service_id & (count > 1)).alias("repeated_services"),
        F.max(when(has_service_id, count).otherwise(0)).alias("most_records"),
        F.sum(when(has_service_id, count - 1).otherwise(0)).alias("surplus_records"),
    )


def restate_summaries(records: DataFrame) -> DataFrame:
    """Compute daily metrics over all records and over only the latest record per service.

    Records without a service ID cannot supersede one another, so they are deduplicated by
    ``record_id``.
    """
    fallback_key = when(col("service_id") == "", col("record_id")).alias("unnamed_id")
    service_days = records.groupBy(*RECORD_KEY, fallback_key).agg(
        F.count("*").alias("records"),
        F.sum("volume_mb").alias("volume_mb"),
        F.sum("peak_kbps").alias("peak_sum"),
        latest_record_agg(["volume_mb", "peak_kbps"]).alias("latest"),
    )
    return service_days.groupBy("direction", "usage_day").agg(
        F.sum("records").alias("published_customers"),
        F.count("*").alias("restated_customers"),
        F.sum("volume_mb").alias("published_mb"),
        F.sum("latest.volume_mb").alias("restated_mb"),
        (F.sum("peak_sum") / F.sum("records")).alias("published_peak_avg_speed"),
        avg("latest.peak_kbps").alias("restated_peak_avg_speed"),
    )


def find_unmatched_service_days(records: DataFrame) -> DataFrame:
    """Find (service, day) pairs that have records in only one direction."""
    service_days = (
        filter_has_service_id(records)
        .groupBy("service_id", "usage_day")
        .agg(
            count_if(col("direction") == UL).alias("uploads"),
            F.count("*").alias("records"),
            F.sum("volume_mb").alias("volume_mb"),
        )
    )
    upload_count = col("uploads")
    missing_direction = when(upload_count == 0, UL).when(
        upload_count == col("records"), DL
    )
    return service_days.select(
        "service_id",
        "usage_day",
        missing_direction.alias("missing_direction"),
        "records",
        "volume_mb",
    ).filter(col("missing_direction").isNotNull())


def customer_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published customer count (a row count) with the exact distinct service count."""
    return audit_customer_counts(read_valid_records(spark, data_dir))


def summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics before and after removing duplicate and superseded records."""
    return restate_summaries(read_dated_records(spark, data_dir))


def ul_dl_unmatched_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report services that appear in only one of the upload and download feeds on a given day."""
    return find_unmatched_service_days(read_dated_records(spark, data_dir))


CUSTOMER_COUNT_AUDIT_SQL = f"""
WITH {RECORDS_SQL},
counted AS (
    SELECT direction, usage_date, nullif(service_id, '') AS id,
           count(nullif(service_id, '')) OVER (PARTITION BY direction, usage_date, service_id) AS n
    FROM valid
)
SELECT direction, usage_date, count(*) AS total_customers, count(*) - count(id) AS unnamed_records,
       count(DISTINCT id) AS distinct_services,
       count(DISTINCT id) FILTER (n > 1) AS repeated_services,
       max(n) AS most_records, count(id) - count(DISTINCT id) AS surplus_records
FROM counted
GROUP BY ALL
"""

SUMMARY_RESTATEMENT_SQL = f"""
WITH {RECORDS_SQL},
marked AS (
    SELECT *, 1 = if(
        service_id = '',
        row_number() OVER (PARTITION BY record_id),
        row_number() OVER (PARTITION BY direction, usage_day, service_id
                           ORDER BY loaded_at DESC, record_id DESC)) AS is_current
    FROM dated
)
SELECT direction, usage_day,
       count(*) AS published_customers, count(*) FILTER (is_current) AS restated_customers,
       sum(volume) AS published_mb, sum(volume) FILTER (is_current) AS restated_mb,
       avg(peak_kbps) AS published_peak_avg_speed,
       avg(peak_kbps) FILTER (is_current) AS restated_peak_avg_speed
FROM marked
GROUP BY ALL
"""

UL_DL_UNMATCHED_SERVICES_SQL = f"""
WITH {RECORDS_SQL}
SELECT service_id, usage_day, if(min(direction) = 'UL', 'DL', 'UL') AS missing_direction,
       count(*) AS records, sum(volume) AS volume_mb
FROM named
GROUP BY service_id, usage_day
HAVING count(DISTINCT direction) = 1
"""
