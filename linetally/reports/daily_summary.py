"""Daily summaries of the full history, upload/download comparisons and period rollups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    trunc,
)

from linetally.functions.dates import month_start, week_start
from linetally.functions.numbers import ratio
from linetally.layout import DL, SUMMARY_FIGURES, UL
from linetally.operators.records import (
    RECORDS_SQL,
    select_direction,
    when_direction,
    filter_has_service_id,
)
from linetally.operators.summary import (
    DL_SUMMARY_METRICS_SQL,
    SUMMARY_METRICS_SQL,
    UL_SUMMARY_METRICS_SQL,
    merge_summaries,
    summarise,
)
from linetally.sources.tables import read_dated_records, read_valid_records

PERIOD_KINDS = ("week", "month", "year")


def build_daily_summary(records: DataFrame, direction: str) -> DataFrame:
    """Summarise one direction by raw ``usage_date``. Each format of a date gets its own row."""
    return select_direction(summarise(records, "direction", "usage_date"), direction)


def compare_directions(records: DataFrame) -> DataFrame:
    """Compute the daily record count, volume and mean peak speed for both directions."""
    daily_metrics = records.groupBy("usage_day").agg(
        count(when_direction(DL, "volume_mb")).alias("dl_customers"),
        count(when_direction(UL, "volume_mb")).alias("ul_customers"),
        F.sum(when_direction(DL, "volume_mb")).alias("dl_mb"),
        F.sum(when_direction(UL, "volume_mb")).alias("ul_mb"),
        avg(when_direction(DL, "peak_kbps")).alias("peak_dl_avg_speed"),
        avg(when_direction(UL, "peak_kbps")).alias("peak_ul_avg_speed"),
    )
    return daily_metrics.withColumn("ul_to_dl", ratio(col("ul_mb"), col("dl_mb")))


def summarise_periods(records: DataFrame) -> DataFrame:
    """Roll up the summary by week, month and year, with exact distinct service counts.

    Records are pre-aggregated into date segments that fall within a single week and month, so
    only those aggregates, not the raw records, are exploded across the three period types.
    """
    keys = ["direction", "period_kind", "period_start"]
    segmented_records = records.withColumn(
        "stretch", greatest(week_start(), month_start())
    )
    segment_summaries = summarise(segmented_records, "direction", "stretch")
    period_metrics = merge_summaries(
        segment_summaries.select("*", _explode_periods("stretch")), *keys
    )
    service_counts = (
        filter_has_service_id(segmented_records)
        .select("direction", "service_id", "stretch")
        .distinct()
        .select("*", _explode_periods("stretch"))
        .groupBy(*keys)
        .agg(count_distinct("service_id").alias("distinct_services"))
    )
    return (
        period_metrics.join(service_counts, keys, "left")
        .fillna(0, "distinct_services")
        .selectExpr(*keys, "distinct_services", *SUMMARY_FIGURES)
    )


def dl_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the download record count, speeds and hourly volume totals per usage date."""
    return build_daily_summary(read_valid_records(spark, data_dir), DL)


def ul_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the upload record count, speeds and hourly volume totals per usage date."""
    # Unlike the direction filter, this predicate is pushed down to the scan to skip download files.
    records = read_valid_records(spark, data_dir).filter(
        col("file_name").contains(f"_{UL}")
    )
    return build_daily_summary(records, UL)


def ul_dl_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily upload and download metrics side by side, with their volume ratio."""
    return compare_directions(read_dated_records(spark, data_dir))


def period_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics and distinct service counts by week, month and year."""
    return summarise_periods(read_dated_records(spark, data_dir))


def _explode_periods(date_col: str) -> Column:
    periods = (
        struct(
            lit(kind).alias("period_kind"), trunc(date_col, kind).alias("period_start")
        )
        for kind in PERIOD_KINDS
    )
    return inline(array(*periods))


DL_DAILY_SUMMARY_SQL = f"""
WITH {RECORDS_SQL}
SELECT usage_date, {DL_SUMMARY_METRICS_SQL} FROM valid WHERE direction = 'DL' GROUP BY usage_date
"""

UL_DAILY_SUMMARY_SQL = f"""
WITH {RECORDS_SQL}
SELECT usage_date, {UL_SUMMARY_METRICS_SQL} FROM valid WHERE direction = 'UL' GROUP BY usage_date
"""

UL_DL_DAILY_REPORT_SQL = f"""
WITH {RECORDS_SQL},
days AS (
    SELECT direction, usage_day, count(*) AS n, sum(volume) AS mb, avg(peak_kbps) AS speed
    FROM dated GROUP BY ALL
)
SELECT usage_day, coalesce(dl.n, 0) AS dl_customers, coalesce(ul.n, 0) AS ul_customers,
       dl.mb AS dl_mb, ul.mb AS ul_mb, dl.speed AS peak_dl_avg_speed,
       ul.speed AS peak_ul_avg_speed, CASE WHEN dl.mb > 0 THEN ul.mb / dl.mb END AS ul_to_dl
FROM (FROM days WHERE direction = 'DL') dl
FULL JOIN (FROM days WHERE direction = 'UL') ul USING (usage_day)
"""

PERIOD_SUMMARY_ROLLUP_SQL = f"""
WITH {RECORDS_SQL}
SELECT direction, period_kind, date_trunc(period_kind, usage_day)::DATE AS period_start,
       count(DISTINCT nullif(service_id, '')) AS distinct_services, {SUMMARY_METRICS_SQL}
FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM dated)
GROUP BY ALL
"""
