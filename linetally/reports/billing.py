"""Monthly per-service metrics for usage statements and bandwidth billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    get,
    size,
    sort_array,
)

from linetally.functions.dates import month_start
from linetally.functions.hours import hourly_exprs, hourly_volumes
from linetally.functions.numbers import mbit_per_second
from linetally.layout import DL, UL
from linetally.operators.records import (
    RECORD_KEY,
    RECORDS_SQL,
    when_direction,
    filter_has_service_id,
)
from linetally.sources.tables import read_dated_records

# 95th-percentile billing: the top 5% of samples (1 in 20) are not billed.
FREE_SAMPLE_RATE = 20


def build_monthly_statements(records: DataFrame) -> DataFrame:
    """Aggregate day and record counts, volumes and mean peak speeds by service and month."""
    day_bit = expr("shiftleft(1, day(usage_day) - 1)")
    return (
        filter_has_service_id(records)
        .groupBy("service_id", month_start())
        .agg(
            bit_count(bit_or(day_bit)).alias("days"),
            count("*").alias("records"),
            F.sum(when_direction(DL, "volume_mb")).alias("dl_mb"),
            F.sum(when_direction(UL, "volume_mb")).alias("ul_mb"),
            avg(when_direction(DL, "peak_kbps")).alias("peak_dl_avg_speed"),
            avg(when_direction(UL, "peak_kbps")).alias("peak_ul_avg_speed"),
        )
        .fillna(0.0, ["dl_mb", "ul_mb"])
    )


def compute_billable_loads(records: DataFrame) -> DataFrame:
    """Compute the 95th-percentile and maximum hourly load per service, direction and month.

    Records are first summed per day and hour, which limits each month to 744 samples.
    """
    volumes_desc = sort_array(flatten(collect_list(hourly_volumes())), asc=False)
    monthly_samples = (
        filter_has_service_id(records)
        .groupBy(*RECORD_KEY)
        .agg(*hourly_exprs("sum({})"))
        .groupBy("direction", "service_id", month_start())
        .agg(volumes_desc.alias("volumes"))
    )
    sample_count = size("volumes")
    p95_index = floor(sample_count / FREE_SAMPLE_RATE).cast("int")
    return monthly_samples.withColumns(
        {
            "samples": sample_count,
            "p95_mbit_s": mbit_per_second(get("volumes", p95_index)),
            "max_mbit_s": mbit_per_second(get("volumes", 0)),
        }
    ).drop("volumes")


def service_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's monthly usage statement, covering both directions."""
    return build_monthly_statements(read_dated_records(spark, data_dir))


def service_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's monthly 95th-percentile load, the usual bandwidth billing metric."""
    return compute_billable_loads(read_dated_records(spark, data_dir))


SERVICE_MONTHLY_USAGE_SQL = f"""
WITH {RECORDS_SQL}
SELECT service_id, month_start, count(DISTINCT usage_day)::INT AS days, count(*) AS records,
       sum(if(direction = 'DL', volume, 0)) AS dl_mb, sum(if(direction = 'UL', volume, 0)) AS ul_mb,
       avg(peak_kbps) FILTER (direction = 'DL') AS peak_dl_avg_speed,
       avg(peak_kbps) FILTER (direction = 'UL') AS peak_ul_avg_speed
FROM named
GROUP BY ALL
"""

SERVICE_P95_LOAD_SQL = f"""
WITH {RECORDS_SQL},
loads AS (
    SELECT direction, service_id, month_start, usage_day, hour_of_day, sum(mb) * 8 / 3600 AS mbit_s
    FROM record_hours WHERE service_id <> '' GROUP BY ALL
),
ranked AS (
    SELECT *, count(*) OVER m AS n, row_number() OVER (m ORDER BY mbit_s DESC) AS place
    FROM loads
    WINDOW m AS (PARTITION BY direction, service_id, month_start)
)
SELECT direction, service_id, month_start, count(*)::INT AS samples,
       max(mbit_s) FILTER (place > n // 20) AS p95_mbit_s, max(mbit_s) AS max_mbit_s
FROM ranked
GROUP BY ALL
"""
