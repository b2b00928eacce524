"""Network-wide hourly totals that feed the traffic reports and the forecast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from linetally.functions.hours import hourly_exprs, explode_hours


def aggregate_daily_totals(records: DataFrame) -> DataFrame:
    """Count ``records`` and sum the 24 volumes by direction and day (at most two rows per day)."""
    record_count = count("*").alias("records")
    return records.groupBy("direction", "usage_day").agg(
        record_count, *hourly_exprs("sum({})")
    )


def aggregate_hourly_totals(records: DataFrame) -> DataFrame:
    """Sum ``volume_mb`` by direction, day and ``hour_of_day``, with the daily ``records`` count."""
    return aggregate_daily_totals(records).select(
        "direction", "usage_day", "records", explode_hours("volume_mb")
    )
