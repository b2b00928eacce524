"""Approximate distinct service counts over any date range from small daily HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from linetally.functions.dates import calendar_window, month_start
from linetally.operators.records import filter_has_service_id
from linetally.sources.tables import read_dated_records
from linetally.storage.merge_table import MergeTable
from linetally.storage.scratch import scratch_path

WINDOW_DAYS = (1, 7, 28)
# 2**15 HyperLogLog registers: at most 32 KB per sketch, and a standard error of 0.6%.
SKETCH_BITS = 15

_DAY_KEY = ("direction", "usage_day")
_SCHEMA = "direction string, usage_day date, records bigint, services binary"


class ServiceSketches:
    """Persisted record counts and service id sketches, keyed by direction and day."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _SCHEMA, period=month_start())

    def add(self, batch_name: str, records: DataFrame) -> bool:
        """Merge dated records into daily sketches. Return False if the batch was already added."""
        daily_sketches = (
            filter_has_service_id(records)
            .groupBy(*_DAY_KEY)
            .agg(
                count("*").alias("records"),
                hll_sketch_agg("service_id", SKETCH_BITS).alias("services"),
            )
        )
        return self._table.merge(batch_name, daily_sketches, _merge_sketches)

    def estimate(self, window_days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
        """Estimate distinct service counts over trailing windows ending on each stored day."""

        def estimate_distinct(days: int) -> Column:
            window = calendar_window("direction", first=1 - days, last=0)
            merged_sketch = hll_union_agg("services").over(window)
            return hll_sketch_estimate(merged_sketch).alias(f"services_{days}d")

        return self._table.read().select(
            *_DAY_KEY, "records", *map(estimate_distinct, window_days)
        )


def approx_active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct service counts over trailing 1-, 7- and 28-day windows."""
    sketches = ServiceSketches(spark, scratch_path(spark, "service-sketches"))
    sketches.add("history", read_dated_records(spark, data_dir))
    return sketches.estimate()


def _merge_sketches(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        stored.unionByName(batch)
        .groupBy(*_DAY_KEY)
        .agg(
            F.sum("records").alias("records"),
            hll_union_agg("services").alias("services"),
        )
    )
