"""A deterministic panel sample of services with their full histories, sized for ad hoc analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftrightunsigned, xxhash64

from linetally.layout import DL, RECORD_MEASURES, UL
from linetally.operators.records import when_direction, filter_has_service_id
from linetally.sources.tables import read_valid_records
from linetally.storage.partitions import create_table
from linetally.storage.scratch import scratch_path

PANEL_FRACTION = 0.1

_COLUMNS = (
    "record_id",
    "file_name",
    "loaded_at",
    "direction",
    "service_id",
    "usage_date",
)


def is_in_panel(share: float = PANEL_FRACTION) -> Column:
    """Return a predicate that samples services by ID hash. Larger panels contain smaller ones."""
    if not 0 < share <= 1:
        raise ValueError(
            f"the share of services must be above 0 and at most 1, not {share}"
        )
    return shiftrightunsigned(xxhash64("service_id"), 32) < round(share * 2**32)


def sample_panel(
    records: DataFrame, panel_path: str, share: float = PANEL_FRACTION
) -> DataFrame:
    """Write all records of the sampled services to a new table and return per-service totals."""
    sampled = filter_has_service_id(records).filter(is_in_panel(share))
    panel = create_table(
        sampled.selectExpr(*_COLUMNS, *RECORD_MEASURES, "volume_mb"), panel_path
    )
    service_totals = panel.groupBy("service_id").agg(
        count("*").alias("records"),
        F.sum(when_direction(DL, "volume_mb")).alias("dl_mb"),
        F.sum(when_direction(UL, "volume_mb")).alias("ul_mb"),
    )
    return service_totals.fillna(0.0, ["dl_mb", "ul_mb"])


def service_panel_sample(
    spark: SparkSession, data_dir: str, share: float = PANEL_FRACTION
) -> DataFrame:
    """Store a deterministic sample of services (10% by default) with their full histories."""
    return sample_panel(
        read_valid_records(spark, data_dir), scratch_path(spark, "panel"), share
    )
