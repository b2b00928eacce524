"""Detect aliases: different service ids that belong to the same subscriber line.

A renumbered service reports under both its old and new id for a day. Two ids are therefore linked
if their records match on every measure and have enough active hours to rule out a chance match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col

from linetally.functions.hours import hour_mask
from linetally.layout import RECORD_MEASURES
from linetally.operators.components import connected_components
from linetally.operators.records import RECORDS_SQL, filter_has_service_id
from linetally.sources.tables import read_dated_records
from linetally.storage.scratch import broadcast_if_small, materialise

MIN_ACTIVE_HOURS = 12

_READING_COLUMNS = ["direction", "usage_day", *RECORD_MEASURES]


def link_equal_readings(records: DataFrame) -> DataFrame:
    """Build an edge from each id to the minimum id with the same reading (n - 1 edges for n ids).

    The first pass shuffles only a hash of each reading. The few records whose hash is shared by
    multiple ids are then compared by value.
    """
    readings = (
        filter_has_service_id(records)
        .filter(bit_count(hour_mask("{} > 0")) >= MIN_ACTIVE_HOURS)
        .selectExpr(
            f"xxhash64({', '.join(_READING_COLUMNS)}) AS reading_hash",
            "service_id",
            *_READING_COLUMNS,
        )
    )
    shared_hashes = materialise(
        _find_shared_keys(readings, ["reading_hash"]).select("reading_hash")
    )
    candidates = materialise(
        readings.join(
            broadcast_if_small(shared_hashes), "reading_hash", "left_semi"
        ).distinct()
    )
    shared_readings = materialise(_find_shared_keys(candidates, _READING_COLUMNS))
    return candidates.join(shared_readings, _READING_COLUMNS).select(
        col("service_id").alias("node"), col("least_id").alias("neighbour")
    )


def group_aliases(records: DataFrame) -> DataFrame:
    """Group directly or transitively linked ids using connected components."""
    groups = connected_components(link_equal_readings(records))
    return groups.withColumnRenamed("node", "service_id")


def service_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the service ids of each subscriber line to avoid double-counting customers."""
    return group_aliases(read_dated_records(spark, data_dir))


def _find_shared_keys(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys shared by multiple service ids, with the minimum id for each."""
    id_bounds = readings.groupBy(*keys).agg(
        F.min("service_id").alias("least_id"), F.max("service_id").alias("greatest_id")
    )
    return id_bounds.filter(col("least_id") != col("greatest_id")).drop("greatest_id")


SERVICE_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE {RECORDS_SQL},
readings AS (
    SELECT service_id, min(service_id) OVER same AS least_id
    FROM named
    WHERE len([v FOR v IN volumes IF v > 0]) >= 12
    WINDOW same AS (PARTITION BY direction, usage_day, peak_kbps, offpeak_kbps, volumes)
    QUALIFY service_id <> least_id
),
links(node, neighbour) AS (
    SELECT service_id, least_id FROM readings UNION SELECT least_id, service_id FROM readings
),
reached(service_id, member) AS (
    SELECT node, node FROM links
    UNION
    SELECT service_id, neighbour FROM reached JOIN links ON node = member
)
SELECT service_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY service_id
"""
