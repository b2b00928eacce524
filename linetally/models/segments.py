"""Segment services by hourly download profile, such as evening, office-hours or overnight use.

Uses k-means, initialised from each service's peak download hour rather than at random. The result
is therefore deterministic, and never worse than the initial grouping by peak hour.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    element_at,
    expr,
    floor,
    lit,
    map_from_arrays,
    transform,
)

from linetally.functions.hours import daily_volume, hourly_exprs, hourly_volumes
from linetally.layout import DL, HOURS_PER_DAY
from linetally.operators.records import filter_has_service_id
from linetally.sources.tables import read_dated_records
from linetally.storage.partitions import create_local_dataframe
from linetally.storage.scratch import materialise, scratch_path

HOURS_PER_INITIAL_CLUSTER = 5
# Convergence threshold: stop when at most this fraction of services would change cluster.
MAX_REASSIGNED_FRACTION = 0.01

_SEGMENT_SCHEMA = "cluster_id int, services bigint, mean_profile array<double>"


class Segment(NamedTuple):
    """A cluster's service count and centroid (mean share of volume per hour)."""

    cluster_id: int
    services: int
    mean_profile: list[float]


def build_download_profiles(records: DataFrame) -> DataFrame:
    """Build a ``profile`` of hourly shares per downloading service. Negative volumes count as 0."""
    shares = transform(hourly_volumes(), lambda volume: volume / col("total"))
    return (
        filter_has_service_id(records)
        .filter(col("direction") == DL)
        .groupBy("service_id")
        .agg(*hourly_exprs("sum(greatest({}, 0D))"))
        .withColumn("total", daily_volume())
        .filter(col("total") > 0)
        .select("service_id", shares.alias("profile"))
    )


def segment_services(records: DataFrame, segments_path: str) -> DataFrame:
    """Write the segments to a new table and return each service's cluster and centroid distance."""
    profiles = materialise(build_download_profiles(records))
    peak_hour = array_position("profile", array_max("profile")) - 1
    assignment = floor(peak_hour / HOURS_PER_INITIAL_CLUSTER).cast("int")
    segments, _ = _recompute_segments(profiles, assignment, assignment)
    num_services = sum(segment.services for segment in segments)
    while True:
        cluster_ids = lit([segment.cluster_id for segment in segments]).cast(
            "array<int>"
        )
        distances = _distances_to(segments)
        nearest_cluster = array_min(arrays_zip(distances, cluster_ids.alias("id")))[
            "id"
        ]
        new_segments, num_reassigned = _recompute_segments(
            profiles, nearest_cluster, assignment
        )
        if num_reassigned <= MAX_REASSIGNED_FRACTION * num_services:
            break
        segments, assignment = new_segments, nearest_cluster

    create_local_dataframe(
        records.sparkSession, segments, _SEGMENT_SCHEMA
    ).write.parquet(segments_path)
    distance = element_at(map_from_arrays(cluster_ids, distances), assignment)
    return profiles.select(
        "service_id", assignment.alias("cluster_id"), distance.alias("distance")
    )


def usage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services into at most five clusters by hourly download profile."""
    return segment_services(
        read_dated_records(spark, data_dir), scratch_path(spark, "segments")
    )


def _recompute_segments(
    profiles: DataFrame, assignment: Column, previous: Column
) -> tuple[list[Segment], int]:
    """Return the segments for a new cluster assignment and the number of reassigned services."""
    mean_profile = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    clusters = (
        profiles.select(
            "profile", assignment.alias("cluster_id"), previous.alias("before")
        )
        .groupBy("cluster_id")
        .agg(
            count("*"),
            expr(f"array({mean_profile})"),
            count_if(col("cluster_id") != col("before")).alias("moving"),
        )
        .collect()
    )
    return sorted(Segment(*row[:3]) for row in clusters), sum(
        row.moving for row in clusters
    )


def _distances_to(segments: list[Segment]) -> Column:
    def distance_sql(centroid: list[float]) -> str:
        squares = (
            f"pow(profile[{hour}] - double('{x!r}'), 2)"
            for hour, x in enumerate(centroid)
        )
        return f"sqrt({' + '.join(squares)})"

    distances = ", ".join(distance_sql(segment.mean_profile) for segment in segments)
    return expr(f"array({distances})").cast("array<double>")
