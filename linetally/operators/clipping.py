"""Iterative sigma clipping: remove each group's outliers until none remain.

Rows are first aggregated into value counts. Low-cardinality groups, the vast majority, are then
clipped to convergence within a single task. Larger groups are never collected into one task: each
iteration runs as a distributed aggregation. Both paths apply the same clipping rule.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sqrt,
    struct,
)

from linetally.storage.scratch import broadcast_if_small, materialise

MAX_VALUES_IN_TASK = 500_000

_STATS_SCHEMA = "records long, kept_records long, rounds int, mean double, least double, greatest double"


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    tolerance: float,
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Return per-group statistics after removing outliers.

    Each iteration drops all values further from the mean than ``sigmas`` sample standard
    deviations plus ``tolerance``. The result has ``records``, ``kept_records``, ``rounds``
    (iterations that dropped a value), and the ``mean``, ``least`` and ``greatest`` of the
    remaining values.
    """
    if sigmas < 1:
        raise ValueError(
            "below one standard deviation, a round could drop a whole group"
        )
    keys = list(keys)
    value_counts = materialise(
        df.groupBy(*keys, col(value_col).alias("value")).agg(
            count("*").alias("repeats")
        )
    )
    group_sizes = value_counts.groupBy(*keys).count()
    large_keys = materialise(
        group_sizes.filter(col("count") > max_values_in_task).select(*keys)
    )
    if large_keys.isEmpty():
        return _clip_locally(value_counts, keys, sigmas, tolerance)
    large_keys = broadcast_if_small(large_keys)
    small_group_values = value_counts.join(large_keys, keys, "left_anti")
    large_group_values = materialise(value_counts.join(large_keys, keys, "left_semi"))
    return _clip_locally(small_group_values, keys, sigmas, tolerance).unionByName(
        _clip_distributed(large_group_values, keys, sigmas, tolerance)
    )


def _clip_locally(
    df: DataFrame, keys: list[str], sigmas: float, tolerance: float
) -> DataFrame:
    @arrow_udf(f"struct<{_STATS_SCHEMA}>")
    def clip(groups: pa.Array) -> pa.Array:
        sizes = groups.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        values, counts = (
            field.to_numpy().copy() for field in groups.flatten().flatten()
        )
        n_total = np.add.reduceat(counts, offsets)
        iterations = np.zeros(len(groups), np.int32)
        while True:
            n_inliers = np.add.reduceat(counts, offsets)
            mean = np.add.reduceat(counts * values, offsets) / n_inliers
            distance = np.where(counts > 0, np.abs(values - mean.repeat(sizes)), 0)
            variance = np.add.reduceat(counts * distance**2, offsets) / np.maximum(
                n_inliers - 1, 1
            )
            is_outlier = distance > (sigmas * np.sqrt(variance) + tolerance).repeat(
                sizes
            )
            if not is_outlier.any():
                break
            iterations += np.logical_or.reduceat(is_outlier, offsets)
            counts[is_outlier] = 0
        mins = np.minimum.reduceat(np.where(counts > 0, values, np.inf), offsets)
        maxs = np.maximum.reduceat(np.where(counts > 0, values, -np.inf), offsets)
        names = [field_ddl.split()[0] for field_ddl in _STATS_SCHEMA.split(",")]
        return pa.StructArray.from_arrays(
            [n_total, n_inliers, iterations, mean, mins, maxs], names
        )

    groups = df.groupBy(*keys).agg(
        collect_list(struct("value", "repeats")).alias("values")
    )
    return groups.select(*keys, clip("values").alias("clipped")).select(
        *keys, "clipped.*"
    )


def _clip_distributed(
    df: DataFrame, keys: list[str], sigmas: float, tolerance: float
) -> DataFrame:
    value = col("value")
    is_outlier = F.abs(value - col("mean")) > sigmas * col("deviation") + tolerance
    active_groups = materialise(
        _compute_group_stats(df, keys).withColumns(
            {"records": col("kept_records"), "rounds": lit(0)}
        )
    )
    converged_dfs = []
    while not active_groups.isEmpty():
        group_cols = [*keys, "records", "rounds", "kept_before"]
        inliers_df = (
            df.join(broadcast_if_small(active_groups), keys)
            .filter(value.between(col("least"), col("greatest")) & ~is_outlier)
            .withColumnRenamed("kept_records", "kept_before")
            .select(*group_cols, "value", "repeats")
        )
        stats_df = materialise(_compute_group_stats(inliers_df, group_cols))
        had_outliers = col("kept_records") < col("kept_before")
        converged_dfs.append(
            stats_df.filter(~had_outliers).drop("kept_before", "deviation")
        )
        active_groups = stats_df.filter(had_outliers).drop("kept_before")
        active_groups = active_groups.withColumn("rounds", col("rounds") + 1)
    return reduce(DataFrame.unionByName, converged_dfs)


def _compute_group_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute per-group statistics in two passes, mean first, for numerical stability."""
    value, weight = col("value"), col("repeats")
    means_df = df.groupBy(*keys).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    sum_of_squares = F.sum(weight * (value - col("mean")) ** 2)
    return (
        df.join(broadcast_if_small(materialise(means_df)), keys)
        .groupBy(*keys, "mean")
        .agg(
            F.sum(weight).alias("kept_records"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            sqrt(sum_of_squares / greatest(F.sum(weight) - 1, lit(1))).alias(
                "deviation"
            ),
        )
    )
