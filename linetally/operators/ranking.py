"""Exact ranks and percentiles within groups of any size.

A window or Spark's exact ``percentile`` would process an entire group in one task. Instead, rows
are range-partitioned into roughly equal slices, and only the slice counts are summed per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    lit,
    spark_partition_id,
    when,
)

from linetally.storage.scratch import broadcast_if_small, materialise


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    weight: str | None = None,
    around: Sequence[Column] = (),
) -> DataFrame:
    """Add ``rows_before`` (zero-based rank within the group) and ``group_rows`` (group size).

    ``order_by`` must have no ties within a group, and ``keys`` must be non-null. ``weight`` names
    a column with the number of identical rows each row represents. ``around`` lists zero-based
    positions, expressed in terms of ``group_rows``. If given, only slices containing a row at or
    adjacent to one of those positions are ranked and returned.
    """
    row_weight = lit(1) if weight is None else col(weight)

    def sum_preceding(
        value: Column, group: Sequence[str], order: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*group)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    # Range boundaries are sampled, so materialise the slices to keep both reads consistent.
    partitioned_df = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    slice_key = [*keys, "slice"]
    slice_offsets = (
        partitioned_df.groupBy(*slice_key)
        .agg(F.sum(row_weight).alias("slice_rows"))
        .select(
            *slice_key,
            "slice_rows",
            sum_preceding(col("slice_rows"), keys, ["slice"]).alias("rows_before"),
            F.sum("slice_rows").over(Window.partitionBy(*keys)).alias("group_rows"),
        )
    )
    if around:
        start = col("rows_before")
        end = col("rows_before") + col("slice_rows")
        covers_position = exists(
            array(*around), lambda pos: (pos > start - 1) & (pos < end)
        )
        slice_offsets = broadcast_if_small(
            materialise(slice_offsets.filter(covers_position))
        )
    return (
        partitioned_df.join(slice_offsets, slice_key)
        .withColumn(
            "rows_before",
            col("rows_before") + sum_preceding(row_weight, slice_key, order_by),
        )
        .drop("slice", "slice_rows")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``records`` count and a ``p<percent>`` column for each percentile.

    Percentile p is at zero-based position ``(n - 1) * p / 100`` of the sorted values, with linear
    interpolation between adjacent values.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("repeats"))
    positions = [(col("group_rows") - 1) * percent / 100 for percent in percents]
    ranked_df = with_ranks(
        value_counts, keys, [col(value_col)], weight="repeats", around=positions
    )

    def value_at(position: Column) -> Column:
        offset = position - col("rows_before")
        return F.max(when((offset >= 0) & (offset < col("repeats")), col(value_col)))

    def percentile_expr(percent: int, position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return (lower + (upper - lower) * (position - floor(position))).alias(
            f"p{percent}"
        )

    agg_df = ranked_df.groupBy(*keys, "group_rows").agg(
        *map(percentile_expr, percents, positions)
    )
    return agg_df.withColumnRenamed("group_rows", "records")
