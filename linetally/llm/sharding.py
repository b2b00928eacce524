"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (key, shard) pair gets an exponentially distributed score whose rate is the shard's weight, and
the key is assigned to the shard with the lowest score. Scores are independent across shards, so
adding, draining or reweighting a shard only moves rows into or out of that shard. Only built-in
Spark functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from linetally.llm.keys import unpack_rows
from linetally.storage.scratch import materialise


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the zero-based shard for a key.

    Shards receive keys in proportion to their weights; a zero-weight shard receives none. The key
    is hashed as a string, so widening its type does not change its shard. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite, not negative, and not all zero")
    key_hash = xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2.0**52
        score = when(weight > 0, -log(uniform) / weight).otherwise(math.inf)
        return struct(score.alias("wait"), shard.alias("shard"))

    return array_min(transform(lit([float(w) for w in weights]), score_shard))["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless zero-based index within the shard in key hash order.

    Assignment depends only on the key, so identical texts are sharded independently unless the
    text is the key. Rows with the same key, including null, share a shard and get consecutive
    slots. No task has to process a whole shard: range partitions are numbered independently, then
    offset by their cumulative row counts.
    """
    sort_cols = ["shard", "luck", "key", "source_task"]
    sharded = df.select(
        shard_for_key(col(key), weights).alias("shard"),
        xxhash64(col(key).cast("string")).alias("luck"),
        col(key).alias("key"),
        spark_partition_id().alias("source_task"),
        struct("*").alias("row"),
    )
    # Range partition boundaries are sampled, so materialise the row numbers to keep them stable.
    numbered = materialise(
        sharded.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "shard",
            "row",
            spark_partition_id().alias("slice"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    running_count = F.sum("rows").over(Window.partitionBy("shard").orderBy("slice"))
    slot_offsets = (
        numbered.groupBy("shard", "slice")
        .agg(count("*").alias("rows"), F.max("serial").alias("last_serial"))
        .select(
            "shard", "slice", (running_count - 1 - col("last_serial")).alias("shift")
        )
    )
    # Safe to broadcast: rows are sorted by shard, so there are fewer offsets than partitions plus
    # shards.
    return unpack_rows(
        numbered.join(broadcast(slot_offsets), ["shard", "slice"]),
        shard=col("shard"),
        slot=col("serial") + col("shift"),
    )


def find_shard_moves(
    df: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    old_shard, new_shard = (shard_for_key(col(key), w) for w in (weights, new_weights))
    return df.withColumns({"shard": old_shard, "new_shard": new_shard}).filter(
        "shard != new_shard"
    )


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(df, weights, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
