"""Isolate potential duplicates so that unique rows can skip the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from linetally.operators.columns import with_columns_barrier
from linetally.storage.scratch import materialise

FILTER_WORDS = 2**20


def split_duplicate_candidates(
    df: DataFrame, *keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows that are unique on every key and duplicate candidates.

    Only key hashes are shuffled. Duplicate hashes go into a Bloom filter, which is capped at
    ``FILTER_WORDS`` rows and so can always be broadcast. Hash collisions or a saturated filter
    cause false positives but never false negatives, so callers must compare candidates by value.
    The input is re-read each time either result is used and must not change between reads.
    """
    hashes = {f"key_hash_{i}": xxhash64(*key) for i, key in enumerate(keys)}
    hashed_df = with_columns_barrier(df, **hashes)
    bloom_filter = materialise(
        hashed_df.select(explode(array(*hashes)).alias("key_hash"))
        .groupBy("key_hash")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .groupBy(_bloom_word_index("key_hash").alias("filter_word"))
        .agg(bit_or(_bloom_bit_mask("key_hash")).alias("filter_bits"))
    )
    flagged_df = hashed_df.withColumn("is_suspect", lit(False))
    is_candidate = col("is_suspect")
    for hash_col in hashes:
        mask = _bloom_bit_mask(hash_col)
        might_contain = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
        join_condition = col("filter_word") == _bloom_word_index(hash_col)
        flagged_df = (
            flagged_df.join(broadcast(bloom_filter), join_condition, "left")
            .withColumn("is_suspect", is_candidate | might_contain)
            .drop("filter_word", "filter_bits")
        )
    unique_df = flagged_df.filter(~is_candidate)
    candidates_df = flagged_df.filter(is_candidate)
    return unique_df.select(*df.columns), candidates_df.select(*df.columns)


def _bloom_bit_mask(hash_col: str) -> Column:
    """Build a 64-bit mask with up to three bits set, selected by the hash's lowest 18 bits."""
    bit_positions = (
        f"int(shiftright({hash_col}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))


def _bloom_word_index(hash_col: str) -> Column:
    return pmod(shiftright(hash_col, 18), lit(FILTER_WORDS))
