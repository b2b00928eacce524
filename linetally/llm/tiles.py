"""Split a group's all-pairs comparison into tiles of bounded size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)


def assign_part(member_key: Column, num_parts: Column) -> Column:
    """Hash-partition a group's members evenly into ``num_parts`` parts numbered from 0."""
    return pmod(xxhash64(member_key), num_parts)


def tile_keys(group_key: Column, part: Column, num_parts: Column) -> Column:
    """Return the tile keys that pair ``part`` with each of its group's first ``num_parts`` parts.

    A tile holds two parts and all of its members are compared, including those in the same part.
    A part is therefore paired with itself only when there is no other part to pair it with.
    """
    other_parts = F.filter(
        sequence(lit(0), num_parts - 1), lambda p: (p != part) | (num_parts == 1)
    )
    return transform(
        other_parts, lambda p: xxhash64(group_key, least(part, p), greatest(part, p))
    )
