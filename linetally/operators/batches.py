"""Split a large load into named batches that can be applied and retried independently.

Every row belongs to exactly one batch, and rows with the same key go to the same batch.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod

Batches = list[tuple[str, DataFrame]]


def split_by_hash(rows: DataFrame, key: str, batches: int) -> Batches:
    """Hash-partition rows into batches, distributing keys of any type evenly."""
    names = _names(batches)
    batch_name_col = get(lit(names), pmod(F.hash(key), lit(batches)))
    return [(name, rows.filter(batch_name_col == name)) for name in names]


def split_by_range(rows: DataFrame, key: str, batches: int) -> Batches:
    """Split rows into ascending, equal-width ranges of a non-null integer key.

    If the data is roughly clustered by the key, each batch scans only its own range.
    """
    names = _names(batches)
    min_key, max_key = (
        bound or 0 for bound in rows.agg(F.min(key), F.max(key)).first()
    )
    boundaries = [
        min_key + (max_key + 1 - min_key) * i // batches for i in range(batches + 1)
    ]
    ranges = (col(key).between(start, end - 1) for start, end in pairwise(boundaries))
    return [
        (name, rows.filter(in_range))
        for name, in_range in zip(names, ranges, strict=True)
    ]


def _names(batches: int) -> list[str]:
    if batches < 1:
        raise ValueError("there must be at least one batch")
    return [f"batch-{number}-of-{batches}" for number in range(1, batches + 1)]
