"""Summarise lines and detect invalid ones in a single pass.

Parsing is by far the most expensive step of a file job. Both operators therefore aggregate invalid
lines into separate groups alongside the summary rows, materialise the result, and then split it.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from linetally.operators.lines import REJECT_COLUMNS, validate_lines
from linetally.operators.summary import summarise
from linetally.storage.scratch import materialise

_log = logging.getLogger(__name__)


class StrictSummary(NamedTuple):
    """Summaries of fully valid files, and ``file_path, reason, invalid_lines`` for failed files."""

    summaries: DataFrame
    failures: DataFrame


class LenientSummary(NamedTuple):
    """Summaries of valid lines, and each distinct rejected line with its ``occurrences`` count."""

    summaries: DataFrame
    rejects: DataFrame


def summarise_strictly(data_lines: DataFrame) -> StrictSummary:
    """Summarise each file by usage date. Any invalid line fails only the file that contains it."""
    is_valid = col("reason").isNull()
    date_if_valid = when(is_valid, col("usage_date"))
    validated_df = validate_lines(data_lines).withColumn("usage_date", date_if_valid)
    agg_df = materialise(
        summarise(validated_df, "file_path", "direction", "usage_date", "reason")
    )
    failures = agg_df.filter(~is_valid).select(
        "file_path", "reason", col("total_customers").alias("invalid_lines")
    )
    return StrictSummary(
        agg_df.join(failures, "file_path", "left_anti").drop("reason"), failures
    )


def log_failures(failures: DataFrame) -> None:
    """Log an error for each failed file and failure reason."""
    for failure in failures.toLocalIterator():
        _log.error("%s failed: %s (%d invalid lines)", *failure)


def summarise_leniently(
    data_lines: DataFrame, *keys: str, weight: str | None = None
) -> LenientSummary:
    """Summarise valid lines by ``keys`` and return invalid lines as rejects."""
    reject = when(col("reason").isNotNull(), struct(*REJECT_COLUMNS))
    validated_df = validate_lines(data_lines).withColumn("reject", reject)
    agg_df = materialise(summarise(validated_df, *keys, "reject", weight=weight))
    is_valid = col("reject").isNull()
    return LenientSummary(
        agg_df.filter(is_valid).drop("reject"),
        agg_df.filter(~is_valid).select(
            "reject.*", col("total_customers").alias("occurrences")
        ),
    )
