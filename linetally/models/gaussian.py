"""A multivariate normal model of log-scaled measures, one per direction.

The model captures the correlation between a record's hourly volumes, which is strongest for
adjacent hours. It is used both to impute missing hours and to detect anomalous records.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr, least, lit, sign

from linetally.layout import DIRECTIONS

# Shrink the covariance towards a prior in which all measures are positively correlated, weighted
# as this many records. This keeps the fit usable for a direction with few or no records.
_PRIOR_RECORDS = 10
_PRIOR_OWN_VARIANCE = 0.25


class Gaussians(NamedTuple):
    """Mean vectors and inverse covariance matrices, indexed by ``direction_index``."""

    means: np.ndarray
    precisions: np.ndarray


def direction_index() -> Column:
    """Encode a record's direction as an index into the model's arrays."""
    return (col("direction") == DIRECTIONS[1]).cast("int")


def signed_log1p(columns: Sequence[str]) -> Column:
    """Return an array of ``sign(x) * ln(1 + |x|)`` for each column, with nulls mapped to NaN."""
    scaled = (
        f"coalesce(sign({column}) * log1p(abs({column})), double('nan'))"
        for column in columns
    )
    return expr(f"array({', '.join(scaled)})")


def signed_expm1(value: Column) -> Column:
    """Invert the signed log transform, capping the exponent to keep the result finite."""
    return sign(value) * expm1(least(F.abs(value), lit(700.0)))


def fit_gaussians(records: DataFrame, columns: Sequence[str]) -> Gaussians:
    """Fit to complete records in one pass. Each task emits only its sufficient statistics."""
    size = len(columns) + 1
    shape = (len(DIRECTIONS), size, size)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, size - 1)
            augmented = np.insert(values, 0, 1.0, axis=1)
            for direction in range(shape[0]):
                direction_rows = augmented[batch["direction"].to_numpy() == direction]
                sums[direction] += direction_rows.T @ direction_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    cell_totals = (
        records.select(
            direction_index().alias("direction"), signed_log1p(columns).alias("values")
        )
        .mapInArrow(sum_products, "cell long, part double")
        .groupBy("cell")
        .agg(F.sum("part"))
    )
    sums = np.zeros(shape)
    for cell, total in cell_totals.collect():
        sums.flat[cell] = total

    counts = sums[:, :1, :1]
    means = sums[:, 1:, :1] / np.maximum(counts, 1)
    scatter = sums[:, 1:, 1:] - counts * means @ means.transpose(0, 2, 1)
    prior = 1 + _PRIOR_OWN_VARIANCE * np.eye(len(columns))
    covariances = (scatter + _PRIOR_RECORDS * prior) / (counts + _PRIOR_RECORDS)
    return Gaussians(means[:, :, 0], np.linalg.inv(covariances))
