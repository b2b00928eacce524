"""Anomaly scoring of records based on their speeds and 24-hour volume profile.

The score is the record's Mahalanobis distance under a normal model of the log-scaled measures,
normalised so that typical records score about 1. Uniformly high usage is not anomalous, but a
single outlier hour or a peak speed inconsistent with the off-peak speed is. A negative measure is
never a valid meter reading, however small, so it always marks the record as anomalous.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, get, lit

from linetally.layout import RECORD_MEASURES
from linetally.models.gaussian import (
    Gaussians,
    direction_index,
    fit_gaussians,
    signed_log1p,
    signed_expm1,
)
from linetally.sources.tables import read_valid_records

ANOMALY_SCORE_THRESHOLD = 2.0


def score_records(records: DataFrame, model: Gaussians) -> DataFrame:
    """Score valid records and identify the most anomalous measure in each.

    ``expected_value`` is the model's estimate of that measure given the other 25.
    """
    means, precisions = model

    @arrow_udf("struct<score: double, position: long, expected: double>")
    def score_batch(directions: pa.Array, measures: pa.Array) -> pa.Array:
        direction = directions.to_numpy()
        row = np.arange(len(directions))
        values = measures.flatten().to_numpy().reshape(-1, len(RECORD_MEASURES))
        centred = values - means[direction]
        gradient = (centred @ precisions)[direction, row]
        precision_diag = precisions.diagonal(axis1=1, axis2=2)[direction]
        has_negative = values.min(axis=1) < 0
        score = (
            np.sqrt(np.abs((centred * gradient).mean(axis=1)))
            + ANOMALY_SCORE_THRESHOLD * has_negative
        )
        measure_scores = np.where(
            has_negative[:, None], -values, gradient**2 / precision_diag
        )
        position = np.argmax(measure_scores, axis=1)
        expected = (values - gradient / precision_diag)[row, position]
        return pa.StructArray.from_arrays(
            [score, position, expected], ["score", "position", "expected"]
        )

    scored = records.withColumn(
        "verdict", score_batch(direction_index(), signed_log1p(RECORD_MEASURES))
    )
    position = col("verdict.position").cast("int")
    return scored.select(
        "record_id",
        "direction",
        "service_id",
        "usage_date",
        "verdict.score",
        (col("verdict.score") >= ANOMALY_SCORE_THRESHOLD).alias("is_unusual"),
        get(lit(list(RECORD_MEASURES)), position).alias("oddest_measure"),
        get(array(*RECORD_MEASURES), position).alias("actual_value"),
        signed_expm1(col("verdict.expected")).alias("expected_value"),
    )


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for every valid record to help detect faults or abuse."""
    records = read_valid_records(spark, data_dir)
    return score_records(records, fit_gaussians(records, RECORD_MEASURES))
