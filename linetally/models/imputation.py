"""Impute a few missing hours in otherwise usable records instead of rejecting the records.

Each missing hour is imputed with its conditional mean given the record's other hours, under a
normal model of the log-scaled volumes. Accuracy is evaluated by masking one known hour per record
in a later holdout period.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    col,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    size,
    transform,
)

from linetally.functions.hours import hour_mask, hourly_volumes, hours_from_mask
from linetally.layout import (
    HOURS_PER_DAY,
    RECORD_MEASURES,
    RECORD_SPEEDS,
    VOLUME_FIELDS,
)
from linetally.models.gaussian import (
    Gaussians,
    direction_index,
    fit_gaussians,
    signed_log1p,
    signed_expm1,
)
from linetally.operators.records import (
    RECORD_KEY,
    filter_dated,
    filter_valid,
    get_unvalidated_records,
)
from linetally.sources.tables import read_table
from linetally.storage.partitions import create_table
from linetally.storage.scratch import scratch_path

HOLDOUT_START_DAY = date(2024, 1, 29)
MAX_MISSING_HOURS = 3


def impute_missing_hours(records: DataFrame, model: Gaussians) -> DataFrame:
    """Impute and return the records missing one to three hours, listed in ``estimated_hours``."""
    missing_mask = hour_mask("NOT coalesce(abs({}) < double('inf'), false)")
    incomplete_records = (
        records.withColumn("missing", missing_mask)
        .filter(bit_count("missing").isin(*range(1, MAX_MISSING_HOURS + 1)))
        .selectExpr("record_id", *RECORD_KEY, *RECORD_MEASURES, "missing")
        .distinct()
        .withColumn("estimated_hours", hours_from_mask(col("missing")))
    )
    estimates = F.slice(
        _estimate_missing_hours(model, col("missing")), 1, size("estimated_hours")
    )
    estimates_by_hour = map_from_arrays(
        "estimated_hours", transform(estimates, _to_volume)
    )
    imputed_exprs = (
        f"coalesce(try_element_at(by_hour, {hour}), {volume}) AS {volume}"
        for hour, volume in enumerate(VOLUME_FIELDS)
    )
    return incomplete_records.withColumn("by_hour", estimates_by_hour).selectExpr(
        "record_id", *RECORD_KEY, *RECORD_SPEEDS, *imputed_exprs, "estimated_hours"
    )


def evaluate_imputation(valid_records: DataFrame, model: Gaussians) -> DataFrame:
    """Mask one hour per record, chosen by record ID, and return its actual and imputed values."""
    hour = pmod("record_id", lit(HOURS_PER_DAY)).cast("int")
    holdout_mask = call_function("shiftleft", lit(1), hour)
    return valid_records.select(
        "record_id",
        hour.alias("hour_of_day"),
        get(hourly_volumes(), hour).alias("actual_mb"),
        _to_volume(get(_estimate_missing_hours(model, holdout_mask), 0)).alias(
            "estimated_mb"
        ),
    ).dropDuplicates(["record_id"])


def impute_volumes(
    history: DataFrame, repaired_path: str, first_trial_day: date
) -> DataFrame:
    """Fit on the days before the holdout, write the repaired records, and return all estimates.

    ``actual_mb`` is the masked value for holdout rows, and null for hours that are really missing.
    """
    records = filter_dated(get_unvalidated_records(history))
    valid = filter_valid(records)
    is_holdout = col("usage_day") >= first_trial_day
    model = fit_gaussians(valid.filter(~is_holdout), VOLUME_FIELDS)
    repaired = create_table(impute_missing_hours(records, model), repaired_path)
    imputed = repaired.withColumn("hour_of_day", explode("estimated_hours")).select(
        "record_id",
        "hour_of_day",
        get(hourly_volumes(), "hour_of_day").alias("estimated_mb"),
    )
    return evaluate_imputation(valid.filter(is_holdout), model).unionByName(
        imputed, allowMissingColumns=True
    )


def missing_volume_imputation(
    spark: SparkSession, data_dir: str, first_trial_day: date = HOLDOUT_START_DAY
) -> DataFrame:
    """Return estimates for missing hours in the history and known hours masked for evaluation."""
    history = read_table(spark, data_dir, "usage_history")
    return impute_volumes(history, scratch_path(spark, "repaired"), first_trial_day)


def _estimate_missing_hours(model: Gaussians, missing_mask: Column) -> Column:
    """Return log-scaled estimates for the masked hours, in hour order, padded to a fixed length."""
    means, precisions = model

    @arrow_udf("array<double>")
    def conditional_means(
        directions: pa.Array, volumes: pa.Array, masks: pa.Array
    ) -> pa.Array:
        direction = directions.to_numpy()[:, None]
        is_missing = (masks.to_numpy()[:, None] >> np.arange(HOURS_PER_DAY)) & 1 == 1
        values = volumes.flatten().to_numpy().reshape(-1, HOURS_PER_DAY)
        centred = np.where(is_missing, 0, values - means[direction[:, 0]])
        hours = np.argsort(~is_missing, axis=1, kind="stable")[:, :MAX_MISSING_HOURS]
        is_used = np.take_along_axis(is_missing, hours, axis=1)[:, :, None]
        precision_rows = precisions[direction, hours]
        missing_block = np.take_along_axis(precision_rows, hours[:, None, :], axis=2)
        coefficients = np.where(is_used, missing_block, np.eye(MAX_MISSING_HOURS))
        shift = np.linalg.solve(
            coefficients, is_used * (precision_rows @ centred[:, :, None])
        )
        estimates = (means[direction, hours] - shift[:, :, 0]).ravel()
        offsets = np.arange(0, len(estimates) + 1, MAX_MISSING_HOURS)
        return pa.ListArray.from_arrays(offsets, estimates)

    return conditional_means(
        direction_index(), signed_log1p(VOLUME_FIELDS), missing_mask
    )


def _to_volume(estimate: Column) -> Column:
    return signed_expm1(greatest(estimate, lit(0.0)))
