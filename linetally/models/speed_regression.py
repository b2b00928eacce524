"""Linear regression of peak speed on off-peak speed, daily volume and a weekend indicator.

Ordinary least squares needs only means and covariances, so both directions are fitted in a single
aggregation, and the three normal equations are then solved by Cramer's rule.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    ln,
    log1p,
    try_divide,
    when,
)

from linetally.functions.dates import is_weekend
from linetally.sources.tables import read_dated_records

# Tolerances for treating a variance as rounding noise and the correlation matrix as singular.
_MIN_VARIANCE = 1e-20
_MIN_DETERMINANT = 1e-12

_TARGET = "peak"
_PREDICTORS = ("offpeak", "volume", "weekend")


def fit_peak_speed(records: DataFrame) -> DataFrame:
    """Regress ln(peak speed) on ln(off-peak speed), ln(1 + volume) and weekend, per direction.

    Only records with positive speeds and volume are used. If there is no unique solution, such as
    when the data has no weekend days, the coefficients and ``r_squared`` are null.
    """
    observations = records.filter(
        least("peak_kbps", "offpeak_kbps", "volume_mb") > 0
    ).select(
        "direction",
        ln("peak_kbps").alias("peak"),
        ln("offpeak_kbps").alias("offpeak"),
        log1p("volume_mb").alias("volume"),
        is_weekend().cast("double").alias("weekend"),
    )
    variables = sorted([_TARGET, *_PREDICTORS])
    moments = observations.groupBy("direction").agg(
        count("*").alias("records"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(
            covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(variables, 2)
        ),
    )

    determinant = _determinant(_PREDICTORS)
    offpeak_var, volume_var, weekend_var = (
        _covariance(name, name) for name in _PREDICTORS
    )
    is_full_rank = (least(offpeak_var, volume_var, weekend_var) > _MIN_VARIANCE) & (
        determinant > _MIN_DETERMINANT * offpeak_var * volume_var * weekend_var
    )
    coefficients = {
        f"{name}_effect": try_divide(
            _determinant(
                [_TARGET if other == name else other for other in _PREDICTORS]
            ),
            when(is_full_rank, determinant),
        )
        for name in _PREDICTORS
    }
    effect_at_means = sum(
        col(f"{name}_effect") * col(f"mean_{name}") for name in _PREDICTORS
    )
    explained_var = sum(
        col(f"{name}_effect") * _covariance(name, _TARGET) for name in _PREDICTORS
    )
    total_var = _covariance(_TARGET, _TARGET)
    return moments.withColumns(coefficients).select(
        "direction",
        "records",
        (col(f"mean_{_TARGET}") - effect_at_means).alias("intercept"),
        *coefficients,
        when(total_var > _MIN_VARIANCE, try_divide(explained_var, total_var)).alias(
            "r_squared"
        ),
    )


def peak_speed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of off-peak speed, daily volume and weekends on peak speed."""
    return fit_peak_speed(read_dated_records(spark, data_dir))


def _covariance(a: str, b: str) -> Column:
    return col("_".join(sorted([a, b])))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix of the predictors against ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in _PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
