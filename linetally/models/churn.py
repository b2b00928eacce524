"""Churn prediction: score active services by how likely they are to stop reporting.

A service is labelled as churned at a given date if it has no records in the third and fourth weeks
after it. A logistic regression is trained on every week whose four following weeks end before the
cutoff, then applied to the services active at the cutoff. The features are cumulative statistics
over each service's history to date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    lead,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    when,
)

from linetally.functions.dates import DAYS_PER_WEEK
from linetally.functions.numbers import clamp, finite_or_null, ratio
from linetally.layout import DL, UL
from linetally.models.logistic import fit_probability
from linetally.operators.records import when_direction, filter_has_service_id
from linetally.sources.tables import read_dated_records
from linetally.storage.scratch import materialise

CHURN_CUTOFF = date(2024, 1, 8)
# Inclusive label window, in weeks after an active week. No activity in this window means churn.
OUTCOME_WEEKS = (3, 4)

# A daily change in log volume beyond this indicates a fault rather than a trend.
_MAX_TREND = 0.1
# Ridge penalty on the slope, which shrinks trends based on only a few days towards zero.
_TREND_DAMPING = 100.0

_FEATURES = ("idle_days", "newness", "dl_trend", "ul_trend", "dl_level", "speed_kept")


def build_churn_features(records: DataFrame, cutoff: date) -> DataFrame:
    """Build features and the churn label as of the end of each week a service was active.

    Weeks are numbered relative to the cutoff, so the last week before it is -1.
    """

    def log_volume(direction: str) -> Column:
        volume = avg(when_direction(direction, "volume_mb"))
        return finite_or_null(when(volume > 0, log1p(volume)))

    daily_usage = (
        filter_has_service_id(records)
        .groupBy("service_id", datediff("usage_day", lit(cutoff)).alias("day"))
        .agg(
            log_volume(DL).alias("dl"),
            log_volume(UL).alias("ul"),
            ratio(F.sum("peak_kbps"), F.sum("offpeak_kbps")).alias("speed_kept"),
        )
    )
    day = col("day")
    week = col("week")
    by_service = Window.partitionBy("service_id")
    cumulative = by_service.orderBy(day)
    label_window = by_service.orderBy(week).rangeBetween(*OUTCOME_WEEKS)

    def trend(column: str) -> Column:
        damped_sxx = regr_sxx(column, day).over(cumulative) + _TREND_DAMPING
        return clamp(
            regr_sxy(column, day).over(cumulative) / damped_sxx, -_MAX_TREND, _MAX_TREND
        )

    return (
        daily_usage.withColumn("week", floor(day / DAYS_PER_WEEK))
        .select(
            "service_id",
            week,
            ((week + 1) * DAYS_PER_WEEK - day).cast("int").alias("idle_days"),
            (1 / count("*").over(cumulative)).alias("newness"),
            trend("dl").alias("dl_trend"),
            trend("ul").alias("ul_trend"),
            coalesce(avg("dl").over(cumulative), lit(0.0)).alias("dl_level"),
            clamp(avg("speed_kept").over(cumulative), 0.0, 1.0).alias("speed_kept"),
            (count("*").over(label_window) == 0).alias("churned"),
            lead(week).over(cumulative).alias("next_week"),
        )
        .filter((week < 0) & ~week.eqNullSafe(col("next_week")))
        .drop("next_week")
    )


def fit_churn_model(examples: DataFrame) -> Column:
    """Fit the churn model and return its predicted probability as a column expression."""
    return fit_probability(examples, _FEATURES, "churned")


def score_churn(records: DataFrame, cutoff: date) -> DataFrame:
    """Return churn scores and actual labels for services active in the week before the cutoff."""
    features = materialise(build_churn_features(records, cutoff))
    score = fit_churn_model(features.filter(col("week") + OUTCOME_WEEKS[1] < 0))
    active_services = features.filter(col("week") == -1)
    return active_services.select(
        "service_id", "idle_days", "churned", score.alias("score")
    )


def service_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Return the churn probability of each active service."""
    return score_churn(read_dated_records(spark, data_dir), cutoff)
