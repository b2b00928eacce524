"""Validate the models against brute-force results and holdout data, and check for data leakage."""

import random
from datetime import date
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linetally.layout import RECORD_MEASURES, VOLUME_FIELDS
from linetally.models import (
    churn,
    forecast,
    imputation,
    segments,
    speed_regression,
    unusual_records,
)
from linetally.models.gaussian import fit_gaussians
from linetally.sources.tables import read_dated_records, read_valid_records
from tests.compare import assert_same_rows, select_from_records, to_pandas, values
from tests.feed import (
    day,
    make_dataframe,
    make_history_row,
    make_valid_records,
    write_tables,
)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def make_evening_peak_volumes(rng, scale):
    return [scale * (1 + hour) * rng.uniform(0.95, 1.05) for hour in range(24)]


def test_clustering_converges_and_is_no_worse_than_peak_hour_baseline(
    spark, data_dir, tmp_path
):
    downloads_pdf = select_from_records(
        "SELECT * FROM named WHERE direction = 'DL'", data_dir
    )
    hourly_totals = (
        downloads_pdf[list(VOLUME_FIELDS)]
        .clip(lower=0)
        .groupby(downloads_pdf.service_id)
        .sum()
    )
    profiles = hourly_totals.div(hourly_totals.sum(axis=1), axis=0).dropna()

    segments_df = segments.segment_services(
        read_dated_records(spark, data_dir), f"{tmp_path}/segments"
    )

    assignments = to_pandas(segments_df).set_index("service_id").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert assignments.cluster_id.between(0, 4).all()
    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[assignments.cluster_id].to_numpy(), axis=1
    )
    assert assignments.distance.to_numpy() == pytest.approx(distances)
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.mean(distances <= min_distances + 1e-12) >= 0.98
    baseline_centroids = profiles.groupby(
        profiles.to_numpy().argmax(axis=1) // 5
    ).transform("mean")
    assert (distances**2).sum() <= (
        (profiles - baseline_centroids) ** 2
    ).to_numpy().sum() + 1e-12

    stored_pdf = to_pandas(spark.read.parquet(f"{tmp_path}/segments")).sort_values(
        "cluster_id"
    )
    assert list(stored_pdf.services) == list(assignments.groupby("cluster_id").size())
    assert np.stack(stored_pdf.mean_profile) == pytest.approx(centroids.to_numpy())


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir", "awkward_dir"])
@pytest.mark.parametrize("cutoff", [date(2024, 1, 29), date(2024, 1, 18)])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder, cutoff):
    forecast_df = forecast.hourly_traffic_forecast(
        spark, request.getfixturevalue(folder), cutoff
    )
    forecast_pdf = to_pandas(forecast_df)
    assert len(forecast_pdf) == 2 * 7 * 24
    assert (
        np.isfinite(forecast_pdf.forecast_mb).all()
        and (forecast_pdf.forecast_mb >= 0).all()
    )
    for errors in forecast.forecast_errors(forecast_df).collect():
        assert errors.forecast_error_mb < errors.baseline_error_mb


def test_forecast_is_robust_to_faulty_days_and_ignores_future_data(spark):
    volumes = {day_num: 10.0 for day_num in range(1, 29)} | {23: 1e7, 29: 999.0}
    del volumes[24]
    rows = [make_history_row(on=day_num, mb=mb) for day_num, mb in volumes.items()] + [
        make_history_row(on=29, direction="UL")
    ]
    forecast_df = forecast.forecast_week(
        make_valid_records(spark, rows), day(29)
    ).where("hour_of_day = 0")
    assert values(forecast_df.drop("hour_of_day"))[:3] == [
        ("DL", day(29), 999.0, 10.0, 10.0),
        ("DL", day(30), 0.0, 1e7, 11.5),
        ("DL", day(31), 0.0, 0.0, 8.5),
    ]
    assert forecast_df.count() == 7


def test_forecast_captures_trend_and_weekly_seasonality(spark):
    rows = [
        make_history_row(
            on=day_num, mb=(100 + day_num / 5) * (1.06 if day_num % 7 == 5 else 1)
        )
        for day_num in range(1, 64)
    ]
    forecast_df = forecast.forecast_week(make_valid_records(spark, rows), day(57))
    errors = forecast.forecast_errors(forecast_df).first()
    assert errors.forecast_error_mb < errors.baseline_error_mb / 2


def test_forecast_for_unseen_weekday_falls_back_to_other_weekdays(spark):
    forecast_df = forecast.forecast_week(
        make_valid_records(spark, [make_history_row(on=1, mb=10.0)]), day(3)
    )
    assert set(values(forecast_df, "forecast_mb")) == {8.5, 10.0}


def test_regression_matches_numpy_least_squares(spark, data_dir):
    training_pdf = select_from_records(
        """SELECT direction, ln(peak_kbps) AS y, 1.0::DOUBLE, ln(offpeak_kbps), ln(1 + volume),
                  (isodow(usage_day) > 5)::DOUBLE
           FROM dated WHERE peak_kbps > 0 AND offpeak_kbps > 0 AND volume > 0""",
        data_dir,
    )
    expected = {}
    for direction, direction_pdf in training_pdf.groupby("direction"):
        coefficients, (ss_residual,), *_ = np.linalg.lstsq(
            direction_pdf.iloc[:, 2:], direction_pdf.y
        )
        r_squared = 1 - ss_residual / direction_pdf.y.var(ddof=0) / len(direction_pdf)
        expected[direction] = pytest.approx(
            [len(direction_pdf), *coefficients, r_squared], rel=1e-8
        )
    fits = speed_regression.peak_speed_regression(spark, data_dir).collect()
    assert {direction: fit_stats for direction, *fit_stats in fits} == expected


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        pytest.param([(1, 5, 2, 1)], [None] * 5, id="one record"),
        pytest.param(
            [(n % 5 + 1, n, n % 7 + 1, n % 3 + 1) for n in range(1, 40)],
            [None] * 5,
            id="no weekend",
        ),
        pytest.param(
            [(n, n % 5 + 1, 1 + 24 * n, n) for n in range(1, 40)],
            [None] * 5,
            id="collinear",
        ),
        pytest.param(
            [(n, 1, n % 5 + 1, n % 3 + 1) for n in range(1, 40)],
            [0, 0, 0, 0, None],
            id="constant speed",
        ),
    ],
)
def test_degenerate_regressions(spark, rows, expected):
    history_rows = [
        make_history_row(on=day_num, peak=peak, offpeak=offpeak, mb=mb)
        for day_num, peak, offpeak, mb in rows
    ]
    fit = speed_regression.fit_peak_speed(
        make_valid_records(spark, history_rows)
    ).first()
    assert list(fit[2:]) == pytest.approx(expected)


def test_churn_auc_beats_idle_days_baseline(spark, large_dir):
    scores_pdf = to_pandas(churn.service_churn_scores(spark, large_dir))
    assert min(scores_pdf.churned.sum(), (~scores_pdf.churned).sum()) >= 30
    baseline_auc = area_under_curve(scores_pdf.idle_days, scores_pdf.churned)
    assert area_under_curve(scores_pdf.score, scores_pdf.churned) > baseline_auc + 0.1


def test_churn_scores_cover_active_services_and_ignore_future_data(spark, data_dir):
    expected_pdf = select_from_records(
        """SELECT service_id,
                  min(DATE '2024-01-08' - usage_day) FILTER (usage_day < '2024-01-08') AS idle_days,
                  NOT bool_or(usage_day BETWEEN '2024-01-22' AND '2024-02-04')
           FROM named GROUP BY service_id HAVING idle_days <= 7 ORDER BY service_id""",
        data_dir,
    )
    scores_df = churn.service_churn_scores(spark, data_dir)
    assert values(scores_df.drop("score")) == list(
        expected_pdf.itertuples(index=False, name=None)
    )
    assert all(0 <= score <= 1 for score in values(scores_df, "score"))

    pre_cutoff_df = read_dated_records(spark, data_dir).where(
        col("usage_day") < churn.CHURN_CUTOFF
    )
    pre_cutoff_scores_df = churn.score_churn(pre_cutoff_df, churn.CHURN_CUTOFF)
    assert_same_rows(
        pre_cutoff_scores_df.drop("churned").toArrow(),
        scores_df.drop("churned").toArrow(),
    )


def test_imputation_covers_all_missing_and_holdout_values(spark, data_dir):
    expected_pdf = select_from_records(
        """SELECT record_id, (record_id % 24 + 24) % 24 AS h, volumes[h + 1] AS actual_mb
           FROM dated WHERE usage_day >= '2024-01-29'
           UNION
           SELECT record_id, unnest(gaps), NULL
           FROM (SELECT *, [h FOR h IN range(24) IF isfinite(volumes[h + 1]) IS NOT TRUE] AS gaps
                 FROM history)
           WHERE direction IS NOT NULL AND usage_day IS NOT NULL AND len(gaps) <= 3
           ORDER BY ALL""",
        data_dir,
    )
    estimates_pdf = to_pandas(imputation.missing_volume_imputation(spark, data_dir))
    estimates_pdf = estimates_pdf.sort_values(["record_id", "hour_of_day"])
    np.testing.assert_array_equal(estimates_pdf.iloc[:, :3], expected_pdf)
    assert (
        np.isfinite(estimates_pdf.estimated_mb).all()
        and (estimates_pdf.estimated_mb >= 0).all()
    )


def test_imputation_beats_mean_of_other_hours(spark, large_dir):
    totals_pdf = select_from_records(
        "SELECT DISTINCT record_id, volume FROM dated", large_dir
    )
    estimates_pdf = to_pandas(imputation.missing_volume_imputation(spark, large_dir))
    holdout_pdf = estimates_pdf.dropna().merge(totals_pdf)
    baseline_mb = (holdout_pdf.volume - holdout_pdf.actual_mb) / 23
    mae = (holdout_pdf.estimated_mb - holdout_pdf.actual_mb).abs().mean()
    assert mae < 0.8 * (baseline_mb - holdout_pdf.actual_mb).abs().mean()


def test_imputation_follows_learned_profile_without_holdout_leakage(spark, tmp_path):
    rng = random.Random(5)
    training_rows = [
        make_history_row(mb=make_evening_peak_volumes(rng, rng.uniform(10, 500)))
        for _ in range(500)
    ]
    true_volumes = [100.0 * (1 + hour) for hour in range(24)]
    incomplete_volumes = [nan, *true_volumes[1:22], None, inf]
    holdout_rows = [
        make_history_row(on=40, mb=[holdout_mb, *true_volumes[1:]], record_id=record_id)
        for holdout_mb, record_id in [(100.0, -24), (1e9, -48)]
    ]
    history_df = make_dataframe(
        spark,
        "usage_history",
        [
            *training_rows,
            make_history_row(mb=incomplete_volumes, peak=None),
            *holdout_rows,
        ],
    )

    estimates_df = imputation.impute_volumes(
        history_df, f"{tmp_path}/repaired", day(40)
    )

    first, second = values(estimates_df.where("actual_mb IS NOT NULL"), "estimated_mb")
    assert first == second == pytest.approx(100, rel=0.05)
    (imputed_row,) = spark.read.parquet(f"{tmp_path}/repaired").collect()
    assert imputed_row.estimated_hours == [0, 22, 23]
    assert [imputed_row[name] for name in VOLUME_FIELDS] == pytest.approx(
        true_volumes, rel=0.05
    )
    assert [imputed_row[name] for name in VOLUME_FIELDS[1:22]] == true_volumes[1:22]


def test_injected_anomalies_are_flagged_and_attributed_to_correct_measure(
    spark, sample_dir
):
    records_df = read_valid_records(spark, sample_dir)
    model = fit_gaussians(records_df, RECORD_MEASURES)
    baseline_pdf = to_pandas(unusual_records.score_records(records_df, model))
    assert baseline_pdf.is_unusual.mean() < 0.03

    for measure in ("mb_usage_04", "offpeak_kbps"):
        anomalous_df = records_df.withColumn(measure, (F.abs(measure) + 1) * 100_000)
        scores_pdf = to_pandas(unusual_records.score_records(anomalous_df, model))
        assert scores_pdf.is_unusual.mean() > 0.95
        assert (scores_pdf.oddest_measure == measure).mean() > 0.95
        assert (scores_pdf.expected_value < scores_pdf.actual_value).mean() > 0.95


def test_every_valid_record_gets_a_finite_score(spark, data_dir):
    scores_pdf = to_pandas(unusual_records.unusual_record_scores(spark, data_dir))
    valid_pdf = select_from_records("SELECT record_id FROM valid", data_dir)
    assert sorted(scores_pdf.record_id) == sorted(valid_pdf.record_id)
    assert np.isfinite(scores_pdf[["score", "expected_value"]]).all(axis=None)


def test_small_negative_volume_is_flagged_as_anomaly(spark):
    records_df = make_valid_records(
        spark, [make_history_row()] * 20 + [make_history_row("odd", mb_usage_07=-0.01)]
    )
    scores_df = unusual_records.score_records(
        records_df, fit_gaussians(records_df, RECORD_MEASURES)
    )
    flagged = values(scores_df.where("is_unusual"), "service_id", "oddest_measure")
    assert flagged == [("odd", "mb_usage_07")]


def test_forecast_errors_are_mean_absolute_errors(spark, tmp_path):
    volumes = (
        dict.fromkeys(range(1, 29), 10.0)
        | {22: 3.0}
        | dict.fromkeys(range(29, 36), 12.0)
    )
    rows = [make_history_row(on=day_num, mb=mb) for day_num, mb in volumes.items()]
    errors_df = forecast.hourly_forecast_errors(
        spark, write_tables(tmp_path, usage_history=rows)
    )
    # The model and seasonal naive baseline both predict 10 on six days; on the other, 8.5 and 3.
    assert errors_df.first()[1:] == pytest.approx(((6 * 2 + 3.5) / 7, (6 * 2 + 9) / 7))


def test_forecast_trains_on_full_history(spark):
    first_hour_volumes = [48.0, *[0.0] * 23]
    rows = [
        make_history_row(on=day_num, mb=first_hour_volumes if day_num <= 70 else 2.0)
        for day_num in range(1, 127)
    ]
    forecast_df = forecast.forecast_week(make_valid_records(spark, rows), day(127))
    assert min(values(forecast_df.where("hour_of_day = 0"), "forecast_mb")) > 24


def test_churn_model_trains_only_on_weeks_with_complete_label_window(
    spark, monkeypatch
):
    active_days = {"left": [1], "paused": [1, 35, 70], "recent": [42, 43]}
    rows = [
        make_history_row(service_id, day_num)
        for service_id, days in active_days.items()
        for day_num in days
    ]
    training_examples = []

    def capture_training_examples(training_df):
        training_examples.extend(values(training_df, "service_id", "week", "churned"))
        return lit(0.5)

    monkeypatch.setattr(churn, "fit_churn_model", capture_training_examples)
    churn.score_churn(make_valid_records(spark, rows), day(71))
    assert training_examples == [
        ("left", -10, True),
        ("paused", -10, False),
        ("paused", -6, True),
        ("recent", -5, True),
    ]
