"""Tests that sketches and samples match exact results within their stated error bounds."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linetally.plans.active_services import ServiceSketches, approx_active_services
from linetally.plans.panel import sample_panel, is_in_panel, service_panel_sample
from linetally.reports.hourly_traffic import estimate_hourly_percentiles
from linetally.sources.tables import read_dated_records, read_valid_records
from tests.compare import select_from_records, values
from tests.feed import day


def test_approx_active_services_are_within_five_percent(spark, data_dir):
    records_pdf = select_from_records(
        "SELECT direction, usage_day, service_id FROM named", data_dir
    )
    estimates = approx_active_services(spark, data_dir).collect()
    counts = records_pdf.groupby(["direction", "usage_day"]).size().to_dict()
    assert {(row.direction, row.usage_day): row.records for row in estimates} == counts
    for row in estimates:
        direction_pdf = records_pdf[records_pdf.direction == row.direction]
        for window_days in (1, 7, 28):
            in_window = direction_pdf.usage_day.between(
                row.usage_day - timedelta(window_days - 1), row.usage_day
            )
            exact_count = direction_pdf.service_id[in_window].nunique()
            assert row[f"services_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_high_cardinality_sketches_stay_small_and_merge_across_batches(spark, tmp_path):
    def make_records(day_num, start_id, end_id):
        ids_df = spark.range(start_id, end_id).selectExpr(
            "'DL' AS direction", "string(id) AS service_id"
        )
        return ids_df.withColumn("usage_day", lit(day(day_num)))

    sketches = ServiceSketches(spark, str(tmp_path))
    sketches.add(
        "first", make_records(1, 0, 300_000).union(make_records(8, 200_000, 400_000))
    )
    sketches.add("late", make_records(8, 300_000, 500_000))

    estimates = sketches.estimate().filter(col("usage_day") == day(8)).first()
    assert estimates.records == 400_000
    assert estimates[3:] == pytest.approx((300_000, 300_000, 500_000), rel=0.05)
    assert max(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_hourly_percentiles_are_observed_values_within_rank_error(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    dated_pdf = select_from_records(
        "SELECT direction, month_start, volumes FROM dated", data_dir
    )
    sorted_volumes = {
        key: np.sort(np.stack(month_pdf.volumes), axis=0)
        for key, month_pdf in dated_pdf.groupby(["direction", "month_start"])
    }
    records_df = read_dated_records(spark, data_dir).repartition(9)
    estimates = estimate_hourly_percentiles(records_df).collect()
    assert len(estimates) == 24 * len(sorted_volumes)
    for row in estimates:
        volumes = sorted_volumes[row.direction, row.month_start][:, row.hour_of_day]
        assert row.records == len(volumes)
        assert row.p50_mb <= row.p95_mb <= row.p99_mb
        for percentile in (50, 95, 99):
            ranks = np.flatnonzero(volumes == row[f"p{percentile}_mb"]) + 1
            assert (
                np.abs(ranks - row.records * percentile / 100).min()
                <= 0.002 * row.records + 1
            )


def test_panel_has_complete_histories_for_about_ten_percent_of_services(
    spark, large_dir
):
    services_pdf = select_from_records(
        """SELECT service_id, count(*), sum(if(direction = 'DL', volume, 0)),
                  sum(if(direction = 'UL', volume, 0))
           FROM valid WHERE service_id <> '' GROUP BY service_id""",
        large_dir,
    ).set_index("service_id")
    panel = service_panel_sample(spark, large_dir).collect()
    assert (
        abs(len(panel) - len(services_pdf) / 10) <= 1.5 * len(services_pdf) ** 0.5 + 1
    )
    for service_id, *metrics in panel:
        assert metrics == pytest.approx(list(services_pdf.loc[service_id]))


def test_panel_sampling_depends_only_on_service_id(spark, awkward_dir, tmp_path):
    records_df = read_valid_records(spark, awkward_dir)
    sampled_ids = set(
        values(sample_panel(records_df, f"{tmp_path}/all", 0.5), "service_id")
    )
    uploads_df = records_df.filter("direction = 'UL'").repartition(5)
    sampled_upload_ids = set(
        values(sample_panel(uploads_df, f"{tmp_path}/uploads", 0.5), "service_id")
    )
    assert sampled_upload_ids == sampled_ids & set(values(uploads_df, "service_id"))
    expected_df = records_df.filter(col("service_id").isin(sampled_ids))
    assert spark.read.parquet(f"{tmp_path}/all").count() == expected_df.count()


def test_rejects_out_of_range_sample_fraction():
    with pytest.raises(ValueError, match="share"):
        is_in_panel(10)
