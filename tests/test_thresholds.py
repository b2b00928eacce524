"""Boundary tests for report thresholds, with manually calculated expected results."""

from datetime import date, datetime
from math import inf, nan

import pytest

from linetally.operators.records import get_valid_records
from linetally.reports import (
    busy_hours,
    collectors,
    feed_quality,
    heavy_services,
    hourly_traffic,
    reconciliation,
    service_faults,
    spellings,
    trends,
)
from tests.compare import values
from tests.feed import day, make_dataframe, make_history_row, make_valid_records


def make_single_hour_volumes(hour, volume):
    return [float(volume) if h == hour else 0.0 for h in range(24)]


def test_spike_requires_fourteen_baseline_days_and_z_score_above_four(spark):
    # Each baseline has a mean of 100 and a sample standard deviation of exactly 2.
    baseline_14d = [105, 95, 101, 99, *[100] * 10]
    baseline_13d = [*[102, 98] * 6, 100]
    series = {
        "at 4": [*baseline_14d, 108],
        "above": [*baseline_14d, 109],
        "too new": [*baseline_13d, 999],
    }
    rows = [
        make_history_row(service, day_num, mb=make_single_hour_volumes(0, volume))
        for service, volumes in series.items()
        for day_num, volume in enumerate(volumes, 1)
    ]
    spikes_df = service_faults.find_usage_spikes(make_valid_records(spark, rows))
    assert values(spikes_df, "service_id", "baseline_days", "z_score") == [
        ("above", 14, pytest.approx(4.5))
    ]


def test_exactly_half_speed_ends_slowdown_streak(spark):
    peaks = [499.0, 499.0, 500.0, 499.0, 100.0, 499.0]
    rows = [
        make_history_row(on=day_num, peak=peak) for day_num, peak in enumerate(peaks, 1)
    ]
    streaks_df = service_faults.find_slowdowns(make_valid_records(spark, rows))
    assert values(streaks_df, "first_day", "days", "worst_ratio") == [(day(4), 3, 0.1)]


def test_anomaly_thresholds_are_inclusive_and_require_two_baseline_weeks(spark):
    weeks = [
        [10.0] * 24,
        [*[10.0] * 23, 90.0],
        [20.0, 19.99, 5.0, 5.01, *[10.0] * 19, 50.0],
    ]
    rows = [
        make_history_row(on=1 + 7 * week, mb=volumes)
        for week, volumes in enumerate(weeks)
    ]
    anomalies_df = hourly_traffic.find_anomalous_hours(make_valid_records(spark, rows))
    assert values(anomalies_df, "usage_day", "hour_of_day", "kind") == [
        (day(15), 0, "surge"),
        (day(15), 2, "drop"),
    ]


def test_hourly_series_counts_distinct_active_services_excluding_blank_ids(spark):
    volumes = [("S1", 200), ("S1", 100), ("", 151), ("S2", 0), ("S3", -1)]
    rows = [
        make_history_row(service, mb=make_single_hour_volumes(5, volume))
        for service, volume in volumes
    ]
    series = values(
        hourly_traffic.build_hourly_traffic_series(make_valid_records(spark, rows))
    )
    assert series[4:6] == [
        ("DL", datetime(2024, 1, 1, 4), 0, 0, 0),
        ("DL", datetime(2024, 1, 1, 5), 450, 1, 1),
    ]


def test_weekday_hour_profile_aggregates_over_days_not_records(spark):
    rows = [
        make_history_row(on=day_num, mb=mb)
        for day_num, mb in [(7, 1.0), (7, 1.0), (14, 3.0), (28, 10.0)]
    ]
    profile_df = hourly_traffic.build_weekday_hour_profile(
        make_valid_records(spark, rows)
    ).filter("hour_of_day = 0")
    assert values(profile_df) == [("DL", 7, 0, 3, 5, 3, 10)]


def test_trend_uses_calendar_windows_and_resets_running_total_monthly(spark):
    rows = [
        make_history_row(on=day_num, mb=make_single_hour_volumes(0, mb))
        for day_num, mb in [(25, 10), (26, 20), (32, 40)]
    ]
    assert values(trends.compute_traffic_trend(make_valid_records(spark, rows))) == [
        ("DL", day(25), 10, 10, None, 10),
        ("DL", day(26), 20, 15, None, 30),
        ("DL", day(32), 40, 30, 4, 40),
    ]


def test_concentration_curve_assigns_three_services_to_three_percentile_buckets(spark):
    rows = [
        make_history_row(f"S{mb}", mb=make_single_hour_volumes(0, mb))
        for mb in (1, 6, 3)
    ]
    curve_df = heavy_services.compute_concentration_curve(
        make_valid_records(spark, rows)
    )
    assert values(curve_df, "percent_group", "cumulative_share") == [
        (1, 0.6),
        (34, 0.9),
        (67, 1),
    ]


def test_contributions_use_only_network_busy_hour(spark):
    usage = [("S1", 20, 6), ("", 20, 2), ("S2", 3, 7)]
    rows = [
        make_history_row(service, mb=make_single_hour_volumes(hour, mb))
        for service, hour, mb in usage
    ]
    shares_df = busy_hours.compute_busy_hour_contributions(
        make_valid_records(spark, rows)
    )
    assert values(shares_df, "service_id", "busy_share") == [
        ("", 0.25),
        ("S1", 0.75),
        ("S2", 0),
    ]


def test_arrival_lag_is_measured_in_calendar_days(spark):
    load_times = [
        datetime(2024, 1, 1, 23, 59),
        *[datetime(2024, 1, 2)] * 2,
        datetime(2024, 1, 10),
    ]
    lags_df = feed_quality.compute_arrival_lags(
        make_valid_records(spark, [make_history_row(loaded_at=t) for t in load_times])
    )
    assert values(lags_df, "lag_days", "arrived_share") == [
        (0, 0.25),
        (1, 0.75),
        (9, 1),
    ]


def test_measure_profile_distinguishes_null_from_invalid_values(spark):
    rows = [
        make_history_row(mb_usage_00=mb) for mb in (None, nan, -inf, -3.0, 0.0, 9.0)
    ]
    profile_df = feed_quality.profile_measures(
        make_dataframe(spark, "usage_history", rows)
    )
    assert values(profile_df.filter("column_name = 'mb_usage_00'")) == [
        ("DL", "mb_usage_00", 6, 1, 2, 1, 1, -3, 9, 2)
    ]


def test_audit_and_unmatched_days_do_not_treat_missing_ids_as_services(spark):
    rows = [make_history_row(service) for service in ("S1", "S1", "S1", "S2", "", None)]
    records_df = make_valid_records(
        spark, [*rows, make_history_row("S2", direction="UL")]
    )
    audit_rows = values(reconciliation.audit_customer_counts(records_df))
    assert audit_rows[0] == ("DL", "01/01/2024", 6, 2, 2, 1, 3, 2)
    assert values(reconciliation.find_unmatched_service_days(records_df)) == [
        ("S1", day(1), "UL", 3, 72)
    ]


def test_malformed_dates_are_parsed_when_possible(spark):
    date_strings = ["01/02/2024", " 1.2.2024", "2024-02-01", "30/02/2024", None]
    records_df = get_valid_records(
        make_dataframe(
            spark, "usage_history", [make_history_row(on=s) for s in date_strings]
        )
    )
    assert values(
        spellings.find_malformed_dates(records_df), "usage_date", "meant_day"
    ) == [
        ("", None),
        (" 1.2.2024", day(32)),
        ("2024-02-01", day(32)),
        ("30/02/2024", None),
    ]


def test_id_variants_match_after_normalizing_padding_quotes_width_and_case(spark):
    variants = ["SÉ-1", "sé-1", "\tSÉ-1", "SÉ-1\u3000", "'SÉ-1'", "“SÉ-1”", "ＳÉ－１"]
    rows = [make_history_row(service) for service in (*variants, "SE-1", "S É-1")]
    variants_df = spellings.find_id_variants(make_valid_records(spark, rows))
    assert values(variants_df, "service_id", "plain_id") == sorted(
        (service_id, "SÉ-1") for service_id in variants
    )


def test_file_gaps_flag_reloads_and_copies_but_not_shards_and_merge_missing_days(spark):
    loads = [
        ("2024_01_01_0", 2, "S1"),
        ("2024_01_01_0", 3, "corrected"),
        ("2024_01_02_0", 3, "S1"),
        ("2024_01_02_1", 3, "other shard"),
        ("2024_01_04_0", 5, "S1"),
        ("2024_01_04_copy", 5, "S1"),
        ("9999_12_31_0", 6, "S1"),
    ]
    rows = [
        make_history_row(
            service,
            file_name=f"A_B_DL_{suffix}.csv",
            loaded_at=datetime(2024, 1, load_day),
        )
        for suffix, load_day, service in loads
    ]
    gaps_df = collectors.find_file_gaps(make_dataframe(spark, "usage_history", rows))
    assert values(gaps_df, "first_day", "last_day", "problem", "surplus_files") == [
        (day(1), day(1), "repeated", 1),
        (day(3), day(3), "missing", 0),
        (day(4), day(4), "repeated", 1),
        (day(5), date(9999, 12, 30), "missing", 0),
    ]
