"""Test report edge cases on datasets small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from linetally.reports import (
    aliases,
    billing,
    busy_hours,
    daily_summary,
    feed_quality,
    file_checks,
    heavy_services,
    reconciliation,
    service_faults,
    speeds,
    trends,
)
from tests.compare import values
from tests.feed import (
    day,
    make_file_rows,
    make_dataframe,
    make_history_row,
    make_valid_records,
)


def test_week_spanning_two_months_counts_service_once_per_period(spark):
    records = make_valid_records(
        spark,
        [make_history_row(on=31), make_history_row(on=32), make_history_row("", 32)],
    )
    columns = ("period_kind", "period_start", "distinct_services", "total_customers")
    assert values(daily_summary.summarise_periods(records), *columns) == [
        ("month", day(1), 1, 1),
        ("month", day(32), 1, 2),
        ("week", day(29), 1, 3),
        ("year", day(1), 1, 3),
    ]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_detects_duplicate_files_by_content_despite_hash_collisions(
    spark, hashes_collide
):
    files = {
        "a": "xyz",
        "b": "xxy",
        "c": "yxx",
        "d": "xyy",
        "e": "yyx",
        "f": "yxy",
        "g": "xy",
        "h": "",
    }
    rows = [
        row
        for name, lines in files.items()
        for row in make_file_rows(name, [*lines, " "], name)
    ]
    duplicates = file_checks.find_duplicate_files(
        make_dataframe(spark, "usage_lines", rows), lit(0) if hashes_collide else None
    )
    assert values(duplicates) == [
        ("b", "b", 2, 3),
        ("c", "b", 2, 3),
        ("d", "d", 3, 3),
        ("e", "d", 3, 3),
        ("f", "d", 3, 3),
    ]


def test_gap_calendar_baseline_uses_preceding_days_with_records(spark):
    counts = {0: 4, 1: 3, 3: 2, 4: 4}
    rows = [
        make_history_row(on=day_number)
        for day_number, count in counts.items()
        for _ in range(count)
    ]
    calendar = feed_quality.build_feed_gap_calendar(
        make_valid_records(spark, rows), day(1), day(4)
    )
    assert values(calendar.filter("direction = 'DL'").drop("direction")) == [
        (day(1), 3, 4.0, "ok"),
        (day(2), 0, 3.5, "missing"),
        (day(3), 2, 3.5, "low"),
        (day(4), 4, 3.0, "high"),
    ]


def test_restatement_keeps_correction_and_distinct_records_without_service_id(spark):
    no_id_row = make_history_row(None, mb=1.0)
    rows = [
        make_history_row(mb=10.0),
        make_history_row(mb=20.0),
        no_id_row,
        no_id_row,
        make_history_row("", mb=2.0),
    ]
    restated = reconciliation.restate_summaries(make_valid_records(spark, rows))
    columns = (
        "published_customers",
        "restated_customers",
        "published_mb",
        "restated_mb",
    )
    assert values(restated, *columns) == [(5, 3, 34 * 24, 23 * 24)]


def test_selects_earliest_hour_when_totals_tie_at_two_decimals(spark):
    volumes = [1.0, 0.504, 0.501, 9.001, 9.004] + [1.0] * 19
    hours = busy_hours.find_busy_hours(
        make_valid_records(spark, [make_history_row(mb=volumes)])
    )
    assert values(hours, "busy_hour", "busy_mb", "quiet_hour", "quiet_mb") == [
        (3, 9.001, 1, 0.504)
    ]


@pytest.mark.parametrize(
    ("peaks", "band"),
    [
        ([999, 1001], 1),
        ([998, 1001], 0),
        ([0, 0, 60_000, 10**6], 4),
        ([5, 5, 10**6], 0),
    ],
)
def test_speed_band_uses_exact_median_per_service(spark, peaks, band):
    records = make_valid_records(
        spark, [make_history_row(peak=float(peak)) for peak in peaks]
    )
    assert values(speeds.count_speed_bands(records), "band", "service_share") == [
        (band, 1.0)
    ]


def test_p95_billing_excludes_top_five_percent_of_samples(spark):
    half_volumes = [450.0, 450.0, 225.0] + [0.0] * 21
    rows = [
        make_history_row(mb=half_volumes),
        make_history_row(mb=half_volumes),
        make_history_row(on=2, mb=0.0),
    ]
    loads = billing.compute_billable_loads(make_valid_records(spark, rows))
    assert values(loads, "samples", "p95_mbit_s", "max_mbit_s") == [(48, 1.0, 2.0)]


def test_top_service_share_is_relative_to_all_services_with_ids(spark):
    rows = [
        make_history_row(service, mb=mb)
        for service, mb in [("b", 2.0), ("a", 2.0), ("c", 4.0), ("", 50.0)]
    ]
    top_services = heavy_services.rank_daily_services(
        make_valid_records(spark, rows), places=2
    )
    assert values(top_services, "place", "service_id", "volume_share") == [
        (1, "c", 0.5),
        (2, "a", 0.25),
    ]


def test_heavy_hitters_exclude_low_volume_services_in_same_bucket(spark):
    rows = [make_history_row(f"light{n}") for n in range(300)]
    rows += [make_history_row("heavy", mb=100.0), make_history_row("heavy", mb=-40.0)]
    heavy_hitters = heavy_services.find_heavy_hitters(
        make_valid_records(spark, rows), share=0.25
    )
    assert values(heavy_hitters, "service_id", "estimated_mb", "week_mb") == [
        ("heavy", 2400.0, 9600.0)
    ]


def test_correction_breaks_stuck_counter_run(spark):
    rows = [make_history_row(on=day_number, mb=2.0) for day_number in range(1, 7)] + [
        make_history_row(on=3, mb=5.0)
    ]
    rows += [
        make_history_row("silent", day_number, mb=0.0) for day_number in range(1, 7)
    ]
    runs = service_faults.find_stuck_counters(make_valid_records(spark, rows))
    assert values(runs) == [("DL", "S1", day(4), day(6), 3, 48.0)]


def test_idle_periods_merge_across_midnight_but_not_missing_days(spark):
    rows = [
        make_history_row(on=1, mb=[1.0] * 20 + [0.0] * 4),
        make_history_row(on=2, mb=0.0),
        make_history_row(on=2, direction="UL", mb=[0.0] * 4 + [1.0] * 15 + [0.0] * 5),
        make_history_row(on=4, mb=[0.0] * 7 + [1.0] * 17),
    ]
    periods = service_faults.find_idle_periods(make_valid_records(spark, rows))
    assert values(periods) == [
        ("S1", datetime(2024, 1, 1, 20), datetime(2024, 1, 2, 4), 8)
    ]


def test_churn_counts_new_retained_reactivated_and_churned_services(spark):
    active_weeks = {"steady": (1, 2, 3), "back": (1, 3), "late": (2, 5)}
    rows = [
        make_history_row(service, 7 * week)
        for service, weeks in active_weeks.items()
        for week in weeks
    ]
    assert values(trends.compute_service_churn(make_valid_records(spark, rows))) == [
        (day(1), 2, 2, 0, 0, 0),
        (day(8), 2, 1, 1, 0, 1),
        (day(15), 2, 0, 1, 1, 1),
        (day(29), 1, 0, 0, 1, 0),
    ]


def test_identical_readings_yield_one_edge_per_id_unless_activity_is_low(spark):
    rows = [
        make_history_row(f"S{n:03d}", mb=[1.0] * 12 + [0.0 if n else -0.0] * 12)
        for n in range(200)
    ]
    rows += [
        make_history_row(service, mb=[1.0] * 11 + [0.0] * 13)
        for service in ("quiet1", "quiet2")
    ]
    edges = aliases.link_equal_readings(make_valid_records(spark, rows))
    assert values(edges.filter("node <> neighbour")) == [
        (f"S{n:03d}", "S000") for n in range(1, 200)
    ]
