"""Test cleansing, drift detection, speed periods, direction inference and the file audit."""

from datetime import datetime

import numpy as np
import pytest

from linetally.models.file_direction import file_direction_check
from linetally.models.speed_periods import find_speed_periods
from linetally.plans.audit import MissingLinesError, audit_files
from linetally.plans.cleansing import cleanse_history
from linetally.plans.delivery import DeliveryRun
from linetally.reports.drift import measure_drift
from tests.compare import values
from tests.feed import (
    DL_NAME,
    day,
    make_dataframe,
    make_history_row,
    make_valid_records,
)
from tests.test_delivery import SiteFixture


def test_cleansing_normalises_values_and_keeps_earliest_duplicate(spark, tmp_path):
    rows = [
        make_history_row("S1", record_id=1, mb=0.0),
        make_history_row("S1", record_id=1, mb=0.0),
        make_history_row(
            "\t'ｓ1' ",
            " 1/1/2024",
            record_id=2,
            mb=-0.0,
            loaded_at=datetime(2024, 1, 1),
        ),
        make_history_row("S1", "2024-01-01", record_id=3),
        make_history_row(None, record_id=4),
        make_history_row('""', record_id=5),
        make_history_row("S1", "30/2/2024", record_id=6),
        make_history_row("S1", record_id=7, peak=None),
    ]
    for _ in range(2):
        cleansed = cleanse_history(
            make_dataframe(spark, "usage_history", rows), str(tmp_path)
        )
    assert values(cleansed.drop("direction")) == [
        (1, "S1", day(1), "duplicate", 2, 0),
        (2, "S1", day(1), "kept", 2, 0),
        (3, "S1", day(1), "kept", 3, 24),
        (4, "", day(1), "kept", 4, 24),
        (5, "", day(1), "kept", 5, 24),
        (6, "S1", None, "undated", None, 24),
        (7, "S1", day(1), "invalid", None, None),
    ]


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    rng = np.random.default_rng(1)
    history_peaks = rng.integers(0, 30, 200)
    new_peaks = rng.integers(10, 35, 40)
    history = make_valid_records(
        spark, [make_history_row(peak=float(peak)) for peak in history_peaks]
    )
    rows = [
        *(make_history_row(peak=float(peak), mb=2.0) for peak in new_peaks),
        make_history_row(direction="UL"),
    ]
    new_records = make_valid_records(spark, rows).withColumnRenamed(
        "file_name", "file_path"
    )
    ks_statistic = max(
        abs(np.mean(new_peaks <= x) - np.mean(history_peaks <= x)) for x in range(35)
    )
    drift = measure_drift(new_records, history)
    assert values(drift, "direction", "history_records", "distance")[:4] == [
        ("DL", 200, 0),
        ("DL", 200, pytest.approx(ks_statistic)),
        ("DL", 200, 1),
        ("UL", 0, None),
    ]


def test_speed_period_requires_min_duration_and_speed_ratio(spark):
    series = {
        "steps": [100] * 7 + [150] * 7 + [900] * 8,
        "slight": [100] * 7 + [149] * 7,
        "brief": [100] * 7 + [900] * 6,
    }
    rows = [
        make_history_row(service, 2 * index + 1, offpeak=float(speed))
        for service, speeds in series.items()
        for index, speed in enumerate(speeds)
    ]
    periods = find_speed_periods(make_valid_records(spark, rows))
    assert values(periods, "service_id", "first_day", "days", "speed_kbps")[1:] == [
        ("slight", day(1), 14, pytest.approx(14900**0.5)),
        ("steps", day(1), 7, pytest.approx(100)),
        ("steps", day(15), 7, pytest.approx(150)),
        ("steps", day(29), 8, pytest.approx(900)),
    ]


def test_infers_direction_from_content_of_larger_files(spark, sample_dir):
    checked_count = 0
    for file in (
        file_direction_check(spark, sample_dir).filter("usable_lines >= 50").collect()
    ):
        expected = "".join(file.file_path.split("/")[-1].split("_")[2:3])[:2].upper()
        if expected in ("UL", "DL"):
            checked_count += 1
            assert (file.content_direction, file.misnamed) == (
                expected,
                file.named_direction != expected,
            )
    assert checked_count > 10


def test_audit_reports_ledger_file_with_missing_lines(spark, tmp_path):
    site = SiteFixture(spark, tmp_path)
    site.land(1, DL_NAME)
    DeliveryRun(*site.arguments).enter_in_ledger("file_count")
    site.land(2, "_B_DL_1.csv")
    site.land(9, "notes.txt", [])
    DeliveryRun(*site.arguments).complete()
    with pytest.raises(MissingLinesError, match=DL_NAME):
        audit_files(*site.arguments, f"{tmp_path}/audit")
    assert [row[1:] for row in values(spark.read.parquet(f"{tmp_path}/audit"))] == [
        ("quarantined", 4, 0, 0, True),
        ("quarantined", 4, 4, 0, True),
        ("unexpected", 1, 0, 0, False),
    ]
