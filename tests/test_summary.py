"""Test daily summary aggregation and its key-value text format."""

import ast
from datetime import datetime

import pyarrow as pa
import pytest

from linetally.layout import SUMMARY_FIGURES, directional_column_name
from linetally.operators.records import get_valid_records
from linetally.operators.summary import merge_summaries, summarise
from linetally.plans.publishing import (
    export_summary_text,
    preview_summary,
    summary_text_export,
)
from linetally.reports.daily_summary import build_daily_summary
from linetally.sources.summary_text import read_summary_text, write_summary_text
from linetally.sources.tables import read_valid_records
from linetally.streaming.live_summary import DAILY_SUMMARIES_SQL
from tests.compare import assert_same_rows, run_sql, values
from tests.feed import make_dataframe, make_history_row, make_valid_records

GROUP_KEYS = ("direction", "usage_date")


def test_summary_counts_records_and_preserves_raw_dates(spark):
    rows = [
        make_history_row(service, "01/02/2022") for service in ("S1", "S1", "", None)
    ]
    rows += [
        make_history_row(on=raw_date)
        for raw_date in ("1/2/2022", "31/02/2022", "", None)
    ]
    summary = build_daily_summary(
        get_valid_records(make_dataframe(spark, "usage_history", rows)), "DL"
    )
    counts = values(summary, "usage_date", "total_customers")
    assert counts == [("", 2), ("01/02/2022", 4), ("1/2/2022", 1), ("31/02/2022", 1)]


def test_rejects_unknown_direction(spark):
    with pytest.raises(ValueError, match="direction must be one of"):
        build_daily_summary(make_valid_records(spark, []), "dl")


def test_merging_partial_summaries_weights_records_equally(spark, data_dir):
    records = read_valid_records(spark, data_dir)
    merged = merge_summaries(
        summarise(records.repartition(7), *GROUP_KEYS, "service_id"), *GROUP_KEYS
    )
    assert_same_rows(merged.toArrow(), summarise(records, *GROUP_KEYS).toArrow())


def test_weight_column_is_equivalent_to_duplicate_rows(spark, awkward_dir):
    records = read_valid_records(spark, awkward_dir)
    weighted = summarise(
        records.groupBy(*records.columns).count(), *GROUP_KEYS, weight="count"
    )
    assert_same_rows(weighted.toArrow(), summarise(records, *GROUP_KEYS).toArrow())


def test_preview_sorts_valid_dates_first_in_chronological_order(spark):
    rows = [
        make_history_row(on=raw_date)
        for raw_date in ("b", "01/02/2024", "", "31/01/2024", "30/02/2024")
    ]
    summary = build_daily_summary(
        get_valid_records(make_dataframe(spark, "usage_history", rows)), "DL"
    )
    preview = values(preview_summary(summary, 4), "row_no", "usage_date")
    assert preview == [(1, "31/01/2024"), (2, "01/02/2024"), (3, ""), (4, "30/02/2024")]


def test_exported_line_matches_python_dict_repr(spark, tmp_path):
    volumes = [5e6, 0.125] + [0.0] * 22
    rows = [
        make_history_row(direction="UL", peak=800.0, offpeak=100.0, mb=volumes),
        make_history_row(direction="UL", peak=825.0, offpeak=300.0, mb=volumes),
    ]
    expected = {
        "USAGE_DATE": "01/01/2024",
        "TOTAL_CUSTOMERS": 2,
        "PEAK_UL_AVG_SPEED": 812.5,
        "OFFPEAK_UL_AVG_SPEED": 200.0,
        "PEAK_UL_MIN_SPEED": 800.0,
        "PEAK_UL_MAX_SPEED": 825.0,
        "OFFPEAK_UL_MIN_SPEED": 100.0,
        "OFFPEAK_UL_MAX_SPEED": 300.0,
        **{f"TOTAL_VOLUME_{hour:02d}": 2 * mb for hour, mb in enumerate(volumes)},
    }
    exported = export_summary_text(make_valid_records(spark, rows), str(tmp_path))
    assert values(exported, "line_text") == [str(expected)]


def test_exported_lines_parse_as_python_literals_and_match_reference_sql(
    spark, data_dir
):
    rows = []
    for line in summary_text_export(spark, data_dir).collect():
        record = ast.literal_eval(line.line_text)
        expected_keys = [
            directional_column_name(name, line.direction).upper()
            for name in ("usage_date", *SUMMARY_FIGURES)
        ]
        assert list(record) == expected_keys
        assert list(record.values())[:2] == [line.usage_date, line.total_customers]
        rows.append(
            dict(
                zip(
                    (*GROUP_KEYS, *SUMMARY_FIGURES),
                    [line.direction, *record.values()],
                    strict=True,
                )
            )
        )
    assert_same_rows(pa.Table.from_pylist(rows), run_sql(DAILY_SUMMARIES_SQL, data_dir))


def test_summary_text_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    summary = summarise(read_valid_records(spark, awkward_dir), *GROUP_KEYS)
    write_summary_text(summary, str(tmp_path), "202401011115")
    assert values(read_summary_text(spark, str(tmp_path)), *summary.columns) == values(
        summary
    )


def test_reexporting_run_overwrites_only_its_partition(spark, tmp_path):
    for usage_day, run_day in [(1, 2), (2, 3), (5, 3)]:
        records = make_valid_records(spark, [make_history_row(on=usage_day)])
        assert (
            export_summary_text(
                records, str(tmp_path), datetime(2024, 1, run_day)
            ).count()
            == 1
        )
    stored = values(read_summary_text(spark, str(tmp_path)), "run_stamp", "usage_date")
    assert stored == [("202401020000", "01/01/2024"), ("202401030000", "05/01/2024")]


def test_reader_raises_on_malformed_summary_line(spark, tmp_path):
    partition_dir = tmp_path / "run_stamp=202401011115" / "direction=DL"
    partition_dir.mkdir(parents=True)
    # Synthetic line with most of the required keys missing.
    (partition_dir / "part-0.txt").write_text(
        "{'USAGE_DATE': '01/01/2024', 'TOTAL_CUSTOMERS': 2}\n"
    )
    with pytest.raises(Exception, match="not a summary line"):
        read_summary_text(spark, str(tmp_path)).collect()
