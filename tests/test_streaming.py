"""Test the streaming jobs with late-arriving data, failures and retried batches."""

import gzip
import json
import os
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linetally.sources.tables import stream_table
from linetally.storage.merge_table import MergeTable
from linetally.streaming import dedup, file_ingest
from linetally.streaming.cap_alerts import update_cap_alerts
from linetally.streaming.file_ingest import (
    ingest_new_files,
    read_ingested_valid_records,
    read_ingested_rejected_records,
    read_ingested_summaries,
)
from linetally.streaming.landing_watch import watch_landing
from linetally.streaming.live_summary import update_daily_summary
from linetally.streaming.matching import update_matches
from linetally.streaming.replay import feed, replay_table
from linetally.streaming.runner import run_available_now
from linetally.streaming.spells import update_spells
from tests.compare import get_file_mtimes, values
from tests.feed import (
    DL_NAME,
    UL_NAME,
    make_arrow_table,
    make_csv_line,
    day,
    make_dataframe,
    make_history_row,
    write_csv,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write history rows to the input directory, run a streaming job, and return its result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, *rows):
        if rows:
            pq.write_table(
                make_arrow_table("usage_history", rows),
                input_dir / f"{len(os.listdir(input_dir))}.parquet",
            )
        return job(
            stream_table(spark, str(input_dir), "usage_history"), f"{tmp_path}/out"
        )

    return run


@pytest.fixture
def stop_after(monkeypatch):
    """Run an action, injecting a failure after a write but before the checkpoint commit."""

    def run(target, attr_name, action):
        original = getattr(target, attr_name)

        def write_and_fail(*args, **kwargs):
            original(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(target, attr_name, write_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                action()

    return run


def test_live_summary_counts_retried_batch_once(spark, deliver, stop_after):
    deliver(
        update_daily_summary,
        make_history_row(peak=100.0),
        make_history_row(on=400, peak=7.0),
    )
    stop_after(
        MergeTable,
        "merge",
        lambda: deliver(update_daily_summary, make_history_row(peak=200.0)),
    )
    summary = deliver(update_daily_summary, make_history_row(peak=600.0))
    assert values(summary, "total_customers", "peak_avg_speed") == [
        (1, 7.0),
        (3, 300.0),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_landing_watch_counts_retried_batch_once(spark, tmp_path, stop_after):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    delivery = {
        "delivery": "d",
        "site": "north",
        "due_at": datetime(2024, 1, 1, 11, 15),
    }

    def add_file_and_run(name):
        file_row = {
            "file_path": name,
            "delivery": "d",
            "modified_at": datetime(2024, 1, 1),
        }
        pq.write_table(
            make_arrow_table("landing_files", [file_row]), input_dir / f"{name}.parquet"
        )
        files = stream_table(spark, str(input_dir), "landing_files")
        return watch_landing(
            files, f"{tmp_path}/out", make_dataframe(spark, "deliveries", [delivery])
        )

    stop_after(MergeTable, "merge", lambda: add_file_and_run("first"))
    assert values(add_file_and_run("second"), "files", "decision") == [(2, "process")]


def test_deduplicates_across_runs_without_data_loss_on_retry(deliver, stop_after):
    run = partial(deliver, dedup.pass_on_new_records)
    run(
        make_history_row(mb=0.0), make_history_row(mb=0.0), make_history_row(None, None)
    )
    stop_after(
        dedup,
        "replace_partitions",
        lambda: run(make_history_row(mb=-0.0), make_history_row(mb=2.0)),
    )
    deduplicated = run(
        make_history_row("", ""), make_history_row(mb=2.0, file_name="A_B_DL_again.csv")
    )
    assert values(deduplicated, "service_id", "mb_usage_00") == [
        ("", 1.0),
        ("S1", 0.0),
        ("S1", 2.0),
    ]


def test_matching_waits_for_both_directions_and_aggregates_late_records(deliver):
    def make_row(direction, *time_parts):
        return make_history_row(
            direction=direction, loaded_at=datetime(2024, 3, *time_parts)
        )

    assert deliver(update_matches, make_row("UL", 11, 0, 0, 0, 1)).isEmpty()
    deliver(update_matches, make_row("DL", 30))
    matches = deliver(update_matches, make_row("DL", 10, 0, 0, 0, 2))
    assert values(matches) == [
        ("S1", day(1), 48.0, 24.0, datetime(2024, 3, 11, 0, 0, 0, 1), 86_399)
    ]


def test_late_record_merges_two_activity_periods(deliver, stop_after):
    activity_periods = deliver(
        update_spells,
        make_history_row(on=1),
        make_history_row(on=4),
        make_history_row(on=8),
    )
    assert values(activity_periods, "first_day", "last_day") == [
        (day(1), day(4)),
        (day(8), day(8)),
    ]
    stop_after(
        MergeTable, "merge", lambda: deliver(update_spells, make_history_row(on=5))
    )
    assert values(deliver(update_spells)) == [("S1", day(1), day(8), 4, 96.0)]


def test_late_records_backdate_cap_alert_and_negative_usage_retracts_it(deliver):
    run = partial(deliver, partial(update_cap_alerts, allowance_mb=48))
    alerts = run(
        make_history_row(on=10), make_history_row(on=31), make_history_row(on=32)
    )
    assert values(alerts) == [("S1", day(1), day(31), 48.0)]
    assert values(run(make_history_row(on=3, mb=1.5))) == [
        ("S1", day(1), day(10), 60.0)
    ]
    assert run(make_history_row(on=1, mb=-2.0)).isEmpty()


@pytest.mark.parametrize(
    ("files", "name", "batch_count"),
    [(1, "%d.parquet", 3), (7, "%d.parquet", 3), (7, "[%d].parquet", 3)],
)
def test_replay_delivers_every_row_exactly_once(
    spark, tmp_path, files, name, batch_count
):
    table_dir = tmp_path / "usage_history.parquet"
    table_dir.mkdir()
    rows = [make_history_row(record_id=record_id) for record_id in range(21)]
    for file_index in range(files):
        pq.write_table(
            make_arrow_table("usage_history", rows[file_index::files]),
            table_dir / (name % file_index),
        )
        os.utime(table_dir / (name % file_index), (0, 0))
    batches = []

    def collect_batches(stream, output_path):
        run_available_now(
            stream,
            output_path,
            lambda batch, _: batches.append(values(batch, "record_id")),
        )

    replay_table(spark, str(tmp_path), "usage_history", collect_batches)
    assert [len(batch) for batch in batches] == [21 // batch_count] * batch_count
    assert sorted(sum(batches, [])) == list(range(21))


def test_ingest_processes_each_file_once_with_original_run_timestamp(
    spark, tmp_path, stop_after
):
    def ingest(run_day):
        ingest_new_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", datetime(2024, 1, run_day)
        )

    write_csv(
        tmp_path / "in" / "a" / DL_NAME, [make_csv_line(), make_csv_line(), "short"]
    )
    stop_after(file_ingest, "replace_partitions", lambda: ingest(1))
    late_file = write_csv(tmp_path / "in" / "b" / UL_NAME, [make_csv_line()])
    os.utime(late_file, (1e9, 1e9))
    ingest(2)

    summaries = read_ingested_summaries(spark, f"{tmp_path}/out")
    assert values(summaries, "file_path", "total_customers") == [
        (f"a/{DL_NAME}", 2),
        (f"b/{UL_NAME}", 1),
    ]
    records = values(
        read_ingested_valid_records(spark, f"{tmp_path}/out"), "run_stamp", "direction"
    )
    assert records == [
        ("202401010000", "DL"),
        ("202401010000", "DL"),
        ("202401020000", "UL"),
    ]
    assert values(
        read_ingested_rejected_records(spark, f"{tmp_path}/out"), "line_text"
    ) == ["short"]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    ingest(3)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_glob_characters_in_file_name_do_not_duplicate_batch(spark, tmp_path):
    for name in (DL_NAME, "A_B_DL_[1].csv"):
        write_csv(tmp_path / "in" / name, [make_csv_line()])
    ingest_new_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert values(
        read_ingested_summaries(spark, f"{tmp_path}/out"), "total_customers"
    ) == [1, 1]


def test_only_file_with_glob_characters_gets_separate_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for record_id, name in enumerate(["x[1]", "a", "b"]):
        arrow_table = make_arrow_table(
            "usage_history", [make_history_row(record_id=record_id)]
        )
        pq.write_table(arrow_table, tmp_path / "in" / f"{name}.parquet")
    batches = []

    def collect_batches(stream, output_path):
        run_available_now(
            stream,
            output_path,
            lambda batch, _: batches.append(values(batch, "record_id")),
        )

    feed(spark, f"{tmp_path}/in", "usage_history", collect_batches, f"{tmp_path}/out")
    assert batches == [[0], [1, 2]]


def test_ingest_reads_hidden_files_once_and_keeps_late_uncompressed_file_separate(
    spark, tmp_path
):
    def ingest():
        ingest_new_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        summaries = read_ingested_summaries(spark, f"{tmp_path}/out")
        return values(summaries, "file_path", "total_customers")

    content = write_csv(tmp_path / "in" / "_B_DL_1.csv", [make_csv_line()]).read_bytes()
    (tmp_path / "in" / f"{DL_NAME}.gz").write_bytes(gzip.compress(content))
    assert ingest() == [(DL_NAME, 1), ("_B_DL_1.csv", 1)]
    write_csv(tmp_path / "in" / DL_NAME, [make_csv_line()] * 2)
    assert ingest() == [(DL_NAME, 2), (f"{DL_NAME}.gz", 1), ("_B_DL_1.csv", 1)]


def test_batch_skips_unaffected_activity_periods_and_expires_old_batch_ids(
    deliver, tmp_path
):
    files_before = deliver(
        update_spells, make_history_row("gone", 1), make_history_row(on=28)
    ).inputFiles()
    activity_periods = deliver(update_spells, make_history_row(on=31))
    assert values(activity_periods, "first_day", "last_day") == [
        (day(1), day(1)),
        (day(28), day(31)),
    ]
    (unchanged_file,) = set(files_before).intersection(activity_periods.inputFiles())
    assert f"period={day(1)}" in unchanged_file
    latest_manifest = max((tmp_path / "out" / "versions").glob("*.json"))
    assert json.loads(latest_manifest.read_text())["batches"] == ["stream-1"]
