"""Test scratch storage and incremental merge tables."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linetally.functions.dates import week_start
from linetally.plans.backfill import backfill, write_daily_summaries
from linetally.plans.current_records import CurrentRecords
from linetally.plans.running_summary import RunningSummary
from linetally.storage.filesystem import Location
from linetally.storage.merge_table import MergeTable, upsert_by_key
from linetally.storage.partitions import create_local_dataframe
from linetally.storage.scratch import (
    SCRATCH_DIR_KEY,
    broadcast_if_small,
    checkpoint_and_release,
    materialise,
    scratch_path,
    temporary_path,
)
from tests.compare import get_file_mtimes, values
from tests.feed import day, make_history_row, make_valid_records

SCHEMA = "usage_day date, total bigint"


def add_up(stored, batch):
    totals = (
        stored.unionByName(batch)
        .groupBy("usage_day")
        .agg(F.sum("total").alias("total"))
    )
    return totals.filter("total <> 0")


@pytest.fixture
def table(spark, tmp_path):
    return MergeTable(spark, str(tmp_path), SCHEMA, period=week_start())


@pytest.fixture
def batch(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA)


def test_scratch_space_uses_directory_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SCRATCH_DIR_KEY, str(tmp_path))
    (tmp_path / "not ours").touch()

    assert all(
        str(tmp_path) in file for file in materialise(session.range(3)).inputFiles()
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with temporary_path(session, "rows") as path:
        session.range(3).write.parquet(path)
        assert get_file_mtimes(tmp_path) != mtimes_before
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rejects_cluster_without_shared_scratch_space():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_KEY):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_broadcasts_only_tables_within_size_threshold(spark):
    stored = materialise(spark.range(10_000))
    assert broadcast_if_small(stored, max_bytes=1000) is stored
    assert broadcast_if_small(stored) is not stored


def test_merge_is_idempotent_per_batch(table, batch):
    assert table.read().isEmpty()
    assert table.merge("first", batch((day(1), 1), (None, 5)), add_up)
    assert table.merge("second", batch((day(1), 2), (None, 5)), add_up)
    assert not table.merge("first", batch((day(1), 1), (None, 5)), add_up)
    assert values(table.read()) == [(None, 10), (day(1), 3)]


def test_merge_rewrites_only_affected_partitions(table, batch):
    table.merge(
        "first", batch((day(1), 1), (day(8), 1), (day(9), 1), (day(15), 1)), add_up
    )
    files_before = set(table.read().inputFiles())
    table.merge("second", batch((day(8), 1), (day(15), -1)), add_up)

    assert values(table.read()) == [(day(1), 1), (day(8), 2), (day(9), 1)]
    unchanged_files = files_before.intersection(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {f"period={day(1)}"}
    superseded = sorted(Path(folder).name for folder in table.superseded_folders())
    assert superseded == [f"period={day(8)}", f"period={day(15)}"]


def test_uncommitted_merge_is_not_visible_to_readers(table, batch, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    table.merge("first", batch((day(1), 1)), add_up)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_commit)
        table.merge("second", batch((day(1), 2)), add_up)
    assert values(table.read()) == [(day(1), 1)]
    assert table.merge("second", batch((day(1), 2)), add_up)
    assert values(table.read()) == [(day(1), 3)]


def test_concurrent_merge_fails_instead_of_overwriting_earlier_commit(table, batch):
    def sum_with_concurrent_merge(stored, batch_df):
        table.merge("quick", batch((day(1), 1)), add_up)
        return add_up(stored, batch_df)

    with pytest.raises(FileExistsError):
        table.merge("slow", batch((day(1), 2)), sum_with_concurrent_merge)
    assert values(table.read()) == [(day(1), 1)]


def test_merge_recovers_from_task_failure_after_writing_rows(table, batch):
    def fail_first_attempt(arrow_batches):
        yield from arrow_batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    def sum_with_task_failure(stored, batch_df):
        return add_up(stored, batch_df).mapInArrow(fail_first_attempt, SCHEMA)

    table.merge(
        "first", batch((day(1), 1), (day(1), 2), (day(8), 4)), sum_with_task_failure
    )
    assert values(table.read()) == [(day(1), 3), (day(8), 4)]


def test_upsert_by_key_updates_and_inserts(table, batch):
    table.merge("first", batch((day(1), 5), (day(2), 5)), upsert_by_key("usage_day"))
    table.merge("second", batch((day(2), 1), (day(3), 1)), upsert_by_key("usage_day"))
    assert values(table.read(), "usage_day", "total") == [
        (day(1), 5),
        (day(2), 1),
        (day(3), 1),
    ]


def test_running_mean_is_weighted_by_record_count(spark, tmp_path):
    summary = RunningSummary(spark, str(tmp_path))
    summary.add("first", make_valid_records(spark, [make_history_row(peak=100.0)] * 3))
    summary.add(
        "late",
        make_valid_records(
            spark, [make_history_row(peak=500.0), make_history_row(on=2, peak=7.0)]
        ),
    )
    metrics = values(summary.read(), "usage_date", "total_customers", "peak_avg_speed")
    assert metrics == [("01/01/2024", 4, 200.0), ("02/01/2024", 1, 7.0)]


def test_upsert_ignores_older_and_invalid_records(spark, tmp_path):
    def make_version(peak, load_day, record_id):
        return make_history_row(
            peak=peak, loaded_at=datetime(2024, 1, load_day), record_id=record_id
        )

    current = CurrentRecords(spark, str(tmp_path))
    current.upsert("first", make_valid_records(spark, [make_version(1.0, 5, 10)]))
    current.upsert(
        "second",
        make_valid_records(
            spark, [make_version(2.0, 5, 11), make_version(None, 9, 12)]
        ),
    )
    current.upsert("third", make_valid_records(spark, [make_version(3.0, 4, 99)]))
    assert values(current.read(), "record_id", "peak_kbps") == [(11, 2.0)]


def test_backfill_preserves_partitions_outside_date_range(spark, tmp_path):
    on_time_rows = [make_history_row(on=day_number) for day_number in (1, 2, 3)]
    write_daily_summaries(make_valid_records(spark, on_time_rows), str(tmp_path))
    first_day_mtimes = get_file_mtimes(tmp_path / f"usage_day={day(1)}")

    for _ in range(2):
        stored = backfill(
            make_valid_records(spark, on_time_rows * 2), str(tmp_path), day(2), day(2)
        )

    daily_counts = values(stored, "usage_day", "backfilled", "total_customers")
    assert daily_counts == [(day(1), False, 1), (day(2), True, 2), (day(3), False, 1)]
    assert get_file_mtimes(tmp_path / f"usage_day={day(1)}") == first_day_mtimes


def test_backfill_clears_partition_with_no_source_records(spark, tmp_path):
    rows = [make_history_row(on=day_number) for day_number in (1, 2, 3)]
    write_daily_summaries(make_valid_records(spark, rows), str(tmp_path))
    stored = backfill(
        make_valid_records(spark, rows[2:]), str(tmp_path), day(2), day(4)
    )
    assert values(stored, "usage_day", "backfilled") == [
        (day(1), False),
        (day(3), True),
    ]


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    counts = checkpoint_and_release(spark.range(10).groupBy(col("id") % 2).count())
    assert values(counts, "count") == [5, 5]
