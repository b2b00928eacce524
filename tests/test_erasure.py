"""Tests for erasing inactive services' PII from the history. All IDs and remarks are synthetic."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from linetally.plans.erasure import CUTOFF, StoredHistory
from linetally.storage.filesystem import Location
from tests.compare import get_file_mtimes, values
from tests.feed import make_file_rows, make_dataframe, make_history_row

EARLY = datetime(2023, 12, 5)
LATE = datetime(2024, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    def add_batches(*batches):
        history = StoredHistory(spark, str(tmp_path))
        for index, rows in enumerate(batches):
            history.add(f"batch-{index}", make_dataframe(spark, "usage_history", rows))
        return history

    return add_batches


@pytest.fixture
def no_lines(spark):
    return make_dataframe(spark, "usage_lines", [])


def find_partitions_with_service(service_id, table_path):
    return {
        str(file.parent)
        for file in table_path.rglob("*.parquet")
        if service_id in pq.ParquetFile(file).read()["service_id"].to_pylist()
    }


def test_erases_pii_only_for_services_inactive_since_cutoff(spark, store):
    inactive = [("gone", EARLY), ("gone", CUTOFF - timedelta(microseconds=1))]
    inactive += [("header", EARLY), ("LANDED", EARLY), (" ", EARLY)]
    retained = [
        ("back", EARLY),
        ("back", CUTOFF),
        ("landed", EARLY),
        ("", EARLY),
        (None, EARLY),
    ]
    history = store(
        [
            make_history_row(
                service_id,
                loaded_at=loaded_at,
                record_id=index,
                unused_3="remark",
                peak=index,
            )
            for index, (service_id, loaded_at) in enumerate(inactive + retained)
        ]
    )
    lines_df = make_dataframe(
        spark,
        "usage_lines",
        make_file_rows("notes.txt", ["landed", " "], header="header,x"),
    )

    assert history.erase_departed(lines_df, CUTOFF) == (4, 5, [])
    assert values(
        history.read(), "peak_dl_kbps", "service_id", "unused_3", "erased"
    ) == [
        *((index, None, None, True) for index in range(5)),
        *(
            (index, service_id, "remark", False)
            for index, (service_id, _) in enumerate(retained, 5)
        ),
    ]


def test_interrupted_erasure_completes_on_retry_without_residual_pii(
    store, no_lines, tmp_path, monkeypatch
):
    def fail_move(*_):
        raise OSError("stopped")

    inactive_row = make_history_row("gone", loaded_at=EARLY)
    history = store(
        [inactive_row, make_history_row("stays", loaded_at=LATE)], [inactive_row]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_move)
        history.erase_departed(no_lines, CUTOFF)
    assert values(history.read(), "service_id") == ["gone", "gone", "stays"]

    assert history.erase_departed(no_lines, CUTOFF) == (1, 2, [])
    assert values(history.read(), "service_id") == [None, None, "stays"]
    assert not find_partitions_with_service("gone", tmp_path)

    mtimes_before = get_file_mtimes(tmp_path)
    assert history.erase_departed(no_lines, CUTOFF) == (0, 0, [])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reports_previous_run_folders_to_remove_without_rewriting_other_weeks(
    spark, store, no_lines, tmp_path
):
    store(
        [
            make_history_row("gone", loaded_at=EARLY),
            make_history_row("stays", loaded_at=LATE),
        ]
    )
    mtimes_before = get_file_mtimes(tmp_path)

    result = StoredHistory(spark, str(tmp_path)).erase_departed(no_lines, CUTOFF)
    assert (
        set(result.folders_to_remove)
        == find_partitions_with_service("gone", tmp_path)
        != set()
    )
    assert len(find_partitions_with_service("stays", tmp_path)) == 1
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
