"""Tests for the CLI, using the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from linetally import cli
from linetally.catalog import QUERIES
from tests.compare import values
from tests.feed import (
    DL_NAME,
    UL_NAME,
    make_arrow_table,
    make_csv_line,
    day,
    make_history_row,
    write_csv,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_check_accepts_valid_files_and_reports_duplicates(run, tmp_path, capsys):
    for name in ("A_B_DL_0.csv", "A_B_DL_1.csv"):
        write_csv(tmp_path / name, [make_csv_line()])
    write_csv(tmp_path / "notes.txt", ["not usage"])
    assert run("check", tmp_path) == 0
    assert "|A_B_DL_1.csv|A_B_DL_0.csv|2 " in capsys.readouterr().out


def test_summarise_returns_error_exit_code_for_invalid_file(run, tmp_path, capsys):
    valid_file = write_csv(tmp_path / DL_NAME, [make_csv_line()])
    invalid_file = write_csv(tmp_path / UL_NAME, ["short"])
    assert (
        run(
            "summarise", valid_file, tmp_path / "text", "--run-time", "2024-01-02T11:15"
        )
        == 0
    )
    assert run("summarise", invalid_file, tmp_path / "text") == cli.EXIT_INVALID_INPUT
    (published_file,) = tmp_path.glob(
        "text/run_stamp=202401021115/direction=DL/*/*.txt"
    )
    assert published_file.read_text().startswith(
        "{'USAGE_DATE': '01/01/2024', 'TOTAL_CUSTOMERS': 1,"
    )
    assert run("load-warehouse", tmp_path / "text", tmp_path / "warehouse") == 0
    assert run("table", tmp_path / "warehouse") == 0
    assert DL_NAME in capsys.readouterr().out


@pytest.mark.parametrize("command", ["summarise-folder", "ingest"])
def test_lenient_commands_tolerate_malformed_lines(spark, run, tmp_path, command):
    write_csv(tmp_path / "in" / DL_NAME, [make_csv_line(), "short"])
    assert run(command, tmp_path / "in", tmp_path / "out") == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/out/summaries"), "total_customers"
    ) == [1]


def test_deliver_and_recover(spark, run, tmp_path, capsys):
    write_csv(tmp_path / "landing" / "north" / str(day(2)) / UL_NAME, [make_csv_line()])
    dirs = (tmp_path / name for name in ("landing", "ledger", "out"))
    deliver_args = ("deliver", *dirs, "--site", "north", "--day", day(2))

    assert run(*deliver_args, "--dry-run") == 0
    assert "quarantine" in capsys.readouterr().out
    assert not (tmp_path / "out").exists()

    assert run(*deliver_args) == 0
    assert "file_count" in capsys.readouterr().out
    assert run("recover", tmp_path / "out", tmp_path / "recovered") == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/recovered/summaries"), "direction"
    ) == ["UL"]


def test_backfill_writes_requested_days(spark, run, awkward_dir, tmp_path):
    assert run("backfill", awkward_dir, tmp_path, day(1), day(2)) == 0
    assert set(values(spark.read.parquet(str(tmp_path)), "usage_day")) == {
        day(1),
        day(2),
    }


def test_stream_runs_selected_job(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        make_arrow_table("usage_history", [make_history_row()] * 2),
        tmp_path / "in" / "0.parquet",
    )
    assert run("stream", tmp_path / "in", tmp_path / "out", "--job", "dedup") == 0
    assert spark.read.parquet(f"{tmp_path}/out/records").count() == 1


def test_erase_requires_cleanup_while_stale_partitions_remain(run, tmp_path, capsys):
    rows = [make_history_row(service) for service in ("departed", "departed", "S1")]
    pq.write_table(make_arrow_table("usage_history", rows), tmp_path / "0.parquet")
    write_csv(tmp_path / "landing" / DL_NAME, [make_csv_line("S1")])
    for _ in range(2):
        assert run("store-history", tmp_path / "0.parquet", tmp_path / "history") == 0
    assert (
        run("erase", tmp_path / "history", tmp_path / "landing", day(8))
        == cli.EXIT_CLEANUP_REQUIRED
    )
    report_line, stale_partition_line = capsys.readouterr().out.splitlines()
    assert report_line == "services erased: 1, rows erased: 2"
    assert stale_partition_line.endswith(f"/period={day(1)}")


def test_query_parameters_are_exposed_as_cli_options(spark, run, awkward_dir, tmp_path):
    date_range_args = ("--first-day", day(1), "--last-day", day(3))
    assert (
        run(
            "query",
            "feed_gap_calendar",
            awkward_dir,
            *date_range_args,
            "--output",
            tmp_path / "gaps",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/gaps").count() == 6


def test_help_lists_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
