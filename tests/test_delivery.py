"""Tests for delivery runs and their validation checks against an on-disk landing folder."""

import gzip

import pytest

from linetally.plans.delivery import (
    DeliveryRun,
    read_delivered_text,
    read_ledger,
    read_output,
    run_deliveries,
)
from linetally.plans.recovery import replay_quarantine
from linetally.plans.warehouse import load_deliveries, run_daily_cycle
from linetally.reports.landing import dry_run, build_landing_manifest
from linetally.sources.landing import LandingFolder, daily_deliveries
from linetally.storage.filesystem import Location
from tests.compare import get_file_mtimes, values
from tests.feed import DL_NAME, HEADER, UL_NAME, make_csv_line, day, write_csv

LINES = [make_csv_line("S1"), "", make_csv_line("S2", "02/01/2024")]


class SiteFixture:
    """Landing folder, ledger and output for one site with deliveries expected on days 1 to 7."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        (root / "landing").mkdir(parents=True)
        self.area = LandingFolder(
            f"{root}/landing", daily_deliveries(spark, ["north"], day(1), day(7))
        )
        self.arguments = (self.area, f"{root}/ledger", f"{root}/out")

    def land(self, day_num, file_name, lines=tuple(LINES)):
        return write_csv(
            self.root / "landing" / "north" / str(day(day_num)) / file_name, lines
        )

    def run(self):
        report = run_deliveries(*self.arguments).collect()
        return {
            int(row.delivery[-1]): tuple(row)[2:]
            for row in report
            if row.outcome != "skipped"
        }

    def read(self, table):
        if table == "ledger":
            return read_ledger(self.spark, f"{self.root}/ledger")
        return read_output(self.spark, f"{self.root}/out", table)


@pytest.fixture
def site(spark, tmp_path):
    return SiteFixture(spark, tmp_path)


def test_reports_expected_outcome_for_each_delivery(site):
    for day_num in range(1, 7):
        site.land(day_num, UL_NAME)
    site.land(1, DL_NAME)
    site.land(3, "A_B_UL_1.csv")
    site.land(4, "FULL_B_DL_0.csv")
    site.land(5, DL_NAME, [*LINES, "short"])
    (site.land(6, DL_NAME).parent / "_READY").touch()
    landing_mtimes = get_file_mtimes(site.root / "landing")

    assert site.run() == {
        1: (2, "archived", 4, 8),
        2: (1, "file_count", 0, 4),
        3: (2, "unpaired", 0, 8),
        4: (2, "unpaired", 0, 8),
        5: (2, "failed", 0, 0),
        6: (3, "file_count", 0, 8),
    }
    assert set(values(site.read("summaries"), "run_stamp")) == {"202401011115"}
    archived = values(site.read("archive"), "file_path", "line_no", "line_text")
    assert [text for _, _, text in archived] == [HEADER, *LINES] * 2
    assert site.read("ledger").count() == 10
    assert get_file_mtimes(site.root / "landing") == landing_mtimes

    mtimes_before = get_file_mtimes(site.root)
    assert site.run() == {5: (2, "failed", 0, 0)}
    assert get_file_mtimes(site.root) == mtimes_before

    site.land(5, DL_NAME)
    assert site.run() == {5: (2, "archived", 4, 8)}


@pytest.mark.parametrize("steps_taken", [1, 3, 4])
def test_interrupted_run_restarts_without_duplicate_writes(site, steps_taken):
    for day_num, file_name in [(1, UL_NAME), (1, DL_NAME), (2, UL_NAME)]:
        site.land(day_num, file_name)
    interrupted_run = DeliveryRun(*site.arguments)
    steps = [
        lambda: interrupted_run.publish_summaries("UL"),
        lambda: interrupted_run.publish_summaries("DL"),
        interrupted_run.archive,
        interrupted_run.quarantine,
    ]
    for step in steps[:steps_taken]:
        step()
    assert site.read("ledger").isEmpty()

    assert site.run() == {1: (2, "archived", 4, 8), 2: (1, "file_count", 0, 4)}
    counts = [
        site.read(table).count()
        for table in ("summaries", "archive", "quarantine", "ledger")
    ]
    assert counts == [4, 8, 4, 3]


def test_file_arriving_mid_run_is_deferred_and_recoverable(site):
    site.land(1, UL_NAME)
    run = DeliveryRun(*site.arguments)
    site.land(1, DL_NAME)
    run.complete()
    assert site.read("ledger").count() == 1

    assert site.run() == {1: (1, "file_count", 0, 4)}
    recovered_df = replay_quarantine(site.read("quarantine"), f"{site.root}/recovered")
    assert values(recovered_df, "direction") == ["DL", "DL", "UL", "UL"]


def test_recovery_aggregates_shards_and_deduplicates_files(site):
    first_shard = [
        make_csv_line("S1"),
        make_csv_line("S1"),
        make_csv_line("S2"),
        "short",
    ]
    site.land(1, "A_B_DL_0.csv", first_shard)
    site.land(1, "A_B_DL_again.csv", first_shard)
    site.land(1, "A_B_DL_1.csv", [make_csv_line("S1"), make_csv_line("S3")])
    site.run()
    output_mtimes = get_file_mtimes(site.root / "out")

    recovered_df = replay_quarantine(site.read("quarantine"), f"{site.root}/recovered")

    assert values(recovered_df, "total_customers", "total_volume_00") == [(4, 4.0)]
    rejects_df = site.spark.read.parquet(f"{site.root}/recovered/rejects")
    assert values(rejects_df, "line_text", "reason") == [("short", "short_line")]
    assert get_file_mtimes(site.root / "out") == output_mtimes


def test_delivers_compressed_and_multipart_files_with_glob_characters(site):
    part_file = site.land(1, "A[1]_{B}_UL_*.csv/part-0", LINES[:1])
    site.land(1, "A[1]_{B}_UL_*.csv/part-1", LINES[1:])
    (part_file.parents[1] / f"{DL_NAME}.gz").write_bytes(
        gzip.compress(part_file.read_bytes())
    )
    assert site.run() == {1: (2, "archived", 3, 7)}


def test_delivery_with_file_and_compressed_copy_fails_validation(site):
    for file_name in (UL_NAME, DL_NAME, f"{DL_NAME}.gz"):
        site.land(1, file_name)
    decisions_df = dry_run(site.area, site.read("ledger")).filter("pending_files > 0")
    assert values(decisions_df, "pending_files", "decision") == [(3, "quarantine")]


def test_hidden_files_are_archived_and_quarantined_like_regular_files(site):
    site.land(1, ".A_B_UL_0.csv")
    site.land(1, "_B_DL_1.csv")
    site.land(2, "_B_DL_1.csv")
    csv_file = site.land(3, DL_NAME)
    csv_file.with_name(f"{DL_NAME}.gz").write_bytes(
        gzip.compress(csv_file.read_bytes())
    )
    assert site.run() == {
        1: (2, "archived", 4, 8),
        2: (1, "file_count", 0, 4),
        3: (2, "unpaired", 0, 8),
    }


def test_delivery_modified_mid_run_stays_pending_and_unpublished(site):
    for day_num in (1, 2, 3):
        site.land(day_num, UL_NAME)
        site.land(day_num, DL_NAME)
    run = DeliveryRun(*site.arguments)
    run.publish_summaries("UL", "DL")
    site.land(1, DL_NAME, ["junk"])
    run.archive()
    site.land(2, DL_NAME, ["junk"])
    run.enter_in_ledger("archived")

    outcomes = [outcome for _, outcome in values(run.report(), "delivery", "outcome")]
    assert outcomes[:3] == ["changed", "changed", "archived"]
    text_df = read_delivered_text(site.spark, f"{site.root}/out")
    for df in (text_df, *map(site.read, ("summaries", "archive", "ledger"))):
        assert set(values(df, "run_stamp")) == {"202401031115"}


def test_run_lists_only_expected_folders_once(site, monkeypatch):
    site.land(9, UL_NAME)
    listed_paths, list_files = [], Location.files
    monkeypatch.setattr(
        Location,
        "files",
        lambda location: listed_paths.append(str(location)) or list_files(location),
    )
    DeliveryRun(*site.arguments).complete()
    assert sorted(path[-10:] for path in listed_paths) == [
        str(day(day_num)) for day_num in range(1, 8)
    ]


def test_warehouse_load_is_idempotent_and_removes_retracted_rows(site):
    def run_cycle():
        return run_daily_cycle(*site.arguments, f"{site.root}/warehouse")

    for day_num in (1, 2):
        site.land(day_num, UL_NAME)
        site.land(day_num, DL_NAME)
    DeliveryRun(*site.arguments).publish_summaries("UL")
    assert (
        load_deliveries(
            site.spark, f"{site.root}/out", f"{site.root}/warehouse"
        ).count()
        == 4
    )
    site.land(2, DL_NAME, ["junk"])

    loaded = values(run_cycle().drop("line_text"))
    assert loaded == values(site.read("summaries"))
    assert [row[0] for row in loaded] == [f"north/{day(1)}"] * 4
    mtimes_before = get_file_mtimes(site.root)
    run_cycle()
    assert get_file_mtimes(site.root) == mtimes_before


def test_landing_manifest_includes_empty_and_hidden_files(site):
    (site.land(1, UL_NAME).parent / "_READY").touch()
    site.land(9, "notes.txt", [])
    manifest = values(
        build_landing_manifest(site.area),
        "file_name",
        "direction",
        "line_count",
        "is_late",
    )
    assert manifest == [
        (UL_NAME, "UL", 4, True),
        ("_READY", None, 0, True),
        ("notes.txt", None, 1, None),
    ]
