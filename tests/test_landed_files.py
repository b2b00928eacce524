"""Compare the file entry points with a pure-Python reference on sample lines written verbatim."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linetally.plans.delivery import DELIVERY_SUMMARIES_SQL
from linetally.plans.file_jobs import summarise_files, summarise_folder
from linetally.plans.warehouse import delivery_warehouse_run
from linetally.sources.usage_files import scan_usage_files
from linetally.streaming.file_ingest import ingest_new_files, read_ingested_summaries
from tests.compare import assert_matches_sql, values
from tests.feed import write_csv

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
METRIC_COLUMNS = (
    "total_customers",
    "peak_avg_speed",
    "offpeak_max_speed",
    "total_volume_23",
)


def parse_line(path, text):
    tokens = path.split("/")[-1].split("_")
    fields = text.split(",") + [""] * 33
    direction = None if len(tokens) < 3 else "UL" if tokens[2] == "UL" else "DL"
    measures = (fields[7:9] if direction == "UL" else fields[5:7]) + fields[9:33]
    is_valid = direction and all(
        NUMBER_PATTERN.fullmatch(x) and math.isfinite(float(x)) for x in measures
    )
    keys = ("file_path", "direction", "service_id", "usage_date", "measures")
    return dict(
        zip(
            keys,
            (path, direction, *fields[:2], is_valid and list(map(float, measures))),
        )
    )


@pytest.fixture(scope="module")
def landed(sample_dir, tmp_path_factory):
    """Write the sample files verbatim and return their folder and the parsed CSV data lines."""
    folder = tmp_path_factory.mktemp("landed")
    lines_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/usage_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        lines_by_file[row["file_path"]].append(row["line_text"])
    lines = []
    for path, (header, *raw_lines) in lines_by_file.items():
        write_csv(folder / path, raw_lines, header)
        lines += [
            parse_line(path, text)
            for text in raw_lines
            if path.endswith(".csv") and text.strip(" ")
        ]
    return str(folder), lines


def assert_summaries_match_lines(summaries_df, lines, *keys):
    groups = defaultdict(list)
    for line in lines:
        if line["measures"]:
            groups[tuple(line[key] for key in keys)].append(line["measures"])
    rows = values(summaries_df, *keys, *METRIC_COLUMNS)
    assert sorted(row[: len(keys)] for row in rows) == sorted(groups)
    for row in rows:
        peak, offpeak, *_, last_hour = zip(*groups[row[: len(keys)]])
        expected = (len(peak), sum(peak) / len(peak), max(offpeak), sum(last_hour))
        assert row[len(keys) :] == pytest.approx(expected)


def test_scan_returns_every_data_line(spark, landed):
    folder, lines = landed
    keys = ("file_path", "direction", "service_id", "usage_date")
    expected = Counter(tuple(line[key] for key in keys) for line in lines)
    assert Counter(values(scan_usage_files(spark, folder), *keys)) == expected


def test_strict_job_summarises_only_fully_valid_files(spark, landed, tmp_path):
    folder, lines = landed
    invalid_files = {line["file_path"] for line in lines if not line["measures"]}
    result = summarise_files(spark, folder, str(tmp_path))
    assert set(values(result.failures, "file_path")) == invalid_files
    accepted_lines = [line for line in lines if line["file_path"] not in invalid_files]
    assert_summaries_match_lines(
        result.summaries, accepted_lines, "file_path", "usage_date"
    )


def test_lenient_job_summarises_or_rejects_every_line(spark, landed, tmp_path):
    folder, lines = landed
    result = summarise_folder(spark, folder, str(tmp_path))
    assert_summaries_match_lines(result.summaries, lines, "direction", "usage_date")
    assert sum(values(result.rejects, "occurrences")) == sum(
        not line["measures"] for line in lines
    )


def test_ingest_summarises_every_file(spark, landed, tmp_path):
    folder, lines = landed
    ingest_new_files(spark, folder, str(tmp_path))
    summaries_df = read_ingested_summaries(spark, str(tmp_path))
    assert_summaries_match_lines(summaries_df, lines, "file_path", "usage_date")


def test_daily_cycle_loads_archived_delivery_summaries(spark, sample_dir):
    warehouse_df = delivery_warehouse_run(spark, sample_dir)
    assert_matches_sql(
        warehouse_df.drop("line_text"), DELIVERY_SUMMARIES_SQL, sample_dir
    )
