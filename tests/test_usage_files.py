"""Tests for reading usage files from disk."""

import bz2
import gzip

from linetally.sources.usage_files import read_csv_lines, read_lines, scan_usage_files
from tests.compare import values
from tests.feed import DL_NAME, HEADER, UL_NAME, make_csv_line, write_csv

LINES = [
    make_csv_line("S1"),
    make_csv_line('"S2', mb_usage_00="n/a"),
    "short",
    make_csv_line("S1"),
]


def test_crlf_compressed_and_multipart_files_yield_same_rows(spark, tmp_path):
    content = write_csv(tmp_path / "plain" / DL_NAME, LINES).read_bytes()
    write_csv(tmp_path / "crlf" / DL_NAME, LINES, line_end="\r\n")
    write_csv(tmp_path / "parts" / DL_NAME / "part-00000", LINES[:1])
    write_csv(
        tmp_path / "parts" / DL_NAME / "part-00001", LINES[1:], header="other,names"
    )
    for extension, codec in [("gz", gzip), ("bz2", bz2)]:
        (tmp_path / extension).mkdir()
        (tmp_path / extension / f"{DL_NAME}.{extension}").write_bytes(
            codec.compress(content)
        )

    expected = values(scan_usage_files(spark, str(tmp_path / "plain")))
    assert [row[:3] for row in expected] == [
        (DL_NAME, "DL", service_id) for service_id in ('"S2', "S1", "S1", "short")
    ]
    for folder in ("crlf", "parts", "gz", "bz2"):
        assert values(scan_usage_files(spark, str(tmp_path / folder))) == expected


def test_first_line_is_always_skipped_as_header(spark, tmp_path):
    write_csv(tmp_path / "A_B_DL_blank.csv", [make_csv_line("kept")], header="")
    write_csv(
        tmp_path / "A_B_DL_headless.csv",
        [make_csv_line("kept too")],
        header=make_csv_line("lost"),
    )
    write_csv(tmp_path / "A_B_DL_nothing.csv", [])
    write_csv(tmp_path / "A_B_DL_0.csv.tmp", [make_csv_line("not csv")])
    assert values(scan_usage_files(spark, str(tmp_path)), "service_id") == [
        "kept",
        "kept too",
    ]


def test_preserves_line_order_across_splits_and_batches(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    lines_by_file = {
        f"{line_count}.csv": [f"line {n}" if n % 3 else "" for n in range(line_count)]
        for line_count in (0, 6, 13, 900)
    }
    lines_by_file["blank.csv"] = [""] * 1200 + ["a\rb"]
    for name, lines in lines_by_file.items():
        write_csv(tmp_path / name, lines, header="")

    rows = values(read_lines(spark, [str(tmp_path)], str(tmp_path)))
    assert len({row[:2] for row in rows}) == len(rows)
    assert sorted(name for name, line_no, _ in rows if line_no <= 1) == sorted(
        lines_by_file
    )
    for name, lines in lines_by_file.items():
        assert [text for path, _, text in rows if path == name] == ["", *lines]


def test_small_files_share_partitions_and_headers_are_skipped_per_file(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    names = [f"A_B_DL_{number:04d}.csv" for number in range(5 * parallelism)]
    for name in names:
        write_csv(tmp_path / name, ["first", "second"])
    lines_df = read_csv_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() == parallelism
    expected_lines = [(2, "first"), (3, "second")]
    assert values(lines_df) == [
        (name, *line) for name in names for line in expected_lines
    ]


def test_preserves_special_characters_in_paths(spark, tmp_path):
    name = "a b+c%20/x y_+_UL_100%.csv"
    write_csv(tmp_path / "in box" / name, LINES[:1])
    scanned_df = scan_usage_files(spark, f"{tmp_path}/in box/")
    assert values(scanned_df, "file_path", "direction") == [(name, "UL")]


def test_path_and_direction_match_for_directory_glob_and_file_inputs(spark, tmp_path):
    def get_paths_and_directions(path):
        return values(scan_usage_files(spark, str(path)), "file_path", "direction")

    for name in (DL_NAME, UL_NAME):
        write_csv(tmp_path / name, [HEADER])
    assert get_paths_and_directions(tmp_path) == [(DL_NAME, "DL"), (UL_NAME, "UL")]
    assert get_paths_and_directions(tmp_path / "AAA1_*") == [
        (DL_NAME, "DL"),
        (UL_NAME, "UL"),
    ]
    assert get_paths_and_directions(tmp_path / UL_NAME) == [(UL_NAME, "UL")]


def test_direction_filter_prunes_files_before_reading(spark, tmp_path):
    write_csv(tmp_path / DL_NAME, LINES)
    # Deliberately invalid gzip: opening this file would fail the job.
    (tmp_path / f"{UL_NAME}.gz").write_bytes(b"not gzip")
    assert read_csv_lines(spark, str(tmp_path), "DL").count() == len(LINES)


def test_hidden_files_are_read_once_for_directory_glob_and_file_inputs(spark, tmp_path):
    write_csv(tmp_path / "_B_DL_1.csv", LINES[:1])
    write_csv(tmp_path / "_B_DL_2.csv" / "part-0", LINES[:1])
    for path, file_numbers in [
        ("", "12"),
        ("*", "12"),
        ("_B_DL_1.csv", "1"),
        ("_B_DL_2.csv", "2"),
    ]:
        lines_df = read_csv_lines(spark, f"{tmp_path}/{path}")
        assert values(lines_df, "file_path") == [
            f"_B_DL_{number}.csv" for number in file_numbers
        ]
        assert lines_df.sparkSession is spark
