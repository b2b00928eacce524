"""End-to-end tests for the strict and lenient jobs, from input files to published summaries."""

import ast
import gzip
from datetime import datetime

import pytest

from linetally.layout import SPEED_EXTREMES, SPEED_MEANS
from linetally.plans.file_jobs import summarise_files, summarise_folder
from linetally.plans.publishing import export_summary_text
from linetally.plans.warehouse import load_warehouse, read_published
from linetally.sources.summary_text import read_summary_text
from tests.compare import values
from tests.feed import (
    DL_NAME,
    UL_NAME,
    make_csv_line,
    day,
    make_history_row,
    make_valid_records,
    write_csv,
)

RUN_TIME = datetime(2024, 1, 2, 11, 15)


def make_increasing_volumes(factor):
    return [factor * (hour + 1) for hour in range(24)]


def test_upload_and_download_jobs_publish_expected_metrics_to_shared_output(
    spark, tmp_path
):
    lines = [
        make_csv_line(
            "S1", "21/01/2022", (4000, 3000, 400, 300), make_increasing_volumes(1)
        ),
        make_csv_line(
            "S2", "21/01/2022", (2000, 1000, 200, 100), make_increasing_volumes(2)
        ),
        make_csv_line(
            "S1", "21/01/2022", (3000, 500, 900, 50), make_increasing_volumes(0.5)
        ),
        make_csv_line(
            "S3", "22/01/2022", (1000, 800, 100, 80), make_increasing_volumes(0.25)
        ),
    ]
    for file_name in (UL_NAME, DL_NAME):
        write_csv(tmp_path / "in" / file_name, lines)
    for direction in ("UL", "DL"):
        summarise_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", direction, RUN_TIME)

    metric_columns = (
        "total_customers",
        *SPEED_MEANS,
        *SPEED_EXTREMES,
        "total_volume_00",
        "total_volume_23",
    )
    published_df = read_summary_text(spark, f"{tmp_path}/out", "file_path")
    assert values(published_df, "direction", "usage_date", *metric_columns) == [
        ("DL", "21/01/2022", 3, 3000, 1500, 2000, 4000, 500, 3000, 3.5, 84),
        ("DL", "22/01/2022", 1, 1000, 800, 1000, 1000, 800, 800, 0.25, 6),
        ("UL", "21/01/2022", 3, 500, 150, 200, 900, 50, 300, 3.5, 84),
        ("UL", "22/01/2022", 1, 100, 80, 100, 100, 80, 80, 0.25, 6),
    ]


def test_daily_summary_is_published_in_expected_format(spark, tmp_path):
    measures = [(479, 224, 51, 48), (4425, 4749, 51, 48), (2825, 2276, 53.18, 48.08)]
    measures += [(2826, 2283, 51, 48)] * 17
    lines = [
        make_csv_line("S1", "21/01/2022", (peak, offpeak, "", ""), volumes + [0] * 22)
        for peak, offpeak, *volumes in measures
    ]
    summarise_files(spark, str(write_csv(tmp_path / DL_NAME, lines)), f"{tmp_path}/out")

    (output_file,) = tmp_path.glob(f"out/*/direction=DL/file_path={DL_NAME}/*.txt")
    assert output_file.read_text().startswith(
        "{'USAGE_DATE': '21/01/2022', 'TOTAL_CUSTOMERS': 20, 'PEAK_DL_AVG_SPEED': 2788.55, "
    )
    assert list(ast.literal_eval(output_file.read_text()).values())[
        3:10
    ] == pytest.approx(
        [2303.0, 479.0, 4425.0, 224.0, 4749.0, 1022.18, 960.08], rel=1e-12
    )


def test_strict_job_reports_invalid_files_and_publishes_only_valid_files(
    spark, tmp_path, caplog
):
    write_csv(tmp_path / "in" / "A_B_DL_good.csv", [make_csv_line()])
    write_csv(tmp_path / "in" / "A_B_DL_same.csv", [make_csv_line()])
    write_csv(
        tmp_path / "in" / "A_B_DL_bad.csv",
        [make_csv_line(), make_csv_line("S2", "other", mb="n/a")],
    )
    write_csv(tmp_path / "in" / "export.csv", [make_csv_line(), make_csv_line()])

    result = summarise_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", "DL")

    assert values(result.failures) == [
        ("A_B_DL_bad.csv", "bad_number", 1),
        ("export.csv", "no_direction", 2),
    ]
    assert "A_B_DL_bad.csv failed" in caplog.text
    published_df = read_summary_text(spark, f"{tmp_path}/out", "file_path")
    assert values(published_df, "file_path") == ["A_B_DL_good.csv", "A_B_DL_same.csv"]


def test_lenient_job_writes_invalid_lines_to_rejects(spark, tmp_path):
    write_csv(tmp_path / "in" / "a" / DL_NAME, [make_csv_line(), "short", "short"])
    write_csv(tmp_path / "in" / "b" / DL_NAME, [make_csv_line()])
    write_csv(tmp_path / "in" / UL_NAME, [make_csv_line()])

    for _ in range(2):
        summarise_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", RUN_TIME)

    summaries_df = spark.read.parquet(f"{tmp_path}/out/summaries")
    assert values(summaries_df, "direction", "total_customers") == [
        ("DL", 2),
        ("UL", 1),
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/out/rejects").drop("run_stamp")
    assert values(rejects_df) == [(f"a/{DL_NAME}", "short", "short_line", 2)]


def test_warehouse_loads_latest_run_per_file(spark, tmp_path):
    for run_day, lines in [
        (2, [make_csv_line()]),
        (3, [make_csv_line(), make_csv_line(), make_csv_line(usage_date="?")]),
    ]:
        write_csv(tmp_path / "in" / UL_NAME, lines)
        summarise_files(
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/text",
            run_time=datetime(2024, 1, run_day),
        )
        warehouse_df = load_warehouse(
            read_published(spark, f"{tmp_path}/text"), f"{tmp_path}/warehouse"
        )
    loaded = values(
        warehouse_df,
        "file_name",
        "usage_date",
        "usage_day",
        "total_customers",
        "peak_avg_speed",
    )
    assert loaded == [
        (UL_NAME, "01/01/2024", day(1), 2, 400),
        (UL_NAME, "?", None, 1, 400),
    ]


def test_hidden_files_compressed_copies_and_long_paths_are_summarised_separately(
    spark, tmp_path
):
    paths = [
        ".A_B_DL_2.csv",
        "a/_B_DL_1.csv",
        f"{'long/' * 50}{'é' * 20}{DL_NAME}",
        f"x/{DL_NAME}",
    ]
    for path in paths:
        content = write_csv(tmp_path / "in" / path, [make_csv_line()]).read_bytes()
    (tmp_path / "in" / f"x/{DL_NAME}.gz").write_bytes(gzip.compress(content))
    write_csv(tmp_path / "in" / "y" / "_B_DL_3.csv" / "part-0", [make_csv_line()])
    write_csv(tmp_path / "in" / "_temporary" / "_B_DL_4.csv", [make_csv_line()])

    summarise_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", "DL")

    published_df = read_summary_text(spark, f"{tmp_path}/out", "file_path")
    expected = [*paths, f"x/{DL_NAME}.gz", "y/_B_DL_3.csv"]
    assert values(published_df, "file_path", "total_customers") == [
        (path, 1) for path in expected
    ]


def test_rerun_removes_stale_summaries_only_for_its_input_files(spark, tmp_path):
    def run_job(folder, direction=None):
        summarise_files(
            spark, f"{tmp_path}/{folder}", f"{tmp_path}/out", direction, RUN_TIME
        )

    for path in (
        "in/a/A_B_DL_0.csv",
        "in/A_B_DL_1.csv",
        f"in/{UL_NAME}",
        f"other/{DL_NAME}",
    ):
        write_csv(tmp_path / path, [make_csv_line()])
    run_job("in")
    run_job("other")
    write_csv(tmp_path / "in/a/A_B_DL_0.csv", ["short"])
    (tmp_path / "in/A_B_DL_1.csv").write_bytes(b"")
    run_job("in", "DL")
    published_df = read_summary_text(spark, f"{tmp_path}/out", "file_path")
    assert values(published_df, "file_path") == [DL_NAME, UL_NAME]


def test_lenient_job_rerun_clears_rejects_for_repaired_lines(spark, tmp_path):
    for second_line in ("short", make_csv_line()):
        write_csv(tmp_path / "in" / DL_NAME, [make_csv_line(), second_line])
        summarise_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", RUN_TIME)
    assert values(
        spark.read.parquet(f"{tmp_path}/out/summaries"), "total_customers"
    ) == [2]
    assert spark.read.parquet(f"{tmp_path}/out/rejects").isEmpty()


def test_reexport_overwrites_entire_run_and_preserves_other_runs(spark, tmp_path):
    records_df = make_valid_records(
        spark, [make_history_row(), make_history_row(direction="UL")]
    )
    for run_time in (datetime(2024, 1, 1), RUN_TIME):
        export_summary_text(records_df, str(tmp_path), run_time)
    reexported_df = export_summary_text(
        records_df.filter("direction = 'DL'"), str(tmp_path), RUN_TIME
    )
    assert values(reexported_df, "direction") == ["DL"]
    assert read_summary_text(spark, str(tmp_path)).count() == 3
