"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from linetally.operators.lines import get_valid_lines, validate_lines
from linetally.reports.billing import service_monthly_usage
from linetally.reports.daily_summary import (
    dl_daily_summary,
    ul_daily_summary,
    ul_dl_daily_report,
)
from linetally.reports.feed_quality import feed_gap_calendar
from linetally.reports.file_checks import file_validation_report
from linetally.reports.heavy_services import top_services_per_day
from linetally.reports.landing import landing_manifest
from linetally.sources.landing import CapturedLandingArea
from linetally.sources.tables import read_dated_records, read_table
from linetally.sources.usage_files import read_csv_lines
from tests.feed import DL_NAME, make_csv_line, write_csv


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        dl_daily_summary,
        ul_dl_daily_report,
        service_monthly_usage,
        file_validation_report,
    ],
)
def test_simple_aggregations_shuffle_once_and_stay_in_jvm(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert len(re.findall(r"\(\d+\) HashAggregate", plan)) == 2
    assert "Python" not in plan
    assert "unused_4" not in plan


def test_csv_is_parsed_once_when_filtering_on_multiple_fields(
    spark, sample_dir, plan_of
):
    records = get_valid_lines(
        validate_lines(read_table(spark, sample_dir, "usage_lines"))
    )
    assert (
        plan_of(records.filter("peak_kbps > 0 AND mb_usage_03 > 0")).count("from_csv")
        == 1
    )


def test_line_count_prunes_line_text_column(spark, sample_dir, plan_of):
    assert "line_text" not in plan_of(landing_manifest(spark, sample_dir))


def test_date_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(usage_date",
        plan_of(feed_gap_calendar(spark, sample_dir)),
    )


def test_top_services_limits_before_shuffle_and_reuses_exchange(
    spark, sample_dir, plan_of
):
    top_services = top_services_per_day(spark, sample_dir)
    top_services.collect()
    plan = plan_of(top_services)
    assert "row_number(), 10, Partial" in plan
    assert "ReusedExchange" in plan


def test_plan_constraints_do_not_span_multiple_measures(spark, sample_dir):
    """A constraint over all measures makes planning extremely slow once columns are aliased."""
    plan = read_dated_records(spark, sample_dir)._jdf.queryExecution().optimizedPlan()
    constraints = plan.constraints().mkString("\n").splitlines()
    assert max(constraint.count("mb_usage") for constraint in constraints) == 1


def test_usage_files_are_read_without_python_or_shuffle(spark, tmp_path, plan_of):
    write_csv(tmp_path / DL_NAME, [make_csv_line()])
    plan = plan_of(validate_lines(read_csv_lines(spark, str(tmp_path))))
    assert not re.search("Python|Exchange|Union", plan)


def test_file_path_filter_is_pushed_down(spark, sample_dir, plan_of):
    lines = (
        CapturedLandingArea(spark, sample_dir).list_expected().lines(["a.csv", "b.csv"])
    )
    assert "PushedFilters: [In(file_path, [a.csv,b.csv])]" in plan_of(lines)


def test_upload_summary_pushes_down_file_name_filter(spark, sample_dir, plan_of):
    assert "StringContains(file_name,_UL)" in plan_of(
        ul_daily_summary(spark, sample_dir)
    )
