"""Tests for line parsing and validation. The malformed lines are synthetic."""

import math
import random
import re

import pytest

from linetally.layout import MEASURE_FIELDS, TEXT_FIELDS
from linetally.operators.lines import (
    get_valid_lines,
    validate_lines,
    filter_csv_data_lines,
    filter_data_lines,
    parse_lines,
    get_rejected_lines,
    with_invalid_field_index,
)
from linetally.sources.tables import read_table
from tests.awkward_feed import INVALID_NUMBERS, VALID_NUMBERS
from tests.compare import values
from tests.feed import (
    DL_NAME,
    HEADER,
    UL_NAME,
    make_csv_line,
    make_file_rows,
    make_dataframe,
)


def make_data_lines(spark, file_name, raw_lines):
    return filter_data_lines(
        make_dataframe(spark, "usage_lines", make_file_rows(file_name, raw_lines))
    )


def parse_finite_float(field):
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    ):
        return None
    return float(field) if math.isfinite(float(field)) else None


def test_parses_only_valid_number_formats(spark):
    lines_df = make_data_lines(
        spark,
        DL_NAME,
        [make_csv_line(mb_usage_05=n) for n in VALID_NUMBERS + INVALID_NUMBERS],
    )
    parsed = parse_lines(lines_df).orderBy("line_no").collect()
    assert [row.mb_usage_05 for row in parsed] == [
        *map(float, VALID_NUMBERS),
        *[None] * len(INVALID_NUMBERS),
    ]
    assert {(row.mb_usage_04, row.mb_usage_06) for row in parsed} == {(1.0, 1.0)}


@pytest.mark.parametrize("others", ["", 'd"\t\\#\x00'])
def test_parser_matches_python_reference_on_random_lines(spark, others):
    rng = random.Random(1)

    def make_random_field():
        return "".join(
            rng.choices("0123456789012345..eE+- " + others, k=rng.randint(0, 5))
        )

    raw_lines = [
        ",".join(["x", *(make_random_field() for _ in range(rng.randint(0, 40)))])
        for _ in range(1500)
    ]
    for row in parse_lines(make_data_lines(spark, DL_NAME, raw_lines)).collect():
        fields = row.line_text.split(",") + [""] * 33
        assert [row[name] for name in TEXT_FIELDS] == fields[:5]
        assert [row[name] for name in MEASURE_FIELDS] == [
            parse_finite_float(text) for text in fields[5:33]
        ]


def test_ignores_any_number_of_extra_fields(spark):
    raw_lines = [
        make_csv_line(mb_usage_23=7) + suffix for suffix in (",1", ",e,-", "," * 30_000)
    ]
    raw_lines += [
        make_csv_line(mb_usage_23=7) + "," * count for count in range(20_400, 20_460)
    ]
    valid_df = get_valid_lines(
        validate_lines(make_data_lines(spark, DL_NAME, raw_lines))
    )
    assert values(valid_df, "mb_usage_23") == [7.0] * len(raw_lines)


def test_each_direction_reads_only_its_own_speed_fields(spark):
    raw_lines = [
        make_csv_line("down", speeds=(1, 2, "n/a", "")),
        make_csv_line("up", speeds=("?", "", 3, 4)),
    ]
    for file_name, expected in [
        (DL_NAME, ("down", 1.0, 2.0)),
        (UL_NAME, ("up", 3.0, 4.0)),
    ]:
        valid_df = get_valid_lines(
            validate_lines(make_data_lines(spark, file_name, raw_lines))
        )
        assert values(valid_df, "service_id", "peak_kbps", "offpeak_kbps") == [expected]


def test_rejected_lines_report_reason_and_invalid_field(spark):
    expected = {
        make_csv_line()[:-2]: ("short_line", None),
        "\t": ("short_line", None),
        make_csv_line(mb_usage_23=""): ("bad_number", 32),
        make_csv_line(offpeak_ul_kbps="1e999", mb_usage_00="x"): ("bad_number", 8),
        HEADER: ("bad_number", 7),
    }
    validated_df = validate_lines(
        make_data_lines(
            spark, UL_NAME, [*expected, make_csv_line() + ",junk", "", "  "]
        )
    )
    rejects = with_invalid_field_index(get_rejected_lines(validated_df)).collect()
    assert {row.line_text: (row.reason, row.bad_field) for row in rejects} == expected


def test_rejects_all_lines_without_direction(spark):
    validated_df = validate_lines(
        make_data_lines(spark, "export.csv", [make_csv_line(), "short"])
    )
    assert values(validated_df, "reason") == ["no_direction", "no_direction"]


def test_every_data_line_is_either_accepted_or_rejected(spark, data_dir):
    lines_df = filter_csv_data_lines(read_table(spark, data_dir, "usage_lines"))
    validated_df = validate_lines(lines_df)
    assert (
        get_valid_lines(validated_df).count() + get_rejected_lines(validated_df).count()
        == lines_df.count()
    )
