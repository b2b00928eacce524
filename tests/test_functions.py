"""Tests for the file name, date and literal column expressions."""

import ast
import re
from datetime import date, datetime
from math import inf

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linetally.functions.dates import (
    date_range,
    parse_day,
    make_run_stamp,
    format_run_stamp,
)
from linetally.functions.literals import (
    float_literal,
    parse_string_literal,
    string_literal,
)
from linetally.functions.paths import parse_direction
from linetally.storage.partitions import create_local_dataframe
from linetally.streaming.landing_watch import next_poll_time

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, data_type, inputs, expression):
    input_df = create_local_dataframe(
        spark, [(value,) for value in inputs], f"x {data_type}"
    )
    return [value for (value,) in input_df.select(expression).collect()]


def test_parse_direction_uses_third_token_of_basename(spark):
    expected = {
        "A_B_UL_1.csv": "UL",
        "my_dir/A_B_UL_1.csv": "UL",
        "A_B_UL": "UL",
        "A_B_DL_1.csv": "DL",
        "A_B_ul_1.csv": "DL",
        "A_B_XX_UL.csv": "DL",
        "A_B_UL.csv": "DL",
        "__": "DL",
        "usage.csv": None,
        "a_b_UL_c/A_UL.csv": None,
        "": None,
    }
    assert evaluate_expression(spark, "string", expected, parse_direction("x")) == list(
        expected.values()
    )


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "29/02/2023",
        "1/2/2024",
        "01/02/2024 ",
        "01/02/2024\n",
        "01/01/0000",
        "",
        None,
    ]
    parsed_dates = evaluate_expression(
        spark, "string", ["29/02/2024", *invalid_dates], parse_day("x")
    )
    assert parsed_dates == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        date_range(date(2024, 1, 2), date(2024, 1, 1))


def test_run_stamp_is_unaffected_by_daylight_saving_gap(spark):
    run_time = datetime(2024, 3, 10, 2, 30, 59)
    assert evaluate_expression(
        spark, "timestamp_ntz", [run_time], format_run_stamp("x")
    ) == ["202403100230"]
    assert make_run_stamp(run_time) == "202403100230"


def test_late_file_is_assigned_to_next_poll(spark):
    arrival_times = [
        datetime(2024, 3, 9),
        datetime(2024, 3, 9, 11, 15),
        datetime(2024, 3, 9, 11, 15, 0, 1),
    ]
    poll_times = evaluate_expression(
        spark, "timestamp_ntz", arrival_times, next_poll_time(col("x"))
    )
    assert poll_times == [datetime(2024, 3, day, 11, 15) for day in (9, 9, 10)]


def test_float_literals(spark):
    expected = {
        1e7: "10000000.0",
        812.5: "812.5",
        0.0: "0.0",
        -100.0: "-100.0",
        0.0001: "0.0001",
        9999999999999998.0: "9999999999999998.0",
        1e16: "1.0e+16",
        2.5e-5: "2.5e-5",
        -inf: "-inf",
    }
    assert evaluate_expression(
        spark, "double", expected, float_literal(col("x"))
    ) == list(expected.values())


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False) | st.floats(1e-4, 1e-2) | st.floats(1, 1e16),
        min_size=200,
    )
)
def test_float_literals_round_trip_exactly(spark, numbers):
    literals = evaluate_expression(spark, "double", numbers, float_literal(col("x")))
    assert [float(literal) for literal in literals] == numbers
    fixed_point_literals = (
        text for number, text in zip(numbers, literals) if 1e-4 <= abs(number) < 1e16
    )
    assert all(
        re.fullmatch(r"-?\d+\.(0|\d*[1-9])", text) for text in fixed_point_literals
    )


@few_examples
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("\\'\nu0")), min_size=100
    )
)
@example(
    ["", "it's", "\\u0041", "\\", "\x00\x85\u2028\r\n", "\U0001f600", "'" * 20_000]
)
def test_string_literals_round_trip_in_python_and_spark(spark, strings):
    literals = evaluate_expression(spark, "string", strings, string_literal(col("x")))
    assert all(len(literal.splitlines()) == 1 for literal in literals)
    assert [ast.literal_eval(literal) for literal in literals] == strings
    assert (
        evaluate_expression(spark, "string", literals, parse_string_literal(col("x")))
        == strings
    )
