"""Parse and validate the lines of usage files.

*Lines* are rows of ``file_path``, ``line_no`` and ``line_text``, whether they are read directly
from files, from a captured table or from the archive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    get,
    ltrim,
    octet_length,
    regexp_replace,
    split,
    substring_index,
    when,
)

from linetally.functions.numbers import all_finite
from linetally.functions.paths import DIRECTION_SQL, parse_direction, is_csv
from linetally.layout import (
    DIRECTIONS,
    FIELDS,
    MEASURE_FIELDS,
    RECORD_MEASURES,
    RECORD_SPEEDS,
    TEXT_FIELDS,
    VOLUME_FIELDS,
    directional_column_name,
    doubles_schema,
)
from linetally.operators.columns import inline_struct, with_columns_barrier
from linetally.operators.records import with_direction_speeds

REJECT_COLUMNS = ("file_path", "line_text", "reason")

# Java's regex engine matches a character class without ranges in a single lookup.
_ONLY_DECIMAL_CHARACTERS = r"^[-+0123456789.eE ,]*\z"
_FIELD_WITH_OTHER_CHARACTERS = r"(?<![^,])[-+0-9.eE ]*+[^,]++"
# The CSV parser ignores extra fields unless a line exceeds this field count.
_PARSER_MAX_FIELDS = 20_480


def is_header() -> Column:
    """Return whether a line is its file's header (the first line), which is always skipped."""
    return col("line_no") <= 1


def is_blank() -> Column:
    """Return whether a line is empty or contains only spaces."""
    return ltrim("line_text") == ""


def has_more_fields_than(count: int) -> Column:
    """Return whether a line has more than ``count`` fields."""
    return substring_index("line_text", ",", count) != col("line_text")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.filter(~is_header() & ~is_blank())


def filter_csv_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of ``.csv`` files."""
    return filter_data_lines(lines.filter(is_csv("file_path")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the file's ``direction`` and the 33 typed fields to every line.

    Lines are split on every comma with no quote handling, and extra fields are dropped. Missing
    text fields become empty strings. A measure is null unless it is a finite decimal number.
    """
    measure_exprs = (
        f"if(abs({field}) < double('inf'), {field}, NULL) AS {field}"
        for field in MEASURE_FIELDS
    )
    return _with_parsed_fields(lines).selectExpr(
        *lines.columns, "direction", *TEXT_FIELDS, *measure_exprs
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into records and add a rejection ``reason``.

    The reason is null for valid records, otherwise the first match among ``no_direction``,
    ``short_line`` and ``bad_number``. The opposite direction's speeds are not validated.
    """
    reason = (
        when(col("direction").isNull(), "no_direction")
        .when(all_finite(RECORD_MEASURES), None)
        .when(has_more_fields_than(len(FIELDS) - 1), "bad_number")
        .otherwise("short_line")
    )
    return with_columns_barrier(
        with_direction_speeds(_with_parsed_fields(lines)), reason=reason
    )


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_df.filter(col("reason").isNull())


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def with_invalid_field_index(rejects: DataFrame) -> DataFrame:
    """Add the zero-based index of the first invalid measure to lines rejected as ``bad_number``."""
    speed_cases = [
        f"WHEN direction = '{direction}' AND {field} IS NULL THEN {FIELDS.index(field)}"
        for direction in DIRECTIONS
        for field in (
            directional_column_name(speed, direction) for speed in RECORD_SPEEDS
        )
    ]
    volume_cases = [
        f"WHEN {field} IS NULL THEN {FIELDS.index(field)}" for field in VOLUME_FIELDS
    ]
    first_invalid_index = expr(f"CASE {' '.join(speed_cases + volume_cases)} END")
    bad_field = when(col("reason") == "bad_number", first_invalid_index).alias(
        "bad_field"
    )
    return parse_lines(rejects).select(*rejects.columns, bad_field)


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse like ``parse_lines``, except that values that overflow a double become infinite.

    Spark's CSV parser also accepts literals such as ``1.5d`` and ``0x1p3``, so fields containing
    non-decimal characters are blanked first. Most lines can skip that step.
    """
    remainder = get("parts", len(TEXT_FIELDS))
    measures = substring_index(remainder, ",", len(MEASURE_FIELDS))
    within_parser_limit = octet_length(remainder) < _PARSER_MAX_FIELDS
    cleaned = when(
        within_parser_limit & remainder.rlike(_ONLY_DECIMAL_CHARACTERS), remainder
    )
    cleaned = cleaned.otherwise(
        regexp_replace(measures, _FIELD_WITH_OTHER_CHARACTERS, "")
    )
    parsed_measures = from_csv(cleaned, doubles_schema(MEASURE_FIELDS))
    text_cols = (
        expr(f"coalesce(get(parts, {i}), '') AS {field}")
        for i, field in enumerate(TEXT_FIELDS)
    )
    return (
        with_columns_barrier(lines, direction=parse_direction("file_path"))
        .withColumn("parts", split("line_text", ",", len(TEXT_FIELDS) + 1))
        .select(*lines.columns, "direction", *text_cols, inline_struct(parsed_measures))
    )


LINES_SQL = rf"""
split_lines AS (
    SELECT *, {DIRECTION_SQL.format(path="file_path")} AS direction,
           string_split(line_text, ',') AS fields,
           [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
            FOR f IN string_split(line_text, ',')] AS numbers,
           if(direction = 'UL', [7, 8], [5, 6]) || range(9, 33) AS read_positions
    FROM usage_lines
),
checked_lines AS (
    SELECT file_path, line_no, line_text, direction, len(fields) AS field_count,
           {", ".join(f"coalesce(fields[{i}], '') AS {f}" for i, f in enumerate(TEXT_FIELDS, 1))},
           {", ".join(f"numbers[{i}] AS {f}" for i, f in enumerate(MEASURE_FIELDS, 6))},
           if(direction = 'UL', peak_ul_kbps, peak_dl_kbps) AS peak_kbps,
           if(direction = 'UL', offpeak_ul_kbps, offpeak_dl_kbps) AS offpeak_kbps,
           list_min([p FOR p IN read_positions IF numbers[p + 1] IS NULL])::INT AS first_bad_field,
           direction IS NOT NULL AND first_bad_field IS NULL AS is_valid,
           line_no > 1 AND replace(line_text, ' ', '') <> '' AS is_data
    FROM split_lines
),
data_lines AS (SELECT * FROM checked_lines WHERE is_data),
csv_lines AS (SELECT * FROM data_lines WHERE file_path LIKE '%.csv')"""
