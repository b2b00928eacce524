"""Format and parse the Python-style literals used in published summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    format_string,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

# Magnitudes in the half-open range [min, limit) are formatted in fixed-point notation.
_FIXED_NOTATION_MIN = 1e-4
_FIXED_NOTATION_LIMIT = 1e16

# Named escape sequences. Other control characters and line separators are escaped as \uXXXX.
_NAMED_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
_NEEDS_ESCAPE = r"\\'\p{Cc}\p{Zl}\p{Zp}"

STRING_LITERAL_PATTERN = r"'(?:[^\\']++|\\.)*+'"


def float_literal(value: Column) -> Column:
    """Format a double with at least one decimal place and no extra zeros, e.g. ``10000000.0``.

    Spark's string cast switches to scientific notation too early. Casting through a decimal avoids
    this while preserving the digits.
    """
    magnitude = F.abs(value)
    fixed_point = regexp_replace(
        value.try_cast("decimal(38,22)").cast("string"), r"(?<=\d)0+$", ""
    )
    scientific = regexp_replace(lower(value.cast("string")), r"e(?=\d)", "e+")
    return when(
        (magnitude >= _FIXED_NOTATION_MIN) & (magnitude < _FIXED_NOTATION_LIMIT),
        fixed_point,
    ).otherwise(replace(scientific, lit("infinity"), lit("inf")))


def string_literal(text: Column) -> Column:
    """Format text as an escaped, single-quoted literal that fits on one line and round-trips."""

    def escape(token: Column) -> Column:
        unicode_escape = when(
            token.rlike(f"^[{_NEEDS_ESCAPE}]"), format_string("\\u%04x", F.ascii(token))
        )
        return coalesce(_look_up(_NAMED_ESCAPES, token), unicode_escape, token)

    tokens = regexp_extract_all(text, lit(f"(?s)[^{_NEEDS_ESCAPE}]++|."), 0)
    return concat(lit("'"), array_join(transform(tokens, escape), ""), lit("'"))


def parse_string_literal(literal: Column) -> Column:
    """Parse the output of ``string_literal`` back into the original text."""
    escape_to_char = {escape: character for character, escape in _NAMED_ESCAPES.items()}

    def unescape(token: Column) -> Column:
        unicode_char = when(
            token.startswith("\\u"), decode(unhex(token.substr(3, 4)), "UTF-16BE")
        )
        return coalesce(_look_up(escape_to_char, token), unicode_char, token)

    body = substr(literal, lit(2), length(literal) - 2)
    tokens = regexp_extract_all(body, lit(r"[^\\]++|\\u\p{XDigit}{4}|\\."), 0)
    return array_join(transform(tokens, unescape), "")


def _look_up(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    )
