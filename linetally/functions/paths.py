"""Column expressions that derive file metadata from paths."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    endswith,
    get,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    right,
    sha2,
    split,
    substring_index,
    when,
)

from linetally.layout import DL, UL

COMPRESSIONS = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if there is no slash."""
    return substring_index(path, "/", -1)


def parse_direction(path: Column | str) -> Column:
    """Parse the direction from the base name's third underscore-delimited token.

    Return UL if the token is exactly UL, DL for any other value, and null if it is missing.
    """
    third_token = get(split(base_name(path), "_", 4), 2)
    return get(lit([DL, UL]), (third_token == UL).cast("int"))


def is_csv(path: Column | str) -> Column:
    """Return whether the path ends in ``.csv`` (case-sensitive)."""
    return endswith(path, lit(".csv"))


def logical_path(path: Column, like: Column | None = None) -> Column:
    """Map a part file or compressed file to its logical ``.csv`` path. Other paths are unchanged.

    If ``path`` is expensive to compute, pass a plain column with the same suffix as ``like``.
    """
    like = path if like is None else like
    is_part_file = substring_index(like, "/", -2).contains(".csv/part-")
    is_compressed = substring_index(like, ".csv.", -1).isin(*COMPRESSIONS)
    csv_path = regexp_replace(path, r"(\.csv)(/part-[^/]*|\.\w+)\z", "$1")
    return when(is_part_file | (~is_csv(like) & is_compressed), csv_path).otherwise(
        path
    )


def resolve_logical_path(column: str) -> Column:
    """Apply ``logical_path``, but keep name.csv.gz separate if name.csv is also listed."""
    path = col(column)
    logical = logical_path(col(column))
    is_plain = (path == logical) | path.startswith(concat(logical, lit("/")))
    has_path_conflict = ~is_plain & bool_or(is_plain).over(Window.partitionBy(logical))
    return when(has_path_conflict, path).otherwise(logical)


def path_partition_key(path: Column | str) -> Column:
    """Return the path, or its suffix and hash if the escaped path is too long for a folder name."""
    escaped_bytes = octet_length(path) + 2 * regexp_count(path, lit(r"[^\w.-]"))
    shortened = concat(right(path, lit(32)), lit("~"), sha2(path, 224))
    return when(escaped_bytes > 200, shortened).otherwise(concat(path))


DIRECTION_SQL = """CASE
    WHEN string_split(split_part({path}, '/', -1), '_')[3] = 'UL' THEN 'UL'
    WHEN len(string_split(split_part({path}, '/', -1), '_')) >= 3 THEN 'DL'
END"""
