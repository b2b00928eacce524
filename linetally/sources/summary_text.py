"""Read and write summaries in the key-value text format used downstream, one record per line::

    {'USAGE_DATE': '05/12/2023', 'TOTAL_CUSTOMERS': 7, 'PEAK_DL_AVG_SPEED': 812.5, ...}

Each line is a Python dict literal. Output is partitioned as ``run_stamp=.../direction=...``, and
per-file summaries are also partitioned by source file. File names too long for a partition
directory are shortened, and the full names are stored in the ``_names`` Parquet lookup table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    map_keys,
    map_values,
    raise_error,
    regexp_extract,
    split,
    str_to_map,
    transform,
    when,
    zip_with,
)

from linetally.functions.literals import (
    STRING_LITERAL_PATTERN,
    float_literal,
    parse_string_literal,
    string_literal,
)
from linetally.functions.paths import path_partition_key
from linetally.layout import (
    DL,
    SUMMARY_FIGURES,
    SUMMARY_MEASURES,
    UL,
    directional_column_name,
)
from linetally.operators.columns import with_columns_barrier
from linetally.storage.filesystem import Location
from linetally.storage.partitions import (
    get_input_bytes,
    read_table_or_empty,
    replace_small_partitions,
    create_local_dataframe,
)

_RUN_PARTITION_COLUMNS = ("run_stamp", "direction")
_LINE_PATTERN = rf"^\{{'USAGE_DATE': ({STRING_LITERAL_PATTERN}), (.*)\}}$"


def render_summaries(summaries: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Serialise summaries to ``line_text``, keeping ``direction`` and ``passthrough_columns``."""
    measures = transform(expr(f"array({', '.join(SUMMARY_MEASURES)})"), float_literal)
    values = array_prepend(measures, col("total_customers").cast("string"))
    entries = zip_with(
        _metric_keys(), values, lambda key, value: concat_ws(": ", key, value)
    )
    line_text = format_string(
        "{'USAGE_DATE': %s, %s}",
        string_literal(col("usage_date")),
        array_join(entries, ", "),
    )
    return summaries.select(
        "direction", *passthrough_columns, line_text.alias("line_text")
    )


def parse_summaries(lines: DataFrame) -> DataFrame:
    """Parse summary lines, adding ``usage_date`` and typed metric columns common to UL and DL.

    The job fails if a line's keys do not exactly match those expected for its direction.
    """
    entries = str_to_map(
        regexp_extract("line_text", _LINE_PATTERN, 2), lit(", "), lit(": ")
    )
    parse_error = raise_error(concat(lit("not a summary line: "), "line_text"))
    values = when(map_keys("entries") == _metric_keys(), map_values("entries"))
    parsed_df = with_columns_barrier(
        lines.withColumn("entries", entries),
        usage_date=parse_string_literal(regexp_extract("line_text", _LINE_PATTERN, 1)),
        figures=values.otherwise(parse_error),
    )
    return parsed_df.selectExpr(
        *lines.columns,
        "usage_date",
        "bigint(figures[0]) AS total_customers",
        *(
            f"double(figures[{i}]) AS {name}"
            for i, name in enumerate(SUMMARY_MEASURES, 1)
        ),
    )


def write_summary_text(
    summaries: DataFrame, path: str, run_stamp: str, *source_columns: str
) -> None:
    """Write summaries partitioned by run stamp, direction and ``source_columns``.

    Only partitions that receive rows are overwritten, so upload and download jobs can share the
    same path and run stamp.
    """
    stamped_df = summaries.withColumn("run_stamp", lit(run_stamp))
    write_text_partitions(stamped_df, path, *_RUN_PARTITION_COLUMNS, *source_columns)


def read_summary_text(
    spark: SparkSession, path: str, *source_columns: str
) -> DataFrame:
    """Read the output of ``write_summary_text``, with partition columns and parsed metrics."""
    return parse_summaries(
        read_text_partitions(spark, path, *_RUN_PARTITION_COLUMNS, *source_columns)
    )


def write_text_partitions(
    summaries: DataFrame, path: str, *partition_columns: str
) -> None:
    """Overwrite the summaries' partitions. ``partition_columns`` must include ``direction``."""
    lines = render_summaries(
        summaries, *(name for name in partition_columns if name != "direction")
    )
    for column in set(partition_columns).difference(_RUN_PARTITION_COLUMNS):
        lookup_df = lines.select(
            path_partition_key(column).alias("key"), col(column).alias("name")
        )
        shortened_df = lookup_df.filter("key != name").distinct()
        if not shortened_df.isEmpty():
            shortened_df.write.mode("append").parquet(f"{path}/_names/{column}")
        lines = lines.withColumn(column, path_partition_key(column))
    replace_small_partitions(lines, path, *partition_columns, file_format="text")


def read_text_partitions(
    spark: SparkSession, path: str, *partition_columns: str
) -> DataFrame:
    """Read the raw ``line_text`` and partition columns written by ``write_text_partitions``."""
    schema = ", ".join(
        f"{column} string" for column in ("line_text", *partition_columns)
    )
    if not any(name.startswith("run_stamp=") for name in Location(spark, path).names()):
        return create_local_dataframe(spark, [], schema)
    lines = spark.read.schema(schema).text(path)
    if not get_input_bytes(lines):
        return create_local_dataframe(spark, [], schema)
    for source_column in set(partition_columns).intersection(
        Location(spark, f"{path}/_names").names()
    ):
        lookup_df = read_table_or_empty(
            spark, f"{path}/_names/{source_column}", "key string, name string"
        ).distinct()
        joined_df = lines.join(lookup_df, col(source_column) == col("key"), "left")
        lines = joined_df.withColumn(
            source_column, coalesce("name", source_column)
        ).drop("key", "name")
    return lines


def _metric_keys() -> Column:
    def build_keys(direction: str) -> Column:
        keys = (
            f"'{directional_column_name(metric, direction).upper()}'"
            for metric in SUMMARY_FIGURES
        )
        return split(lit(" ".join(keys)), " ")

    return when(col("direction") == UL, build_keys(UL)).otherwise(build_keys(DL))
