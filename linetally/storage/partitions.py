"""Read and write plain partitioned tables, where a rerun overwrites only its own partitions."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.storage.filesystem import Location

# Disabling dictionary encoding doubles write speed for measures. Intended for short-lived files.
FAST_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"


def create_table(
    df: DataFrame,
    path: str,
    *partition_columns: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a Parquet table at a path that must not exist yet, and read it back."""
    df.write.options(**(options or {})).partitionBy(*partition_columns).parquet(path)
    table_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return table_df.selectExpr(*df.columns) if partition_columns else table_df


def replace_partitions(
    df: DataFrame, path: str, *partition_columns: str, file_format: str = "parquet"
) -> None:
    """Write with dynamic partition overwrite, leaving partitions that receive no rows unchanged.

    There is no shuffle, so a large partition is written by as many tasks as read it.
    """
    (
        df.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .save(path)
    )


def replace_partition(
    df: DataFrame,
    path: str,
    partition_spec: Mapping[str, object],
    *subpartition_columns: str,
    file_format: str = "parquet",
) -> None:
    """Overwrite a single partition with ``df``, even if ``df`` is empty.

    ``partition_spec`` maps the leading partition columns to their values, and
    ``subpartition_columns`` names the remaining ones.
    """
    catalog_utils = getattr(df.sparkSession._jvm, _CATALOG_UTILS_CLASS)
    top_dir, *subdirs = (
        catalog_utils.getPartitionPathString(k, str(v))
        for k, v in partition_spec.items()
    )
    (
        df.drop(*partition_spec)
        .write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*subpartition_columns)
        .save("/".join([path, top_dir, *subdirs]))
    )


def replace_small_partitions(
    df: DataFrame, path: str, *columns: str, file_format: str = "parquet"
) -> None:
    """Like ``replace_partitions``, but write one file per partition. Intended for aggregates."""
    replace_partitions(
        repartition_across_cores(df, *columns), path, *columns, file_format=file_format
    )


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores so that many small partitions do not end up in a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files and local relations."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return read_folders(spark, [path] if Location(spark, path).exists() else [], schema)


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Iterable[object]
) -> DataFrame:
    """Read partitions by the first partition column, without listing files in other partitions.

    The values must appear unescaped in directory names, as run stamps and dates do.
    """
    dir_names = {f"{column}={value}" for value in values}.intersection(
        Location(spark, path).names()
    )
    return read_folders(
        spark, [f"{path}/{name}" for name in sorted(dir_names)], schema, basePath=path
    )


def read_folders(
    spark: SparkSession, paths: list[str], schema: str, **options: str
) -> DataFrame:
    """Read zero or more Parquet directories into one DataFrame, with columns in schema order."""
    if not paths:
        return create_local_dataframe(spark, [], schema)
    df = spark.read.schema(schema).options(**options).parquet(*paths)
    return df.selectExpr(*StructType.fromDDL(schema).names)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small, possibly empty, local DataFrame whose exact size the optimiser knows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
