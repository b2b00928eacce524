"""Helpers for building document keys and finding duplicate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from linetally.storage.scratch import materialise

DOC_TYPE = "struct<rank: bigint, variant: bigint>"
NULL_ID_RANK = 2**63 - 1


def id_to_rank(id_column: str) -> Column:
    """Convert an id to a non-null rank for joins and comparisons. Null ids sort last."""
    return coalesce(col(id_column).cast("bigint"), lit(NULL_ID_RANK))


def rank_to_id(rank: Column) -> Column:
    """Convert a rank back to its nullable id."""
    return when(rank != NULL_ID_RANK, rank)


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return a sortable ``doc`` key, non-null ``text``, and the original ``row`` as a struct.

    The key is based on the id. It includes a hash of the text only for duplicate ids, since
    hashing every row would increase the size of every shuffle.
    """
    rows = docs.select(
        id_to_rank("doc_id").alias("rank"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        struct("*").alias("row"),
    )
    variant = when(col("occurrences").isNull(), 0).otherwise(xxhash64("text"))
    return rows.join(find_duplicate_keys(rows, "rank"), "rank", "left").select(
        struct("rank", variant.alias("variant")).alias("doc"), "text", "row"
    )


def unpack_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return df.select(*columns.values())


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with counts in ``occurrences``.

    The result is materialised because adaptive query execution (AQE) cannot split a skewed key in
    a join that reuses an aggregation's partitioning.
    """
    counts = df.groupBy(key).agg(count("*").alias("occurrences"))
    return materialise(counts.filter("occurrences > 1"))
