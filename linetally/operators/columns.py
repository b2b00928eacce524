"""Optimiser barriers that evaluate expensive or wide expressions exactly once per row.

Catalyst inlines a column's expression into every filter that references it, which would reparse a
line for each validated field. Constraint propagation also derives a variant of each predicate for
every alias of its columns, which effectively hangs for a predicate on 26 measures. Neither applies
to generator output, while filters on other columns and column pruning still push down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline_outer


def inline_struct(struct: Column) -> Column:
    """Expand a struct into columns through a generator. Use at most one per ``select``."""
    return inline_outer(array(struct))


def with_columns_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, keeping their expressions opaque to the optimiser."""
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_struct(struct_col))


def filter_with_barrier(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, keeping the condition opaque to the optimiser."""
    return with_columns_barrier(df, is_kept=condition).filter("is_kept").drop("is_kept")
