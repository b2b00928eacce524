"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import duckdb
import pandas as pd
import pyarrow as pa

from linetally.operators.records import RECORDS_SQL
from linetally.sources.tables import SCHEMAS, table_path


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def select_from_records(select_sql, data_dir):
    """Query the ``history``, ``valid``, ``dated`` or ``named`` CTEs into a pandas DataFrame."""
    return run_sql(f"WITH {RECORDS_SQL} {select_sql}", data_dir).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert equal column names, types and rows in any row order, with a 1e-9 float tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def assert_matches_sql(result, sql, data_dir):
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def values(rows, *columns):
    """Collect DataFrame columns as sorted tuples, or as sorted scalars for a single column."""
    selected_df = rows.select(*columns) if columns else rows
    sorted_rows = [
        tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()
    ]
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def to_pandas(rows):
    return rows.toArrow().to_pandas()


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def _to_sorted_pandas(table):
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.to_pandas().sort_values(
        [field.name for field in sort_fields], ignore_index=True
    )
