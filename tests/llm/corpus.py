"""Small synthetic corpora with the edge cases that every operator must handle."""

import random
import string
from collections import Counter

import duckdb
from pyspark.sql.functions import lit

from linetally.storage.partitions import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row rank lines removed slice serial key label family fold spans leaks".split()
)

_random = random.Random(0)
VOCABULARY = [
    "".join(_random.choices(string.ascii_lowercase + "éü", k=_random.randint(2, 11)))
    for _ in range(3000)
]


def words(seed, num_words):
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame with extra columns whose names collide with the operators' own columns."""
    extra_columns = {
        name: lit(f"own {name}")
        for name in CONFLICTING_COLUMN_NAMES
        if f"{name} " not in schema
    }
    return create_local_dataframe(spark, rows, schema).withColumns(extra_columns)


def doc_id_sort_key(doc_id):
    return (doc_id is None, doc_id or 0)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())
