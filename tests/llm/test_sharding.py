"""Tests for rendezvous sharding: key distribution, stability and row positions within shards."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from linetally.llm.queries import shard_assignment
from linetally.llm.sharding import (
    assign_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import table

NUM_KEYS = 40_000


def assert_contiguous_positions(rows):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(col("id"), [1, 0, 2, 5]))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {0: NUM_KEYS / 8, 2: NUM_KEYS / 4, 3: 5 * NUM_KEYS / 8}, rel=0.05
    )


@pytest.mark.parametrize(
    "new_weights, column, shard, share",
    [
        ([1, 1, 1, 1, 1], "new_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "shard", 1, 1 / 4),
        ([1, 1, 3, 1], "new_shard", 2, 1 / 4),
    ],
)
def test_resharding_only_moves_keys_to_or_from_changed_shard(
    spark, new_weights, column, shard, share
):
    moves_df = find_shard_moves(
        spark.range(NUM_KEYS), [1, 1, 1, 1], new_weights, key="id"
    )
    counts = dict(moves_df.groupBy(column).count().collect())
    assert counts == pytest.approx({shard: share * NUM_KEYS}, rel=0.05)


def test_edge_case_rows_get_contiguous_positions_across_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, str(n)) for n in range(600)] + [(7, "7"), (None, None), (8, "")] * 100
    rows.append((-1, "x" * 3_000_000))
    write_shards(table(spark, rows), str(tmp_path / "shards"), [1, 2, 1])
    output_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in output_rows}) == len(
        {row.doc_id for row in output_rows}
    )
    assert {(row.key, row.slice) for row in output_rows} == {("own key", "own slice")}
    assert_contiguous_positions(output_rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), [1, 1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)


def test_query_populates_all_shards_and_only_moves_rows_to_added_shard(
    spark, sample_dir
):
    rows = shard_assignment(spark, sample_dir).collect()
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_positions(rows)
