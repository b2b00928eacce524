"""Test the generic operators against brute-force results, forcing the large-group code paths."""

import random
import statistics
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc

from linetally.operators import components, repeats
from linetally.operators.batches import split_by_hash, split_by_range
from linetally.operators.clipping import clip_outliers
from linetally.operators.intervals import group_consecutive_days, merge_intervals
from linetally.operators.ranking import exact_percentiles, with_ranks
from linetally.storage.partitions import create_local_dataframe
from tests.compare import values
from tests.feed import day


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 13)


def test_ranks_are_contiguous_across_partitions(spark, many_slices):
    rows = [("hot", n) for n in range(2000)] + [("cold", n) for n in range(5)]
    random.Random(1).shuffle(rows)
    ranked = with_ranks(
        create_local_dataframe(spark, rows, "key string, n int"), ["key"], [desc("n")]
    )
    sizes = {"hot": 2000, "cold": 5}
    expected = sorted((key, n, sizes[key] - 1 - n, sizes[key]) for key, n in rows)
    assert values(ranked, "key", "n", "rows_before", "group_rows") == expected


def test_ranks_only_partitions_around_requested_positions(spark, many_slices):
    df = create_local_dataframe(
        spark, [("hot", n) for n in range(2000)], "key string, n int"
    )
    median_position = (col("group_rows") - 1) / 2
    ranked = with_ranks(df, ["key"], [col("n")], around=[median_position]).collect()
    assert all((row.rows_before, row.group_rows) == (row.n, 2000) for row in ranked)
    assert {999, 1000} <= {row.n for row in ranked}
    assert len(ranked) < 500


def test_percentiles_match_numpy(spark, many_slices):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(60_001)],
        "tied": [float(rng.randint(0, 3)) for _ in range(30_000)],
        "split": [1.0] * 20_000 + [9.0] * 20_000,
        "pair": [-1.0, 4.0],
        "single": [7.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    percentiles = [0, 10, 50, 90, 100]
    actual = exact_percentiles(
        create_local_dataframe(spark, rows, "key string, x double"),
        ["key"],
        "x",
        percentiles,
    )
    assert {key: stats for key, *stats in actual.collect()} == {
        key: pytest.approx([len(group), *np.percentile(group, percentiles)], rel=1e-12)
        for key, group in groups.items()
    }


def test_missing_day_splits_consecutive_day_runs(spark):
    rows = [("a", day(day_number)) for day_number in (30, 31, 32, 34)] + [
        ("b", day(33))
    ]
    runs = group_consecutive_days(
        create_local_dataframe(spark, rows, "key string, usage_day date"), ["key"]
    )
    assert values(runs) == [
        ("a", day(30), day(32), 3),
        ("a", day(34), day(34), 1),
        ("b", day(33), day(33), 1),
    ]


def test_merges_nested_identical_and_nearby_intervals(spark):
    rows = [
        ("a", *bounds)
        for bounds in [(1, 20), (2, 3), (10, 11), (23, 23), (27, 28), (27, 28)]
    ]
    intervals = create_local_dataframe(spark, rows, "key string, first int, last int")
    merged = merge_intervals(
        intervals, ["key"], "first", "last", count("*").alias("n"), reach=3
    )
    assert values(merged) == [("a", 1, 23, 4), ("a", 27, 28, 2)]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(300)]
    edges += [("star", f"ray{n}") for n in range(300)]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    edges += [("alone", "alone"), *edges[:5]]
    groups = {}
    for a, b in edges:
        if a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))

    actual = components.connected_components(
        create_local_dataframe(spark, edges, "node string, neighbour string")
    )
    assert values(actual) == sorted(
        (node, min(group), len(group)) for node, group in groups.items()
    )


def test_star_graph_centred_on_min_node_converges_in_one_iteration(spark):
    star_edges = spark.range(1, 20_000).selectExpr("id AS node", "0L AS neighbour")
    with patch.object(
        components, "_choose_leaders", wraps=components._choose_leaders
    ) as spy:
        groups = (
            components.connected_components(star_edges)
            .select("group_id", "group_size")
            .distinct()
        )
    assert values(groups) == [(0, 20_000)]
    assert spy.call_count == 1


@pytest.mark.parametrize("max_values_in_task", [1, 10, 1000])
def test_sigma_clipping_matches_brute_force_within_and_across_tasks(
    spark, max_values_in_task
):
    rng = random.Random(4)
    groups = {
        "layers": [float(rng.randint(90, 110)) for _ in range(200)]
        + [1e3, 1e5, 1e9, -1e4],
        "far_from_zero": [1e9 + rng.randint(0, 4) / 1024 for _ in range(50)]
        + [1e9 + 1],
        "frozen": [5.0] * 30 + [6.0],
        "pair": [1.0, 1000.0],
        "single": [7.0],
    }

    def sigma_clip(group):
        retained, iterations = group, 0
        while len(retained) > 1:
            mean, threshold = (
                statistics.fmean(retained),
                3 * statistics.stdev(retained) + 1e-6,
            )
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        return [
            len(group),
            len(retained),
            iterations,
            statistics.fmean(retained),
            min(retained),
            max(retained),
        ]

    df = create_local_dataframe(
        spark,
        [(key, x) for key, group in groups.items() for x in group],
        "key string, x double",
    )
    actual = clip_outliers(df, ["key"], "x", 3, 1e-6, max_values_in_task).collect()
    expected = {
        key: pytest.approx(sigma_clip(group), rel=1e-14)
        for key, group in groups.items()
    }
    assert {key: stats for key, *stats in actual} == expected


@pytest.mark.parametrize(
    ("split", "keys"),
    [
        (split_by_hash, [None, *range(50)]),
        (split_by_range, [-(2**63), -1, 0, 0, 2**63 - 1]),
    ],
)
def test_batches_contain_every_row_exactly_once(spark, split, keys):
    df = create_local_dataframe(spark, [(key,) for key in keys], "key bigint")
    batches = [values(batch) for _, batch in split(df, "key", 3)]
    assert all(batches)
    assert sorted(sum(batches, []), key=str) == sorted(keys, key=str)


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(1, 2000), (64, 700), (repeats.FILTER_WORDS, 500)]
)
def test_saturated_filter_flags_all_duplicates_and_preserves_rows(
    spark, words, most_suspects
):
    id_duplicates = [(n // 2 or None, f"a{n}") for n in range(200)]
    text_duplicates = [(n, f"b{n // 3}") for n in range(300, 600)]
    rows = [
        *id_duplicates,
        *text_duplicates,
        *((n, f"c{n}") for n in range(1000, 2500)),
    ]
    df = create_local_dataframe(spark, rows, "id int, text string")
    with patch.object(repeats, "FILTER_WORDS", words):
        unique_rows, candidates = map(
            values, repeats.split_duplicate_candidates(df, ["id"], ["text"])
        )
    assert sorted(unique_rows + candidates, key=repr) == sorted(rows, key=repr)
    assert {*id_duplicates, *text_duplicates} <= set(candidates)
    assert len(candidates) <= most_suspects
