"""Test MinHash clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

from linetally.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from linetally.llm.queries import SHINGLE_COMPONENTS_SQL, minhash_near_dedup
from tests.llm.corpus import (
    assert_matches_sql,
    find_connected_components,
    doc_id_sort_key,
    generate_text,
    table,
    words,
)


def brute_force_near_dedup(rows, shingle_size, threshold_percent):
    docs = sorted(set(rows), key=lambda row: doc_id_sort_key(row[0]))
    shingle_sets = []
    for _, text in docs:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts} - {()}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = find_connected_components(range(len(docs)), edges)
    doc_indices = (docs.index(row) for row in rows)
    return Counter(
        (
            docs[n][0],
            len(shingle_sets[n]),
            docs[component_ids[n]][0],
            component_ids[n] == n,
        )
        for n in doc_indices
    )


def apply_random_edits(tokens, seed, num_edits):
    rng = random.Random(seed)
    edited_tokens = list(tokens)
    for index in rng.sample(range(len(edited_tokens)), num_edits):
        edited_tokens[index] = f"edit{rng.random()}"
    return edited_tokens


def test_tensoring_meets_recall_target_with_far_fewer_half_keys_than_tables():
    config = MinHashConfig(percent=80)
    num_halves = config.halves_per_side
    collision_prob = 0.8**config.minima_per_half
    assert (1 - (1 - collision_prob) ** num_halves) ** 2 >= 1 - config.miss_rate
    assert 2 * num_halves <= num_halves**2 / 8


def test_edge_cases_and_multi_tile_cluster_match_brute_force(spark):
    base_tokens = words(1, 120)
    edit_chain = [words(2, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 4))
    cluster = [apply_random_edits(base_tokens, seed, seed % 7) for seed in range(120)]
    cluster += [
        apply_random_edits(cluster[seed], -seed, 1) for seed in range(0, 120, 3)
    ]
    unique_tokens = [f"w{i}" for i in range(22)]
    texts = [
        " ".join(tokens)
        for tokens in (
            *edit_chain,
            *cluster,
            unique_tokens,
            unique_tokens[:19],
            unique_tokens[4:],
        )
    ]
    texts += [None, "", " \n", "", "one", "ONE", "one two", "one\ttwo ", "É", "é"]
    texts += ["a " * 50, "a a a", generate_text(3, 80_000), generate_text(3, 79_000)]
    random.Random(4).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "alone"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    rows += [(-2, "one text"), (-2, "another text")]
    result_df = cluster_near_duplicates(
        table(spark, rows), MinHashConfig(3, 85, tile_shingles=4000)
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_dedup(
        rows, 3, 85
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        minhash_near_dedup(spark, sample_dir), SHINGLE_COMPONENTS_SQL, sample_dir
    )
