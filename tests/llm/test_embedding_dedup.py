"""Test NN-descent deduplication against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np

from linetally.llm import embedding_dedup
from linetally.llm.embedding_dedup import (
    NNDescentConfig,
    cluster_near_duplicate_vectors,
    find_similarity_edges,
)
from linetally.storage.partitions import create_local_dataframe
from tests.llm.corpus import find_connected_components, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_synthetic_vectors():
    """Generate singletons, near-threshold pairs, two connected dense clusters, an arc and duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    centre = rng.normal(size=24)
    noisy_copies = base_vectors[:60] + rng.normal(0, 0.25, (60, 24))
    clusters = np.repeat(centre + rng.normal(0, 0.1, (2, 24)), 70, axis=0)
    angles = np.arange(12) * 0.25
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 22))])
    parts = [
        base_vectors,
        noisy_copies,
        clusters + rng.normal(0, 0.01, clusters.shape),
        arc,
        3 * base_vectors[:2],
    ]
    return rng.permutation(np.concatenate([*parts, [base_vectors[5]] * 150])).astype(
        np.float32
    )


def test_synthetic_clusters_and_edge_cases_match_brute_force(spark):
    vectors = make_synthetic_vectors()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]
    rows = list(enumerate(vectors.tolist()))

    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, math.inf],
    ]
    rows += enumerate(invalid_vectors, 1000)
    expected += [(n, 0, n, True) for n in range(1000, 1008)]
    rows += [(2000, [1, 2]), (2000, [1, 2]), (None, [2, 4.1]), (2001, [1, 2, 0])]
    expected += [
        *[(2000, 1, 2000, True)] * 2,
        (None, 1, 2000, False),
        (2001, 0, 2001, True),
    ]

    config = NNDescentConfig(tile_size=64, growth=4, seed_recall=0.999, tolerance=0)
    result = cluster_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), config
    ).collect()
    assert Counter(row[:4] for row in result) == Counter(expected)
    assert {row.audited_recall for row in result} == {1}


def test_search_continues_after_failed_recall_audit(spark, monkeypatch):
    graph_cls = embedding_dedup._NeighbourGraph
    seed_results = []
    original_seed = graph_cls.seed

    def skip_first_seed(graph):
        seed_results.append(original_seed(graph) if seed_results else 0)
        return seed_results[-1]

    monkeypatch.setattr(graph_cls, "seed", skip_first_seed)
    monkeypatch.setattr(graph_cls, "refine", lambda graph: 0)
    rows = [(1, [1, 0]), (2, [1, 0.1]), (3, [0, 1])]
    nodes_df = create_local_dataframe(
        spark, rows, "node bigint, embedding array<float>"
    )
    edges_df, recall = find_similarity_edges(nodes_df, NNDescentConfig())
    assert (sorted(edges_df.collect()), recall, seed_results) == (
        [(1, 2), (2, 1)],
        1,
        [0, 2],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
