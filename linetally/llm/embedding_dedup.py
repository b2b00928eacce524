"""Near-duplicate vector detection using NN-descent (Dong, Charikar and Li, WWW 2011).

A link is an edge whose cosine similarity meets the threshold. Neighbour lists are initialised from
the leaves of random projection trees. Each iteration runs a local join over every vector's forward
and reverse neighbours to find closer candidates. A list containing only links is saturated and may
be missing others, so its capacity grows and its vector is assigned to a new leaf and to a hub
shared by its cluster. Once the link count converges, recall is estimated on a sample by brute
force. If it is too low, the search continues from new leaves.

Identical vectors share one node. Candidate groups of any size are compared in bounded-size tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from linetally.llm.batches import Batches, map_groups
from linetally.llm.keys import rank_to_id, id_to_rank
from linetally.llm.tiles import assign_part, tile_keys
from linetally.operators.components import connected_components
from linetally.storage.partitions import create_local_dataframe
from linetally.storage.scratch import checkpoint_and_release, materialise

_EDGE_SCHEMA = "node bigint, neighbour bigint, cosine double"
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class NNDescentConfig:
    """The cosine similarity ``threshold`` for a link, and the NN-descent search parameters.

    A neighbour list starts with capacity ``neighbours`` and, once saturated, grows to ``growth``
    times its link count, with no upper bound. Initialisation uses enough trees for a
    ``seed_recall`` fraction of pairs exactly at the threshold to share a leaf. Iteration stops when
    relative growth in links is within ``tolerance``. The search ends when recall on a sample of
    ``audit_size`` vectors reaches ``min_recall``.
    """

    threshold: float = 0.95
    neighbours: int = 6
    growth: int = 64
    seed_recall: float = 0.98
    tolerance: float = 1e-3
    min_recall: float = 0.98
    audit_size: int = 1000
    tile_size: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.seed_recall < 1 and self.min_recall <= 1
        ):
            raise ValueError(f"not a usable descent: {self}")


def cluster_near_duplicate_vectors(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity meets the threshold.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other directly linked vectors),
    ``component_id`` (the smallest id in the connected component), ``kept``, and the overall
    ``audited_recall``. Vectors that are null, empty, all zero or contain null or non-finite values
    are never linked, nor are vectors of different dimensions. Null ids sort last, and exact
    duplicate rows count as one vector.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))
    ranked_df = embeddings.select(id_to_rank("vec_id").alias("rank"), vector)
    nodes = materialise(
        ranked_df.filter(is_valid)
        .groupBy(vector)
        .agg(F.min("rank").alias("first"), count_distinct("rank").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    links, recall = find_similarity_edges(nodes.select("node", "embedding"), config)

    invalid_df = ranked_df.filter(~is_valid).selectExpr(
        "rank", "0L AS n_links", "rank AS least"
    )
    clustered_df = ranked_df.filter(is_valid).join(
        _assign_components(nodes, links), "embedding"
    )
    return invalid_df.unionByName(clustered_df.drop("embedding")).select(
        rank_to_id(col("rank")).alias("vec_id"),
        "n_links",
        rank_to_id(col("least")).alias("component_id"),
        (col("rank") == col("least")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def find_similarity_edges(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return symmetric ``node, neighbour`` links between valid vectors, and estimated recall."""
    graph = _NeighbourGraph(nodes, config)
    ground_truth = _sample_ground_truth(nodes, config)
    while True:
        link_count = graph.seed()
        while (new_link_count := graph.refine()) > (1 + config.tolerance) * link_count:
            link_count = new_link_count
        links = materialise(_symmetrize_edges(graph.links).distinct())
        if (recall := _estimate_recall(links, ground_truth)) >= config.min_recall:
            return links, recall


class _NeighbourGraph:
    """An edge list of each node's current nearest neighbours and all links found so far."""

    def __init__(self, nodes: DataFrame, config: NNDescentConfig):
        self._nodes = nodes
        self._descent = config
        self._seeds = count()
        self._is_link = col("cosine") >= config.threshold
        self._depth = math.ceil(math.log2(max(2 * nodes.count() / config.tile_size, 1)))
        schema = f"{_EDGE_SCHEMA}, is_new boolean, is_nearest boolean"
        self._edges = create_local_dataframe(nodes.sparkSession, [], schema)

    @property
    def links(self) -> DataFrame:
        return self._edges.filter(self._is_link).select("node", "neighbour")

    def seed(self) -> int:
        """Compare nodes within leaves of new random projection trees and return the link count."""
        split_prob = (
            1 - (1 - math.acos(self._descent.threshold) / math.pi) ** self._depth
        )
        num_trees = (
            math.ceil(math.log(1 - self._descent.seed_recall, split_prob))
            if split_prob
            else 1
        )
        node_state = self._lists()
        return self._meet(self._leaves(node_state, num_trees), node_state)

    def refine(self) -> int:
        """Compare nodes with their neighbours' neighbours and return the link count."""
        node_state = self._lists()
        saturated = node_state.filter(col("capacity") > self._descent.neighbours)
        candidate_edges = (
            self._edges.filter("is_nearest")
            .select("node", "neighbour", "is_new")
            .union(saturated.selectExpr("node", "hub", "true"))
        )
        neighbourhoods = (
            _symmetrize_edges(candidate_edges)
            .union(node_state.selectExpr("node", "node", "false"))
            .groupBy(col("neighbour").alias("meeting"), "node")
            .agg(F.max("is_new").alias("is_new"), lit(True).alias("all_meet"))
        )
        return self._meet(
            neighbourhoods.unionByName(self._leaves(saturated, 1)), node_state
        )

    def _lists(self) -> DataFrame:
        """Return each node's embedding, ``hub``, list ``capacity`` and ``worst`` similarity."""
        k = self._descent.neighbours
        seed = lit(next(self._seeds))
        hub_candidates = (
            struct(xxhash64(seed, endpoint).alias("luck"), col(endpoint).alias("hub"))
            for endpoint in ("node", "neighbour")
        )
        edge_stats = self._edges.groupBy("node").agg(
            count_if(self._is_link).alias("links"),
            when(F.count("*") >= k, F.min("cosine")).alias("worst"),
            F.min(when(self._is_link, least(*hub_candidates)))["hub"].alias("hub"),
        )
        capacity = when(col("links") >= k, col("links") * self._descent.growth)
        return materialise(
            self._nodes.join(edge_stats, "node", "left").select(
                "node",
                "embedding",
                "hub",
                capacity.otherwise(k).alias("capacity"),
                coalesce("worst", lit(-math.inf)).alias("worst"),
            )
        )

    def _leaves(self, nodes: DataFrame, num_trees: int) -> DataFrame:
        """Bucket nodes by each tree's random hyperplanes, giving one candidate group per leaf."""
        seed, depth = next(self._seeds), self._depth

        def assign_leaves(batches: Batches) -> Batches:
            for ids, unit_vectors in _iter_normalized_blocks(batches):
                dim = unit_vectors.shape[1]
                planes = np.random.default_rng([seed, dim]).normal(
                    size=(num_trees, dim, depth)
                )
                leaves = (unit_vectors @ planes > 0) @ (1 << np.arange(depth))
                leaves += (dim * num_trees + np.arange(num_trees)[:, None]) << depth
                yield pa.record_batch(
                    {"node": np.tile(ids, num_trees), "leaf": leaves.ravel()}
                )

        return (
            nodes.select("node", "embedding")
            .mapInArrow(assign_leaves, "node bigint, leaf bigint")
            .selectExpr(
                "xxhash64(leaf) AS meeting",
                "node",
                "true AS is_new",
                "false AS all_meet",
            )
        )

    def _meet(self, memberships: DataFrame, node_state: DataFrame) -> int:
        """Run a local join on each candidate group with a new member and return the link count.

        Oversized leaves are split further, with no comparisons across the splits.
        """
        config = self._descent
        memberships = materialise(memberships)
        group_stats = memberships.groupBy("meeting").agg(
            ceil(F.count("*") / config.tile_size).alias("parts"),
            F.max("is_new").alias("is_due"),
        )
        group_key = col("meeting")
        num_parts = col("parts")
        part = assign_part(struct(group_key, lit(next(self._seeds)), "node"), num_parts)
        tiles = when(col("all_meet"), tile_keys(group_key, part, num_parts))
        tile_members = (
            memberships.join(materialise(group_stats.filter("is_due")), "meeting")
            .withColumn(
                "tile", explode(tiles.otherwise(array(xxhash64(group_key, part))))
            )
            .join(node_state, "node")
            .select("tile", "node", "embedding", "capacity", "worst")
        )
        candidates = map_groups(
            tile_members,
            "tile",
            lambda *args: _propose_neighbours(*args, config),
            _EDGE_SCHEMA,
        )

        similarity_window = Window.partitionBy("node").orderBy(
            desc("cosine"), "neighbour"
        )
        self._edges = checkpoint_and_release(
            self._edges.selectExpr("node", "neighbour", "cosine", "false AS is_new")
            .union(candidates.withColumn("is_new", lit(True)))
            .groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
            .withColumn(
                "is_nearest", row_number().over(similarity_window) <= config.neighbours
            )
            .filter(col("is_nearest") | self._is_link)
        )
        return self.links.count()


def _propose_neighbours(
    batch: pa.RecordBatch, offsets: np.ndarray, config: NNDescentConfig
) -> Batches:
    """Yield, per tile, the best edges that improve each node's neighbour list, up to capacity."""
    ids, capacity, worst = (
        batch[name].to_numpy() for name in ("node", "capacity", "worst")
    )
    min_cosine = np.minimum(np.nextafter(worst, np.inf), config.threshold)
    values = batch["embedding"].values.to_numpy()
    starts = batch["embedding"].offsets.to_numpy()
    edge_buffer, num_buffered = [], 0
    for start, end in pairwise(offsets.tolist()):
        unit_vectors = _l2_normalize(
            values[starts[start] : starts[end]].reshape(end - start, -1)
        )
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        cutoff_idx = np.maximum(len(unit_vectors) - capacity[start:end], 0)
        cutoff = np.maximum(
            np.sort(cosines)[np.arange(len(unit_vectors)), cutoff_idx],
            min_cosine[start:end],
        )
        src, dst = np.nonzero(cosines >= cutoff[:, None])
        edge_buffer.append((ids[start + src], ids[start + dst], cosines[src, dst]))
        num_buffered += len(src)
        if end == len(batch) or num_buffered > config.tile_size**2:
            columns = [
                np.concatenate(column) for column in zip(*edge_buffer, strict=True)
            ]
            yield pa.record_batch(columns, ["node", "neighbour", "cosine"])
            edge_buffer, num_buffered = [], 0


def _sample_ground_truth(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Count true links by brute force for a bounded sample, omitting nodes with no links."""
    sample = nodes.orderBy(xxhash64("embedding")).limit(config.audit_size).toArrow()
    queries = list(_iter_normalized_blocks(sample.to_batches()))

    def count_links(batches: Batches) -> Batches:
        for ids, unit_vectors in _iter_normalized_blocks(batches):
            for query_ids, query_vectors in queries:
                if unit_vectors.shape[1] == query_vectors.shape[1]:
                    is_link = query_vectors @ unit_vectors.T >= config.threshold
                    link_counts = (is_link & (query_ids[:, None] != ids)).sum(axis=1)
                    yield pa.record_batch({"node": query_ids, "links": link_counts})

    counts = nodes.mapInArrow(count_links, "node bigint, links bigint").filter(
        "links > 0"
    )
    return materialise(counts.groupBy("node").agg(F.sum("links").alias("true_links")))


def _estimate_recall(links: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged link recall over the sampled nodes."""
    found_counts = links.join(broadcast(ground_truth), "node").groupBy("node").count()
    recall_df = (
        ground_truth.join(found_counts, "node", "left")
        .fillna(0)
        .selectExpr(
            "least(try_divide(sum(count), sum(true_links)), avg(count / true_links), 1D)"
        )
    )
    return recall_df.first()[0]


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct ``embedding``, its ``n_links`` and its component's ``least`` rank."""
    link_counts = (
        links.join(nodes.selectExpr("node AS neighbour", "copies"), "neighbour")
        .groupBy("node")
        .agg(F.sum("copies").alias("linked"))
    )
    members = materialise(
        connected_components(links).join(nodes.select("node", "first"), "node")
    )
    min_ranks = materialise(
        members.groupBy("group_id").agg(F.min("first").alias("least"))
    )
    return (
        nodes.join(link_counts, "node", "left")
        .join(
            members.join(min_ranks, "group_id").select("node", "least"), "node", "left"
        )
        .selectExpr(
            "embedding",
            "copies - 1 + coalesce(linked, 0) AS n_links",
            "coalesce(least, first) AS least",
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node", *edges.columns[2:]))


def _iter_normalized_blocks(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node ids and unit vectors in bounded-size blocks, grouped by vector dimension."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_rows = batch.filter(dims == dim)
            for start in range(0, len(same_dim_rows), _BLOCK_ROWS):
                block = same_dim_rows[start : start + _BLOCK_ROWS]
                vectors = block["embedding"].flatten().to_numpy().reshape(-1, dim)
                yield block["node"].to_numpy(), _l2_normalize(vectors)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
