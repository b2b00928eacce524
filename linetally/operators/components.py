"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its
leader, and edges are relabelled to connect the leaders. Each iteration is expected to eliminate a
constant fraction of the nodes, so even a long chain converges in a logarithmic number of
iterations, and the edge count never grows.

The first iteration orders by node id instead of hash. This resolves the most common topology in
one step: a star of any size centred on its smallest node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from linetally.storage.scratch import broadcast_if_small, materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its component's ``group_id`` (min node) and ``group_size``.

    ``links`` is an edge list with columns ``node`` and ``neighbour``. Self-loops are ignored.
    """
    links = materialise(_deduplicate_edges(links))
    leaders_by_iteration = []
    for seed in count():
        leaders = broadcast_if_small(materialise(_choose_leaders(links, seed)))
        leaders_by_iteration.append(leaders)
        contracted = _relabel_nodes(
            _relabel_nodes(links, "node", leaders), "neighbour", leaders
        )
        links = materialise(_deduplicate_edges(contracted))
        if links.isEmpty():
            break

    node_labels = leaders_by_iteration[0]
    for leaders in leaders_by_iteration[1:]:
        node_labels = _relabel_nodes(node_labels, "leader", leaders)
    node_labels = materialise(node_labels)
    components = node_labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return node_labels.join(broadcast_if_small(materialise(components)), "leader").drop(
        "leader"
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    return (
        links.filter(F.col("node") != F.col("neighbour"))
        .select(
            least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    endpoints = ("node", "neighbour")
    priorities = {
        col: xxhash64(lit(seed), col) if seed else lit(0) for col in endpoints
    }
    ranks = (
        struct(priorities[col].alias("luck"), F.col(col).alias("id"))
        for col in endpoints
    )
    candidates = links.select(
        least(*ranks).alias("bid"), explode(array(*endpoints)).alias("end")
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        F.min("bid")["id"].alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    mapping_df = leaders.toDF("moved_from", "moved_to")
    return (
        df.join(mapping_df, F.col(column) == F.col("moved_from"), "left")
        .withColumn(column, coalesce("moved_to", column))
        .drop("moved_from", "moved_to")
    )
