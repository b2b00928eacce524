"""Near-duplicate detection using MinHash LSH with tensored banding (Christiani, SISAP 2019).

Each document gets two small collections of half-signatures (*halves*), each a hash of a few
MinHash values. Every (left, right) pair is the key of one LSH table, so m * m tables need only
2 * m halves. Documents that collide in a table are bucketed by its left half and verified against
their full shingle sets.

Identical sets are deduplicated first, and halves unique to one set generate no keys. Each bucket
emits a spanning forest rather than all matching pairs. In large buckets, members are first
compared with the most representative member (the leader). Only those not connected to it are then
compared with the rest, in tiles of bounded size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from linetally.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    deterministic_randoms,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from linetally.llm.batches import (
    Batches,
    to_list_array,
    map_groups,
    iter_chunk_slices,
    chunk_text_batches,
)
from linetally.llm.keys import (
    DOC_TYPE,
    rank_to_id,
    with_doc_key,
    find_duplicate_keys,
    unpack_rows,
)
from linetally.llm.texts import (
    Texts,
    byte_lookup_table,
    hash_shingles,
    split_words,
    translate,
)
from linetally.llm.tiles import assign_part, tile_keys
from linetally.operators.components import connected_components
from linetally.storage.scratch import checkpoint_and_release, materialise

_IS_IN_WORD = (~byte_lookup_table(b" \t\n\v\f\r")).astype(np.uint8)
_SHINGLES_PER_MEMBER = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``percent``. Text is split on ASCII whitespace and A-Z is lowercased;
    a text with fewer words forms one shingle. The false-negative rate is at most ``miss_rate`` at
    the threshold and much lower for more similar pairs. ``tile_shingles`` only affects task size.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-4
    minima_per_half: int = 4
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def halves_per_side(self) -> int:
        """Number of half-signatures needed on each side to meet ``miss_rate``.

        A pair is missed only if all its left halves or all its right halves differ.
        """
        mismatch_prob = 1 - (self.percent / 100) ** self.minima_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that
    document. Null texts and texts without words match nothing. A component containing only null
    ids has a null ``component_id``. Exact duplicate rows get the same result.
    """
    return _assign_group_ids(with_doc_key(docs), config).select(
        rank_to_id(col("doc.rank")).alias("doc_id"),
        "n_shingles",
        rank_to_id(col("group_id.rank")).alias("component_id"),
        (col("doc") == col("group_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, also dropping exact duplicates of that row."""
    keyed_docs = with_doc_key(docs)
    representatives = _assign_group_ids(keyed_docs, config).filter("doc = group_id")
    unique_docs = keyed_docs.select("doc", "row").dropDuplicates(["doc"])
    return unpack_rows(unique_docs.join(representatives, "doc", "left_semi"))


def _assign_group_ids(keyed_docs: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = keyed_docs.select("doc", "text")
    sketches = materialise(_compute_sketches(texts, config))
    first_doc = F.min(struct("doc", "n_shingles", "halves")).alias("first")
    unique_sets = materialise(
        sketches.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )

    members = materialise(_bucket_members(unique_sets, config))
    candidates = unique_sets.join(members, "doc", "left_semi").select("doc", "halves")
    candidates = checkpoint_and_release(
        texts.dropDuplicates(["doc"]).join(candidates, "doc")
    )
    components = connected_components(_find_verified_edges(members, candidates, config))

    digest_groups = unique_sets.select("digest", col("doc").alias("node")).join(
        components, "node", "left"
    )
    return sketches.join(digest_groups, "digest").select(
        "doc", "n_shingles", coalesce("group_id", "node").alias("group_id")
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each document's ``n_shingles``, ``halves`` and 128-bit shingle set ``digest``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
            sums = (
                segment_sums(x, offsets, np.uint64)
                for x in (shingles, mix64(~shingles))
            )
            digest = pa.StructArray.from_arrays(
                [x.view(np.int64) for x in sums], ["high", "low"]
            )
            halves = _half_signatures(shingles, offsets, config)
            columns = [batch["doc"], np.diff(offsets), digest, halves]
            yield pa.record_batch(columns, ["doc", "n_shingles", "digest", "halves"])

    digest_type = "struct<high: bigint, low: bigint>"
    schema = (
        f"doc {DOC_TYPE}, n_shingles bigint, digest {digest_type}, halves array<bigint>"
    )
    empty_doc_digest = when(col("n_shingles") == 0, col("doc").cast(digest_type))
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "digest", coalesce(empty_doc_digest, "digest")
    )


def shingle_sets(array: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and their offsets."""
    texts = Texts.of(pc.ascii_lower(array))
    words = split_words(texts, translate(texts.data, _IS_IN_WORD))
    shingles, offsets = hash_shingles(words.hashes, words.offsets, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[offsets < len(shingles)]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _half_signatures(
    shingles: np.ndarray, offsets: np.ndarray, config: MinHashConfig
) -> pa.ListArray:
    """Return each set's left then right half-signatures, or an empty list for an empty set."""
    n_halves = 2 * config.halves_per_side
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32) | 1
    multipliers = (
        deterministic_randoms(n_halves * config.minima_per_half, seed=1).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    )
    halves = deterministic_randoms(n_halves, seed=2)[:, None]
    for band_row in minhashes.reshape(config.minima_per_half, n_halves, len(starts)):
        halves = mix64(halves * GOLDEN_GAMMA + band_row)
    return to_list_array(
        halves.T.ravel().view(np.int64), lengths_to_offsets(is_nonempty * n_halves)
    )


def _bucket_members(unique_sets: DataFrame, config: MinHashConfig) -> DataFrame:
    """Bucket colliding documents by left half, adding each bucket's ``leader`` and ``parts``."""
    weight = (col("n_shingles") + _SHINGLES_PER_MEMBER).alias("weight")
    halves = unique_sets.select(
        "doc", weight, posexplode("halves").alias("place", "half")
    )
    is_left = col("place") < config.halves_per_side
    shared_halves = materialise(
        halves.join(find_duplicate_keys(halves, "half"), "half")
        .groupBy("doc", "weight")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
            F.sum("occurrences").alias("typicality"),
        )
    )
    member_columns = ["doc", "weight", "typicality", "bucket"]
    table_keys = transform("rights", lambda right: xxhash64("bucket", right))
    lsh_keys = shared_halves.withColumn("bucket", explode("lefts")).select(
        *member_columns, explode(table_keys).alias("key")
    )
    collisions = lsh_keys.join(find_duplicate_keys(lsh_keys, "key"), "key", "left_semi")
    members = materialise(collisions.select(*member_columns).distinct())

    # Near duplicates share most halves, so deduplicate buckets that have the same members.
    buckets = (
        members.groupBy("bucket")
        .agg(
            bit_xor(xxhash64("doc")).alias("roster"),
            F.max(struct("typicality", "doc"))["doc"].alias("leader"),
            ceil(F.sum("weight") / config.tile_shingles).alias("parts"),
        )
        .groupBy("roster", "leader", "parts")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(buckets, "bucket").drop("roster", "typicality")


def _find_verified_edges(
    members: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``node, neighbour`` edges giving the same components as verifying every collision."""

    def verify(tiled: DataFrame) -> DataFrame:
        rows = tiled.select("tile", "bucket", "doc", "is_settled").join(
            candidates, "doc"
        )
        schema = f"bucket bigint, doc {DOC_TYPE}, root {DOC_TYPE}, is_settled boolean"
        return map_groups(
            rows, "tile", lambda *args: _verify_tiles(*args, config), schema
        )

    bucket = col("bucket")
    doc = col("doc")
    n_parts = col("parts")
    is_leader = doc == col("leader")
    leader_parts = when(is_leader, sequence(lit(0), n_parts - 1))
    first_pass_edges = materialise(
        verify(
            members.withColumn(
                "part",
                explode(leader_parts.otherwise(F.array(assign_part(doc, n_parts)))),
            )
            .withColumn("tile", xxhash64("bucket", "part"))
            .withColumn("is_settled", is_leader)
        )
    )

    # Settled members are already connected to the bucket leader, so skip comparisons between them.
    is_settled = col("is_settled")
    large_buckets = materialise(
        members.filter(n_parts > 1)
        .join(first_pass_edges, ["bucket", "doc"], "left")
        .select(
            bucket, doc, "weight", coalesce(is_settled, is_leader).alias("is_settled")
        )
    )
    open_parts, settled_parts = (
        ceil(F.sum(col("weight") * condition.cast("int")) / config.tile_shingles).alias(
            name
        )
        for name, condition in (("open", ~is_settled), ("settled", is_settled))
    )
    part_counts = materialise(
        large_buckets.groupBy(bucket).agg(open_parts, settled_parts).filter("open > 0")
    )
    n_open = col("open")
    n_settled = col("settled")
    tiles = when(
        is_settled, tile_keys(bucket, n_open + assign_part(doc, n_settled), n_open)
    ).otherwise(tile_keys(bucket, assign_part(doc, n_open), n_open + n_settled))
    second_pass_edges = verify(
        large_buckets.join(part_counts, "bucket").withColumn("tile", explode(tiles))
    )
    return first_pass_edges.union(second_pass_edges).selectExpr(
        "doc AS node", "root AS neighbour"
    )


def _verify_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, config: MinHashConfig
) -> Batches:
    halves = batch["halves"].flatten().to_numpy().reshape(len(batch), 2, -1)
    is_settled = batch["is_settled"].to_numpy(zero_copy_only=False)
    roots = np.empty(len(batch), np.int64)
    for start, end in pairwise(offsets.tolist()):
        tile = slice(start, end)
        tile_inputs = batch["text"][tile], halves[tile, 1], is_settled[tile]
        roots[tile] = start + _spanning_forest(*tile_inputs, config)
    non_roots = np.flatnonzero(roots != np.arange(len(batch)))
    yield pa.record_batch(
        {
            "bucket": batch["bucket"].take(non_roots),
            "doc": batch["doc"].take(non_roots),
            "root": batch["doc"].take(roots[non_roots]),
            "is_settled": is_settled[roots[non_roots]],
        }
    )


def _spanning_forest(
    texts: pa.Array,
    right_halves: np.ndarray,
    is_settled: np.ndarray,
    config: MinHashConfig,
) -> np.ndarray:
    """Return the component root of each tile member, preferring a settled member as the root."""
    chunks = [
        shingle_sets(texts[rows], config.shingle_words)
        for rows in iter_chunk_slices(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    shingles = np.concatenate([hashes for hashes, _ in chunks])
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    n_shared = segment_sums(is_shared, lengths_to_offsets(sizes), np.int64)
    starts = lengths_to_offsets(n_shared)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= config.percent * (size_sum - overlap)

    roots = np.where(is_settled, is_settled.argmax(), np.arange(len(texts)))
    is_in_member = np.zeros(len(doc_freqs), bool)
    eligible = np.flatnonzero(meets_threshold(n_shared, sizes + n_shared))
    for next_index, member in enumerate(eligible[:-1], 1):
        candidates = eligible[next_index:][
            roots[eligible[next_index:]] != roots[member]
        ]
        max_overlap = np.minimum(n_shared[candidates], n_shared[member])
        candidates = candidates[
            meets_threshold(max_overlap, sizes[candidates] + sizes[member])
        ]
        candidates = candidates[
            (right_halves[candidates] == right_halves[member]).any(axis=1)
        ]
        if not len(candidates):
            continue
        member_shingles = shingle_ids[starts[member] : starts[member + 1]]
        is_in_member[member_shingles] = True
        hits = is_in_member[
            shingle_ids[concat_ranges(starts[candidates], n_shared[candidates])]
        ]
        is_in_member[member_shingles] = False
        overlap = segment_sums(hits, lengths_to_offsets(n_shared[candidates]), np.int64)
        roots_to_merge = roots[
            np.append(
                member,
                candidates[meets_threshold(overlap, sizes[candidates] + sizes[member])],
            )
        ]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge[
            is_settled[roots_to_merge].argmax()
        ]
    return roots
