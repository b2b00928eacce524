"""Exact substring deduplication using blockwise suffix arrays.

Two suffixes match only if their first ``min_bytes`` bytes are equal. They then have the same
*anchor* (minimizer), the substring of those bytes with the smallest hash, so suffixes are
partitioned into blocks by anchor. Adjacent suffixes usually share an anchor and are shuffled to
their block as one *piece* of text. Each block's suffix array is built bucket by bucket with a
difference cover. In each interval of matching suffixes, all but the earliest occurrence are marked
for removal.

Hashes are only used for routing; matches are confirmed by comparing bytes. Identical pieces are
deduplicated before the shuffle. A block that is oversized because of a skewed anchor is
repartitioned with longer anchors instead of being sorted.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linetally.llm.arrays import (
    run_start_mask,
    deterministic_randoms,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from linetally.llm.batches import Batches, to_list_array, chunk_text_batches
from linetally.llm.keys import with_doc_key
from linetally.llm.suffix_sort import SuffixSorter
from linetally.llm.texts import Texts, uint64_windows
from linetally.storage.scratch import checkpoint_and_release

MIN_BYTES = 100
BLOCK_BYTES = 2**23

_SLICE_BYTES = 2**16
_BUFFER_BYTES = 2**25
_BLOCK_OVERFLOW_FACTOR = 2

_SPAN_TYPE = pa.struct(dict.fromkeys(("rank", "variant", "start", "end"), pa.int64()))
# Each shuffled row holds either a compressed payload of pieces for a block, or spans to remove.
_SHUFFLE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "parcel": pa.binary(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_LOCATION_DTYPE = np.dtype(
    [
        ("rank", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("anchor", "<u8"),
    ]
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same
    document. Substrings are matched against the original input, may overlap, and never cross
    documents. ``block_bytes`` is roughly how much text a task sorts at a time; it does not affect
    the result.

    For each row, returns ``doc_id``, ``n_bytes``, the merged removed ``spans`` (``start``
    inclusive, ``end`` exclusive), ``kept_bytes``, and those bytes decoded as ``text`` with U+FFFD
    for truncated characters. Null text is treated as empty. Ties on ``doc_id`` are broken by a hash
    of the text; exact duplicate rows are not deduplicated against each other.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    keyed_docs = with_doc_key(docs)
    spans = (
        _find_repeated_spans(keyed_docs.select("doc.*", "text"), min_bytes, block_bytes)
        .groupBy(struct("rank", "variant").alias("doc"))
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    deduplicated = (
        keyed_docs.join(spans, "doc", "left")
        .selectExpr("bigint(row.doc_id) AS doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
            "kept_bytes binary",
        )
    )
    return deduplicated.withColumn(
        "text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


class Pieces:
    """Text segments stored as zero-padded rows of ``data``, with source locations in ``places``.

    A piece represents every suffix whose first ``min_bytes`` bytes lie entirely within it.
    """

    def __init__(self, places: np.ndarray, data: np.ndarray):
        self.places, self.data = places, data

    def __getitem__(self, indices: np.ndarray) -> "Pieces":
        return Pieces(self.places.take(indices), self.data.take(indices, axis=0))

    @staticmethod
    def join(parts: list["Pieces"]) -> "Pieces":
        places = np.concatenate([part.places.view(np.uint8) for part in parts]).view(
            _LOCATION_DTYPE
        )
        return Pieces(places, np.concatenate([part.data for part in parts]))

    def texts(self) -> Texts:
        sizes = self.places["size"]
        return Texts(
            self.data[_prefix_masks(self.data.shape[1])[sizes]],
            lengths_to_offsets(sizes),
        )

    def pack(self) -> bytes:
        """Compress the pieces. Locations are split into byte planes, which are mostly constant."""
        byte_planes = self.places.view(np.uint8).reshape(len(self.places), -1).T
        header = zstandard.compress(byte_planes.tobytes(), 1)
        return (
            len(header).to_bytes(4)
            + header
            + zstandard.compress(self.data.tobytes(), 3)
        )

    @staticmethod
    def unpack(payload: bytes) -> "Pieces":
        header_end = 4 + int.from_bytes(payload[:4])
        byte_planes = np.frombuffer(
            zstandard.decompress(payload[4:header_end]), np.uint8
        )
        places = (
            byte_planes.reshape(_LOCATION_DTYPE.itemsize, -1)
            .T.flatten()
            .view(_LOCATION_DTYPE)
        )
        data = np.frombuffer(zstandard.decompress(payload[header_end:]), np.uint8)
        return Pieces(places, data.reshape(len(places), -1))


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return unmerged spans to remove, retrying oversized blocks with longer anchors."""
    schema = from_arrow_schema(_SHUFFLE_SCHEMA)
    pending = texts
    spans = texts.sparkSession.createDataFrame(pa.schema(_SPAN_TYPE).empty_table())
    num_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    for anchor_bytes in sorted(
        {max(8, min_bytes * sixths // 6) for sixths in (1, 4, 6)}
    ):
        if not num_bytes:
            break
        suffixes_per_piece = (min_bytes - anchor_bytes + 2) / 2
        num_blocks = (
            1
            + int(num_bytes * (1 + (min_bytes - 1) / suffixes_per_piece)) // block_bytes
        )
        # Full-length anchors distribute distinct substrings evenly, so no size limit is needed.
        max_bytes = (
            _BLOCK_OVERFLOW_FACTOR * block_bytes if anchor_bytes < min_bytes else np.inf
        )
        result = checkpoint_and_release(
            pending.mapInArrow(
                _BlockPartitioner(min_bytes, anchor_bytes, num_blocks), schema
            )
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(_BlockSorter(min_bytes, max_bytes), schema)
        )
        spans = spans.union(result.select(inline("spans")))
        pending = result.where("parcel IS NOT NULL").select("parcel")
        num_bytes = result.agg(F.sum("size")).first()[0]
    return spans


class _BlockPartitioner:
    """Splits documents, or payloads from oversized blocks, into per-block payloads."""

    def __init__(self, min_bytes: int, anchor_bytes: int, num_blocks: int):
        self._min_bytes = min_bytes
        self._anchor_bytes = anchor_bytes
        self._blocks = num_blocks
        self._width = (2 * min_bytes - anchor_bytes + 7) // 8 * 8

    def __call__(self, batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for texts, places in chain.from_iterable(
            map(_iter_texts_with_locations, batches)
        ):
            for start in range(0, len(texts.data) - self._min_bytes + 1, _SLICE_BYTES):
                buffer.append(self._cut(texts, places, start))
                buffered_bytes += buffer[-1].data.size
                if buffered_bytes >= _BUFFER_BYTES:
                    pieces = Pieces.join(buffer)
                    buffer = []
                    buffered_bytes = 0
                    yield from self._send(pieces)
        if buffered_bytes:
            yield from self._send(Pieces.join(buffer))

    def _cut(self, texts: Texts, places: np.ndarray, slice_start: int) -> Pieces:
        """Build the pieces for the suffixes that start in one slice of the texts."""
        data = texts.data[
            slice_start : slice_start + _SLICE_BYTES + self._min_bytes - 1
        ]
        hashes = _substring_hashes(data, self._anchor_bytes)
        anchors = _leftmost_minima(hashes, self._min_bytes - self._anchor_bytes + 1)
        is_start = run_start_mask(anchors)
        offsets = texts.offsets - slice_start
        is_start[offsets[(offsets >= 0) & (offsets < len(is_start))]] = True
        runs = run_offsets(is_start)
        text_ids = np.searchsorted(offsets, runs[:-1], "right") - 1
        sizes = (
            np.minimum(runs[1:] + self._min_bytes - 1, offsets[text_ids + 1])
            - runs[:-1]
        )
        valid = np.flatnonzero(sizes >= self._min_bytes)
        starts = runs[valid]
        sizes = sizes[valid]
        text_ids = text_ids[valid]

        places = places.take(text_ids)
        places["start"] += starts - offsets[text_ids]
        places["size"], places["anchor"] = sizes, mix64(hashes[anchors[starts]])
        rows = sliding_window_view(np.pad(data, (0, self._width)), self._width)[starts]
        rows *= _prefix_masks(self._width)[sizes].view(np.uint8)
        return Pieces(places, rows)

    def _send(self, pieces: Pieces) -> Batches:
        is_duplicate, is_later = _find_duplicate_pieces(pieces)
        anchors = pieces.places["anchor"]
        block_ids = (anchors >> 32).astype(np.int64) % self._blocks
        anchors &= 2**24 - 1
        dupes = pieces.places[is_later]
        yield _build_span_batch(
            block_ids[0], dupes, dupes["start"], dupes["start"] + dupes["size"]
        )

        order = np.flatnonzero(~is_duplicate)
        order = order[np.argsort(block_ids[order], kind="stable")]
        offsets = run_offsets(run_start_mask(block_ids[order]))
        payloads = [pieces[order[start:end]].pack() for start, end in pairwise(offsets)]
        sizes = np.add.reduceat(
            pieces.places["size"][order], offsets[:-1], dtype=np.int64
        )
        columns = [
            block_ids[order[offsets[:-1]]],
            sizes,
            payloads,
            [None] * len(payloads),
        ]
        yield pa.record_batch(columns, _SHUFFLE_SCHEMA)


class _BlockSorter:
    """Finds duplicate spans in blocks of at most ``max_bytes``, and passes other rows through."""

    def __init__(self, min_bytes: int, max_bytes: float):
        self._min_bytes = min_bytes
        self._limit = max_bytes

    def __call__(self, batches: Batches) -> Batches:
        for block_id, parts in groupby(_split_by_block(batches), key=itemgetter(0)):
            buffer, total_bytes = [], 0
            for _, part in parts:
                yield part.filter(part["parcel"].is_null())
                buffer.append(part.filter(part["parcel"].is_valid()))
                total_bytes += part["size"].to_numpy().sum()
                if total_bytes > self._limit:
                    yield from buffer
                    buffer = []
            payloads = [
                payload for part in buffer for payload in part["parcel"].to_pylist()
            ]
            if payloads:
                pieces = _filter_shared_anchors(
                    Pieces.join(list(map(Pieces.unpack, payloads)))
                )
                yield _build_span_batch(
                    block_id, *_find_duplicate_occurrences(pieces, self._min_bytes)
                )


def _find_duplicate_occurrences(
    pieces: Pieces, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the locations, starts and ends of a block's substrings that also occur earlier."""
    places = pieces.places
    pieces = pieces[np.lexsort((places["start"], places["variant"], places["rank"]))]
    texts = pieces.texts()
    suffixes = concat_ranges(
        texts.offsets[:-1], pieces.places["size"] - min_bytes + 1
    ).astype(np.int32)
    prefixes = np.ndarray(
        max(len(texts.data) - min_bytes + 1, 0),
        f"S{min_bytes}",
        texts.data,
        strides=(1,),
    )
    # Corpus order is by document index (high 32 bits), then by byte offset within the document.
    shifts = pieces.places["start"] - texts.offsets[:-1]
    doc_idx = np.cumsum(run_start_mask(pieces.places["rank"], pieces.places["variant"]))
    corpus_offsets = (doc_idx << 32) + shifts
    piece_ids = np.repeat(np.arange(len(shifts), dtype=np.int32), pieces.places["size"])
    is_later = np.zeros(len(texts.data), bool)
    for bucket in SuffixSorter(texts.data).sorted_buckets(suffixes):
        intervals = run_offsets(run_start_mask(prefixes[bucket]))
        corpus_positions = bucket + corpus_offsets[piece_ids[bucket]]
        earliest = np.minimum.reduceat(corpus_positions, intervals[:-1])
        is_later[bucket] = corpus_positions > np.repeat(earliest, np.diff(intervals))

    starts, ends = np.flatnonzero(np.diff(is_later, prepend=False)).reshape(-1, 2).T
    shift = shifts[piece_ids[starts]]
    return (
        pieces.places[piece_ids[starts]],
        starts + shift,
        ends + shift + min_bytes - 1,
    )


def _filter_shared_anchors(pieces: Pieces) -> Pieces:
    """Drop pieces with a unique anchor, since a match requires two pieces with the same anchor."""
    _, inverse, counts = np.unique(
        pieces.places["anchor"], return_inverse=True, return_counts=True
    )
    return pieces[np.flatnonzero(counts[inverse] > 1)]


def _find_duplicate_pieces(pieces: Pieces) -> np.ndarray:
    """Return two masks: all duplicate pieces, and those located after their first occurrence."""
    places = pieces.places
    chunks = pieces.data.view(np.uint64)
    digests = (
        chunks @ (deterministic_randoms(chunks.shape[1], seed=7) | 1) + places["anchor"]
    )
    _, group_ids, counts = np.unique(digests, return_inverse=True, return_counts=True)
    order = np.flatnonzero(counts[group_ids] > 1)
    sort_keys = (
        places["start"],
        places["variant"],
        places["rank"],
        places["size"],
        group_ids,
    )
    order = order[np.lexsort([key[order] for key in sort_keys])]
    contents = pieces.data.view(f"S{pieces.data.shape[1]}")[order, 0]
    is_first = run_start_mask(group_ids[order], places["size"][order], contents)
    first_indices = order[is_first][np.cumsum(is_first) - 1]
    masks = np.zeros((2, len(places)), bool)
    masks[:, order] = ~is_first, places[order] != places[first_indices]
    return masks


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    windows = uint64_windows(data).copy()
    count = len(data) - size + 1
    offsets = [*range(0, size - 8, 8), size - 8]
    hashes = np.zeros(count, np.uint64)
    for offset, factor in zip(
        offsets, deterministic_randoms(len(offsets), seed=size) | 1, strict=True
    ):
        hashes += windows[offset : offset + count] * factor
    return hashes


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each window's leftmost minimum, comparing the upper 32 hash bits."""
    low_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~low_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & low_mask).view(np.int64)


def _prefix_masks(width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool)


def _iter_texts_with_locations(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Texts, np.ndarray]]:
    if "parcel" in batch.schema.names:
        for payload in batch["parcel"]:
            pieces = Pieces.unpack(payload.as_py())
            yield pieces.texts(), pieces.places
    else:
        for chunk in chunk_text_batches([batch]):
            places = np.zeros(len(chunk), _LOCATION_DTYPE)
            places["rank"], places["variant"] = chunk["rank"], chunk["variant"]
            yield Texts.of(chunk["text"]), places


def _split_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, end in pairwise(run_offsets(run_start_mask(block_ids))):
            yield block_ids[start], batch[start:end]


def _build_span_batch(
    block_id: int, places: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((places["variant"], places["rank"]))
    ranks = places["rank"][order]
    variants = places["variant"][order]
    is_doc_start = run_start_mask(ranks, variants)
    doc_idx, starts, ends = _merge_spans(
        np.cumsum(is_doc_start) - 1, starts[order], ends[order]
    )
    fields = [
        ranks[is_doc_start][doc_idx],
        variants[is_doc_start][doc_idx],
        starts,
        ends,
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(fields, fields=_SPAN_TYPE),
        np.array([0, len(doc_idx)]),
    )
    return pa.record_batch([[block_id], [0], [None], spans], _SHUFFLE_SCHEMA)


def _merge_spans(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each document and return them sorted."""
    base = doc_idx.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    return starts >> 32, starts & (2**32 - 1), ends & (2**32 - 1)


def _remove_spans(batches: Batches) -> Batches:
    for batch in chunk_text_batches(batches, 2**21):
        texts, raw_spans = Texts.of(batch["text"]), batch["spans"]
        raw_doc_idx = np.repeat(
            np.arange(len(batch)), raw_spans.value_lengths().fill_null(0)
        )
        bounds = (field.to_numpy() for field in raw_spans.flatten().flatten())
        doc_idx, starts, ends = _merge_spans(raw_doc_idx, *bounds)
        span_offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))

        split_points = (
            np.column_stack([starts, ends]) + texts.offsets[doc_idx, None]
        ).ravel()
        segment_lengths = np.diff(split_points, prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        deduplicated = Texts(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept_bytes": deduplicated.to_arrow(),
            }
        )
