"""An inverted index with batched block-max WAND search.

Blocks are aligned ranges of entry ids (Ding and Suel, SIGIR 2011; Dimopoulos, Nepomnyachiy and
Suel, WSDM 2013). A query skips blocks where the sum of its terms' maximum impacts is below the
threshold. In the remaining blocks, cursors advance from pivot to pivot and only pivots are scored.
Cursor updates are vectorised across queries with NumPy. Results match exhaustive scoring.
"""

from itertools import pairwise

import numpy as np

from linetally.llm.arrays import (
    HashIndex,
    run_start_mask,
    isin_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    sorted_distinct,
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

BLOCK_SIZE = 8
_FIRST_POSTING = np.array(
    [(mask & -mask).bit_length() - 1 for mask in range(2**BLOCK_SIZE)]
)
_POSTINGS_AFTER = np.array(
    [(0xFE << position) & 0xFF for position in range(BLOCK_SIZE)], np.uint8
)
_DEFERRED_SHARE = 0.4
_MAX_CURSORS_PER_BATCH = 2**19
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Finds all entries whose impacts for a query's terms sum to at least ``threshold``.

    Postings consist of term hashes, zero-based entry ids and positive impacts. Each entry's most
    common terms, up to a fraction of the threshold, are deferred: they are assumed to match during
    traversal and verified only for candidate hits. This avoids traversing the longest posting
    lists, whose terms appear in nearly every query.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        vocabulary, terms, frequency = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self.vocabulary = HashIndex(vocabulary)
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._blocks = int(entries.max(initial=0)) // BLOCK_SIZE + 1

        order = np.lexsort((terms, -frequency[terms], entries))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        cumulative_impacts = np.cumsum(impacts)
        cumulative_impacts -= (cumulative_impacts - impacts)[
            np.searchsorted(entries, entries)
        ]
        is_deferred = cumulative_impacts <= _DEFERRED_SHARE * threshold
        self._deferred_terms = terms[is_deferred]
        self._deferred_impacts = impacts[is_deferred]
        all_entries = np.arange(self._blocks * BLOCK_SIZE + 1)
        self._deferred_offsets = np.searchsorted(entries[is_deferred], all_entries)
        deferred_totals = segment_sums(self._deferred_impacts, self._deferred_offsets)
        self._needed = (self._threshold - deferred_totals).reshape(-1, BLOCK_SIZE)

        terms = terms[~is_deferred]
        entries = entries[~is_deferred]
        impacts = impacts[~is_deferred]
        keys, list_ids = np.unique(
            terms * self._blocks + entries // BLOCK_SIZE, return_inverse=True
        )
        self._list_offsets = np.searchsorted(
            keys // self._blocks, np.arange(len(vocabulary) + 1)
        )
        self._block_of_list = keys % self._blocks
        self._impacts = np.zeros((len(keys), BLOCK_SIZE))
        self._impacts[list_ids, entries % BLOCK_SIZE] = impacts
        self._maxima = self._impacts.max(axis=1)
        self._postings = np.packbits(
            self._impacts > 0, axis=1, bitorder="little"
        ).ravel()

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Hits:
        """Search (query id, term index) pairs and return each hit's query, entry and score."""
        pairs = sorted_distinct((queries << 32) | terms)
        queries, terms = pairs >> 32, pairs & (2**32 - 1)
        list_starts = self._list_offsets[terms]
        counts = self._list_offsets[terms + 1] - list_starts
        offsets = run_offsets(run_start_mask(queries))
        cumulative_cost = (
            lengths_to_offsets(counts)[offsets[:-1]]
            + queries[offsets[:-1]] * self._blocks
        )

        candidates = [(queries[:0], queries[:0], np.empty(0))]
        for start, end in pairwise(
            offsets[
                run_offsets(run_start_mask(cumulative_cost // _MAX_CURSORS_PER_BATCH))
            ]
        ):
            list_ids = concat_ranges(list_starts[start:end], counts[start:end])
            candidates += self._traverse(
                np.repeat(queries[start:end], counts[start:end]), list_ids
            )
        return self._complete(
            *map(np.concatenate, zip(*candidates, strict=True)), pairs
        )

    def _traverse(self, queries: np.ndarray, list_ids: np.ndarray) -> list[Hits]:
        """Collect candidate hits, advancing one cursor per query and posting list block.

        A cell is a (query, block) pair.
        """
        cells = (queries - queries[0]) * self._blocks + self._block_of_list[list_ids]
        num_cells = (queries[-1] - queries[0] + 1) * self._blocks
        upper_bounds = np.bincount(cells, self._maxima[list_ids], num_cells).reshape(
            -1, self._blocks
        )
        active = np.flatnonzero(
            (upper_bounds >= self._needed.min(axis=1)).ravel()[cells]
        )
        cells, list_ids = cells[active], list_ids[active]
        postings = self._postings[list_ids]
        candidates = []
        while len(list_ids):
            active_cells, cell_idx = np.unique(cells, return_inverse=True)
            query, block = np.divmod(active_cells, self._blocks)
            thresholds = self._needed[block]
            positions = cell_idx * BLOCK_SIZE + _FIRST_POSTING[postings]
            max_impacts = np.bincount(
                positions, self._maxima[list_ids], thresholds.size
            ).reshape(thresholds.shape)
            is_reachable = max_impacts.cumsum(axis=1) >= thresholds
            pivots = is_reachable.argmax(axis=1)
            has_pivot = is_reachable.any(axis=1)

            scores = np.bincount(
                cell_idx, self._impacts[list_ids, pivots[cell_idx]], len(pivots)
            )
            is_hit = has_pivot & (scores >= thresholds[np.arange(len(pivots)), pivots])
            candidates.append(
                (
                    queries[0] + query[is_hit],
                    (block * BLOCK_SIZE + pivots)[is_hit],
                    scores[is_hit],
                )
            )
            postings &= (_POSTINGS_AFTER[pivots] * has_pivot)[cell_idx]
            remaining = np.flatnonzero(postings)
            cells = cells[remaining]
            list_ids = list_ids[remaining]
            postings = postings[remaining]
        return candidates

    def _complete(
        self,
        queries: np.ndarray,
        entries: np.ndarray,
        scores: np.ndarray,
        pairs: np.ndarray,
    ) -> Hits:
        starts = self._deferred_offsets[entries]
        counts = self._deferred_offsets[entries + 1] - starts
        deferred_idx = concat_ranges(starts, counts)
        lookup_keys = (np.repeat(queries, counts) << 32) | self._deferred_terms[
            deferred_idx
        ]
        matched_impacts = self._deferred_impacts[deferred_idx] * isin_sorted(
            lookup_keys, pairs
        )
        scores = scores + segment_sums(matched_impacts, lengths_to_offsets(counts))
        is_hit = scores >= self._threshold
        return queries[is_hit], entries[is_hit], scores[is_hit]
