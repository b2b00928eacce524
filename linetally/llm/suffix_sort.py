"""Blockwise suffix sorting with a difference cover (Kärkkäinen, TCS 2007).

For any two positions, a common shift smaller than the period maps both into the difference cover
sample. Once the sampled suffixes are ranked, a comparison therefore reads at most one period of
text, however long the common prefix. The suffix array is produced one bucket at a time, so only the
sample ranks and the current bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from linetally.llm.arrays import offsets_to_segment_ids, concat_ranges, run_offsets
from linetally.llm.texts import uint64_windows

PERIOD = 32
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 2**15

_IS_COVERED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_COVERED) - 1
_IS_SHIFT_COVERED = _IS_COVERED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_COMMON_SHIFT = (_IS_SHIFT_COVERED[:, None] & _IS_SHIFT_COVERED[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of a byte string. A suffix that is a prefix of another sorts first."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._octets = uint64_windows(data, padding=2 * PERIOD)
        self._sample_ranks = self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the sorted suffix positions in buckets. Equal 8-byte prefixes share a bucket."""
        samples_per_bucket = min(32, bucket_size)
        sample = np.sort(self._octet(suffixes[:: bucket_size // samples_per_bucket]))
        splitters = np.unique(sample[samples_per_bucket::samples_per_bucket])
        bucket_ids = np.empty(len(suffixes), np.min_scalar_type(len(splitters)))
        for start in range(0, len(suffixes), bucket_size):
            chunk = slice(start, start + bucket_size)
            bucket_ids[chunk] = np.searchsorted(splitters, self._octet(suffixes[chunk]))
        for bucket_id in range(len(splitters) + 1):
            positions = suffixes[np.flatnonzero(bucket_ids == bucket_id)].astype(
                np.int64
            )
            if len(positions):
                yield self._resolve_ties(*self._sort_by_period(positions))

    def _octet(self, positions: np.ndarray) -> np.ndarray:
        return self._octets[positions].byteswap()

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``PERIOD`` bytes and mark the start of each run of ties."""
        keys = self._octet(positions)
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        is_run_start = np.append(True, keys[1:] != keys[:-1])
        for depth in range(8, PERIOD, 8):
            _refine_ties(positions, is_run_start, self._octet(positions + depth))
        _refine_ties(
            positions, is_run_start, np.minimum(self._size - positions, PERIOD)
        )
        return positions, is_run_start

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only visits sampled positions."""
        periods = np.arange(0, self._size + 1, PERIOD)
        positions, is_run_start = self._sort_by_period(
            np.add.outer(periods, DIFFERENCE_COVER).ravel()
        )
        samples = _sample_index(positions)
        indices = np.arange(len(positions))
        ranks = np.empty(len(samples), np.int32)
        stride = len(DIFFERENCE_COVER)
        while len(samples):
            offsets = run_offsets(is_run_start)
            sizes = np.diff(offsets)
            ranks[samples] = np.repeat(indices[offsets[:-1]], sizes)
            tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
            samples = samples[tied]
            indices = indices[tied]
            is_run_start = is_run_start[tied]
            _refine_ties(samples, is_run_start, ranks[samples + stride])
            stride *= 2
        return ranks

    def _resolve_ties(
        self, positions: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all runs of ties at once, comparing suffixes by their shifted sample ranks."""
        offsets = run_offsets(is_run_start)
        starts, sizes = offsets[:-1], np.diff(offsets)
        while len(tied := np.flatnonzero(sizes > 1)):
            starts, sizes = starts[tied], sizes[tied]
            indices = concat_ranges(starts, sizes)
            suffixes = positions[indices]
            pivots = np.repeat(positions[starts + sizes // 2], sizes)
            shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            ranks = self._sample_ranks[_sample_index(suffixes + shift)]
            pivot_ranks = self._sample_ranks[_sample_index(pivots + shift)]
            side = np.repeat(3 * np.arange(len(sizes)) + 1, sizes) + np.sign(
                ranks - pivot_ranks
            )
            positions[indices] = suffixes[np.argsort(side, kind="stable")]
            n_less, _, n_greater = (
                np.bincount(side, minlength=3 * len(sizes)).reshape(-1, 3).T
            )
            starts = np.append(starts, starts + n_less + 1)
            sizes = np.append(n_less, n_greater)
        return positions


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]


def _refine_ties(
    values: np.ndarray, is_run_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each run of ties in place by a secondary key, and split it where the key changes."""
    changes = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_run_start[1:])
    if not len(changes):
        return
    run_ids = offsets_to_segment_ids(run_offsets(is_run_start))
    needs_sort = np.zeros(run_ids[-1] + 1, bool)
    needs_sort[run_ids[changes]] = True
    indices = np.flatnonzero(needs_sort[run_ids])
    by_key = indices[np.argsort(keys[indices])]
    order = by_key[
        np.sort((run_ids[by_key] << 32) | np.arange(len(indices))) & (2**32 - 1)
    ]
    values[indices], keys = values[order], keys[order]
    is_run_start[indices[1:]] |= keys[1:] != keys[:-1]
