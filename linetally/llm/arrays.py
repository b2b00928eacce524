"""NumPy utilities for ragged arrays: hashes, ranges, runs and lookups."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def deterministic_randoms(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers, reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_GAMMA
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Mark the first element and each element that differs from the previous one in any key."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to start offsets, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Much faster than ``np.unique`` for integers."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in a sorted array."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class HashIndex:
    """O(1) lookup of distinct, uniformly distributed 64-bit hashes, bucketed by leading bits."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        prefix_bits = max(len(hashes).bit_length() + 2, 12)
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_starts = np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(self._hashes, bucket_starts).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original array, or -1 if it is not found."""
        positions = self._first.take((hashes >> self._shift).view(np.int64))
        pending = np.flatnonzero(self._hashes.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes.take(positions[pending]) < hashes[pending]]
        return np.where(
            self._hashes.take(positions) == hashes, self._places.take(positions), -1
        )
