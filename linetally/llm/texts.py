"""Vectorized tokenization and hashing over packed byte arrays, with no Python object per word."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linetally.llm.arrays import (
    GOLDEN_GAMMA,
    deterministic_randoms,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

SPACE, LETTER, IDEOGRAPH, SYMBOL = range(4)
_UNKNOWN_CHAR_CLASS = 255


@dataclass(frozen=True)
class Texts:
    """Texts packed into one byte array. Text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Self:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. The words of text ``i`` are at ``offsets[i] : offsets[i + 1]``.

    ``heads`` holds each word's first eight bytes as a uint64, and ``sizes`` its length in bytes.
    """

    hashes: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


class CharacterClassifier:
    """Maps each byte of valid UTF-8 to its character's class, caching results per code point."""

    def __init__(self, classify_char: Callable[[str], int]):
        self._kind_of = classify_char
        self._kinds = np.array(
            [classify_char(chr(code)) for code in range(256)], np.uint8
        )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        char_classes = translate(data, self._kinds[:256])
        starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[starts].astype(np.int64)
        sizes = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x7F >> sizes)
        for step in range(1, sizes.max(initial=0)):
            extended = (code_points << 6) | (
                data.take(starts + step, mode="clip") & 0x3F
            )
            code_points = np.where(step < sizes, extended, code_points)
        char_classes[concat_ranges(starts, sizes)] = np.repeat(
            self._look_up(code_points), sizes
        )
        return char_classes

    def _look_up(self, code_points: np.ndarray) -> np.ndarray:
        num_missing = code_points.max(initial=0) + 1 - len(self._kinds)
        if num_missing > 0:
            self._kinds = np.pad(
                self._kinds, (0, num_missing), constant_values=_UNKNOWN_CHAR_CLASS
            )
        for code in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN_CHAR_CLASS]
        ):
            self._kinds[code] = self._kind_of(chr(code))
        return self._kinds[code_points]


def plain_kind(character: str) -> int:
    """Return the default character class used for tokenization.

    Letters, digits and combining marks form words. Each Chinese or Japanese character is a word.
    """
    if character.isspace():
        return SPACE
    if unicodedata.category(character)[0] not in "LNM":
        return SYMBOL
    return IDEOGRAPH if 0x3040 <= ord(character) <= 0x9FFF else LETTER


_default_char_classifier = CharacterClassifier(plain_kind)


def tokenize_words(texts: Texts, with_symbols: bool = False) -> Words:
    """Tokenize valid UTF-8. Runs of symbols are words if ``with_symbols``, otherwise delimiters."""
    char_classes = _default_char_classifier(texts.data)
    if not with_symbols:
        char_classes *= char_classes != SYMBOL
    return split_words(
        texts, char_classes, (char_classes == IDEOGRAPH) & (texts.data >= 0xC0)
    )


def tokenize_normalized(array: pa.Array) -> Words:
    """Tokenize a string column, ignoring differences in case, whitespace and punctuation."""
    return tokenize_words(Texts.of(pc.utf8_lower(array)))


def split_words(
    texts: Texts, char_classes: np.ndarray, is_word_start: np.ndarray | bool = False
) -> Words:
    """Split texts into words: maximal runs of bytes in one character class other than ``SPACE``."""
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[:-1] |= is_word_start
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(char_classes[boundaries[:-1]] != SPACE)
    starts = boundaries[word_runs]
    sizes = boundaries[word_runs + 1] - starts

    windows = uint64_windows(texts.data)
    heads = windows[starts] & BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix64(heads + sizes.view(np.uint64) * GOLDEN_GAMMA)
    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) // 8
    idx = np.repeat(long_words, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tails = windows[starts[idx] + offsets] & BYTE_MASKS.take(
        sizes[idx] - offsets, mode="clip"
    )
    tails = mix64(tails - offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_words] += np.add.reduceat(tails, lengths_to_offsets(tail_counts)[:-1])
    return Words(hashes, heads, sizes, np.searchsorted(starts, texts.offsets))


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes and per-text offsets of all ``width``-word shingles.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    counts = np.diff(offsets)
    num_shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    shingle_offsets = lengths_to_offsets(num_shingles)
    starts = concat_ranges(offsets[:-1], num_shingles)
    hashes = word_hashes[starts]
    for step, factor in enumerate(deterministic_randoms(width - 1, seed=3) | 1, 1):
        next_hashes = word_hashes.take(starts + step, mode="clip")
        next_hashes[shingle_offsets[:-1][(counts > 0) & (counts <= step)]] = 0
        hashes += next_hashes * factor
    return mix64(hashes), shingle_offsets


def uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8 bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for 256 one-byte entries, several times faster than indexing."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table for ``translate`` that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))
