"""An array-backed byte-level BPE vocabulary that applies merges to text fragments."""

import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa

from linetally.llm.arrays import HashIndex, mix64, lengths_to_offsets, concat_ranges
from linetally.llm.batches import to_list_array
from linetally.llm.texts import Texts

_NO_MERGE = 2**32 - 1
_SHORT_FRAGMENT_BYTES = 48


class Vocabulary:
    """Tokens and merges loaded from a GPT-2-style ``tokenizers`` JSON file.

    ``is_joinable[256 * a + b]`` is true if byte ``b`` follows byte ``a`` in any non-special token.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        ids = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        special_tokens = {
            token_id: content for content, token_id in self.special_ids.items()
        }
        regular_tokens = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in ids.items()
            if token_id not in special_tokens
        }
        tokens = regular_tokens | special_tokens
        self.tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )

        byte_pairs = {
            256 * a + b
            for token in regular_tokens.values()
            for a, b in zip(token, token[1:])
        }
        self.is_joinable = np.isin(np.arange(2**16), list(byte_pairs))

        self._byte_ids = np.array(
            [ids[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.uint32
        )
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self._merges = np.array(merge_rules, np.uint32).reshape(-1, 3)
        self._merge_index = HashIndex(
            _pair_hashes(self._merges[:, 0], self._merges[:, 1])
        )
        self._merge_of_pair = {}

    def encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode each fragment independently, merging by lowest rank and then leftmost position."""
        texts = Texts.of(fragments)
        symbols = self._byte_ids[texts.data]
        starts = texts.offsets[:-1]
        counts = np.diff(texts.offsets)
        sizes = counts.copy()
        for content, token_id in self.special_ids.items():
            if (idx := fragments.index(content).as_py()) >= 0:
                symbols[starts[idx]], sizes[idx] = token_id, 1

        # Batch short fragments into one matrix per width; each merge moves a row down one width.
        active = np.empty(0, np.int64)
        rows = np.empty((0, _SHORT_FRAGMENT_BYTES), np.uint32)
        for width in range(_SHORT_FRAGMENT_BYTES, 0, -1):
            incoming = np.flatnonzero(sizes == width)
            active = np.concatenate([active, incoming])
            rows = np.concatenate(
                [rows, symbols[starts[incoming, None] + np.arange(width)]]
            )
            is_final, merged_rows = self._merge_once(rows)
            symbols[starts[active[is_final], None] + np.arange(width)] = rows[is_final]
            counts[active[is_final]] = width
            active, rows = active[~is_final], merged_rows

        for idx in np.flatnonzero(sizes > _SHORT_FRAGMENT_BYTES):
            fragment = symbols[starts[idx] : starts[idx] + sizes[idx]]
            merged = self._merge_long(fragment.tolist())
            fragment[: len(merged)], counts[idx] = merged, len(merged)
        return to_list_array(
            symbols[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of fully merged rows, and the remaining rows after one more merge."""
        left, right = rows[:, :-1], rows[:, 1:]
        if not left.size:
            return np.ones(len(rows), bool), left[:0]
        ranks = self._merge_index.find(_pair_hashes(left, right).ravel())
        ranks = ranks.view(np.uint32).reshape(left.shape)
        best_pos = ranks.argmin(axis=1)
        best_rank = ranks[np.arange(len(rows)), best_pos]
        can_merge = best_rank != _NO_MERGE
        merged = np.where(np.arange(left.shape[1]) < best_pos[:, None], left, right)[
            can_merge
        ]
        merged[np.arange(len(merged)), best_pos[can_merge]] = self._merges[
            best_rank[can_merge], 2
        ]
        return ~can_merge, merged

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Merge a long fragment in O(n log n) time using a heap and a linked list."""
        if not self._merge_of_pair:
            merges = enumerate(self._merges.tolist())
            self._merge_of_pair = {
                (a, b): (rank, merged) for rank, (a, b, merged) in merges
            }
        end = len(symbols)
        symbols.append(None)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def lookup_merge(pos: int) -> tuple[int, int] | None:
            return self._merge_of_pair.get((symbols[pos], symbols[next_pos[pos]]))

        heap = sorted(
            (merge, pos) for pos in range(end) if (merge := lookup_merge(pos))
        )
        while heap:
            merge, pos = heapq.heappop(heap)
            if lookup_merge(pos) != merge:
                continue
            symbols[pos], symbols[next_pos[pos]] = merge[1], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if changed_pos >= 0 and (merge := lookup_merge(changed_pos)):
                    heapq.heappush(heap, (merge, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64((left.astype(np.uint64) << 32) | right)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Printable bytes keep their own code point; the rest use code points from U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(others)
    }


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )
