"""Test the array helpers shared by all operators against plain Python equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.arrays import HashIndex, deterministic_randoms
from linetally.llm.batches import iter_chunk_slices
from linetally.llm.minhash import shingle_sets
from linetally.llm.texts import tokenize_normalized


@settings(deadline=None)
@given(
    st.lists(st.text("aAb é\n\x00\x0b\xa0", max_size=40), max_size=5), st.integers(1, 4)
)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, shingle_size):
    def build_reference_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        return shingles - {()}

    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), shingle_size)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [build_reference_shingles(text) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_normalized_tokens_ignore_case_whitespace_and_punctuation():
    plain_tokens = tokenize_normalized(
        pa.array(["élan über 3 straßenbahnhaltestelle 日 本"])
    )
    formatted_tokens = tokenize_normalized(
        pa.array(["“ÉLAN”—Über\xa03,\nStraßenbahnhaltestelle!日本"])
    )
    assert plain_tokens.hashes.tolist() == formatted_tokens.hashes.tolist()
    assert len(set(plain_tokens.hashes)) == 6


def test_hash_index_finds_exactly_the_indexed_hashes():
    hashes = deterministic_randoms(20_000, seed=1)
    indices = HashIndex(hashes[:9000]).find(hashes)
    assert indices.tolist() == [*range(9000), *[-1] * 11_000]
    assert (HashIndex(hashes[:0]).find(hashes) == -1).all()


def test_chunks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a" * 100, "b" * 100, "c" * 5000, ""])
    assert list(iter_chunk_slices(texts, 400)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
