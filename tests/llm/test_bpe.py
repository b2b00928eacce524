"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linetally.llm import bpe
from linetally.llm.bpe_vocabulary import Vocabulary
from linetally.llm.queries import bpe_round_trip, read_corpus_table
from tests.llm.corpus import generate_text, table

TOKENIZER_PATH = bpe.default_tokenizer_path()
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = Vocabulary(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    "t",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "\0",
]
EDGE_CASE_FRAGMENTS += [
    "a",
    "the",
    "é",
    "日本",
    "7",
    "½",
    ".",
    "!",
    "😀",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def library_ids(text):
    return np.array(
        LIBRARY.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoding_matches_reference_and_round_trips(texts):
    ids = bpe.encode(pa.array(texts, pa.string()), VOCABULARY)
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    assert bpe.decode(ids, VOCABULARY).to_pylist() == texts


def test_encoding_matches_reference_for_mixed_edge_case_fragments():
    random_choices = random.Random(1).choices
    texts = [
        "".join(random_choices(EDGE_CASE_FRAGMENTS, k=size))
        for size in (1, 2, 3, 5, 40) * 600
    ]
    assert bpe.encode(pa.array(texts), VOCABULARY).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "=", " ", "etaoin", "0123456789", "日本語の"]
)
def test_encoding_matches_reference_for_long_text_without_word_boundaries(alphabet):
    texts = [
        "".join(random.Random(2).choices(alphabet, k=size)) for size in (48, 49, 20_001)
    ]
    assert bpe.encode(pa.array(texts), VOCABULARY).to_pylist() == list(
        map(library_ids, texts)
    )


def test_forced_boundaries_only_split_byte_pairs_absent_from_all_tokens():
    assert not bpe.forced_boundaries(
        np.frombuffer(b" there", np.uint8), VOCABULARY
    ).any()
    assert bpe.forced_boundaries(
        np.frombuffer("日本語".encode(), np.uint8), VOCABULARY
    ).any()


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids():
    token_ids = np.random.default_rng(3).choice(
        [*range(94, 300), 50256, 60000], (200, 8)
    )
    decoded = bpe.decode(
        pa.array([row.astype("<u4").tobytes() for row in token_ids]), VOCABULARY
    )
    assert decoded.to_pylist() == LIBRARY.decode_batch(
        token_ids.tolist(), skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip_and_preserve_columns(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "it's"),
        (2, "it's"),
        (3, generate_text(1, 400_000)),
    ]
    decoded_rows = bpe.decode_documents(
        bpe.encode_documents(table(spark, rows), TOKENIZER_PATH), TOKENIZER_PATH
    ).collect()
    assert [(row.doc_id, row.text) for row in decoded_rows] == rows
    for row in decoded_rows:
        assert (row.decoded, row.row) == (row.text or "", "own row")
        assert 4 * row.n_tokens == len(row.token_ids)
    assert bpe.encode_and_decode(table(spark, []), TOKENIZER_PATH).collect() == []


def test_round_trip_query_digests_match_reference(spark, sample_dir):
    expected = {}
    for doc in read_corpus_table(spark, sample_dir, "documents").collect():
        ids = library_ids(doc.text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        )
        expected[doc.doc_id] = (doc.doc_id, len(ids) // 4, *digests)
    assert {
        row.doc_id: row for row in bpe_round_trip(spark, sample_dir).collect()
    } == expected
