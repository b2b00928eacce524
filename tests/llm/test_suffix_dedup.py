"""Test suffix sorting and substring deduplication against brute-force implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.queries import read_corpus_table, suffix_array_dedup
from linetally.llm.suffix_dedup import remove_repeated_substrings
from linetally.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import doc_id_sort_key, generate_text, table


def brute_force_substring_dedup(rows, min_bytes=100):
    """Return a Counter of each row's (doc ID, byte length, removed span count, retained bytes)."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: doc_id_sort_key(row[0])):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
            kept_bytes,
        )
    return Counter(results[row] for row in rows)


def removed(docs_df, **options):
    rows = remove_repeated_substrings(docs_df, **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept_bytes)) for r in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("\0ab", max_size=40), st.integers(1, 40)), max_size=4)
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(repeats):
    text = "".join(pattern * count for pattern, count in repeats).encode()
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    suffix_array = [
        int(x)
        for bucket in sorter.sorted_buckets(np.arange(len(text)), 64)
        for x in bucket
    ]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize("block_bytes", [2**23, 3000])
def test_edge_cases_match_brute_force_with_and_without_block_overflow(
    spark, block_bytes
):
    passage = generate_text(1, 60)
    shared_fragment = generate_text(2, 20)[:80]
    letters = "".join(random.Random(3).choices("abcdefgh", k=300))
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 101,
        "b" * 100,
        "\0" * 250,
        "xyz" * 5000,
    ]
    texts += [
        letters,
        f"1{letters[:99]}2",
        f"3{letters[100:200]}4",
        letters[:60],
        letters[60:120],
    ]
    texts += [
        f"é{passage}é",
        f"ñ{passage}ü",
        passage + generate_text(4, 30_000) + passage,
    ]
    texts += [
        generate_text(seed, 12) + shared_fragment + generate_text(-seed, 12)
        for seed in range(10, 150)
    ]
    texts += [f"{seed} {passage}" for seed in range(60)]
    rows = [
        *enumerate(texts),
        (None, passage),
        (-5, generate_text(5, 50)),
        (-5, generate_text(5, 50)),
    ]
    random.Random(6).shuffle(rows)
    assert removed(
        table(spark, rows), block_bytes=block_bytes
    ) == brute_force_substring_dedup(rows)


def test_deduplicates_substrings_across_texts_with_same_id(spark):
    passage = generate_text(1, 60)
    rows = removed(table(spark, [(1, f"x{passage}"), (1, f"y{passage}")]))
    assert sorted(len(kept_bytes) for *_, kept_bytes in rows) == [
        1,
        1 + len(passage.encode()),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not removed(table(spark, []))


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert set(suffix_array_dedup(spark, data_dir).collect()) == {
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, kept_bytes in brute_force_substring_dedup(
            docs
        )
    }
