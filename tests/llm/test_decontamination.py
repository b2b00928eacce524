"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import numpy as np
import pytest

from linetally.llm.arrays import deterministic_randoms
from linetally.llm.block_max_wand import BlockMaxIndex
from linetally.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_leaks,
    split_items,
)
from linetally.llm.queries import benchmark_decontamination, read_corpus_table
from tests.llm.corpus import generate_text, table, words

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    term_probs = 1 / np.arange(1, 301) ** 0.6
    impacts = (rng.random((203, 300)) < term_probs / 2) * rng.random((203, 300))
    impacts /= impacts.sum(axis=1, keepdims=True)
    queries = np.concatenate([rng.random((3000, 300)) < term_probs, impacts > 0])
    hashes, (entries, terms) = deterministic_randoms(300, seed=1), np.nonzero(impacts)
    index = BlockMaxIndex(hashes[terms], entries, impacts[entries, terms], threshold)

    query_ids, query_terms = np.nonzero(queries)
    vocab_indices = index.vocabulary.find(hashes[query_terms])
    matched_queries, matched_entries, scores = index.search(
        query_ids[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]
    )
    all_scores = queries @ impacts.T
    assert sorted(zip(matched_queries, matched_entries)) == list(
        map(tuple, np.argwhere(all_scores >= threshold - 1e-9))
    )
    assert np.allclose(scores, all_scores[matched_queries, matched_entries])


def test_splits_items_at_answer_marker_question_mark_or_midpoint(spark):
    texts = ["Why? Say. Answer: so", "Who? Where? Here.", "a b c d e f", "word", None]
    items_df = split_items(
        table(spark, list(enumerate(texts)), "item_id bigint, text string")
    )
    assert [row[1:] for row in items_df.collect()] == [
        ("Why? Say. Answer:", " so"),
        ("Who? Where?", " Here."),
        ("a b ", "c d e f"),
        ("word", ""),
        ("", ""),
    ]


@pytest.mark.parametrize("index_words", [500_000, 200])
def test_detects_injected_leaks_without_false_positives(spark, index_words):
    question = generate_text(1, 25)
    answer = generate_text(2, 15)
    short_question = generate_text(3, 12)
    long_question = generate_text(4, 300)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, short_question, "yes"),
        (None, long_question, None),
    ]
    items += [(4, None, None), (5, "", "?")]
    edited_item = " ".join([*words(1, 25)[:12], "changed", *words(1, 25)[13:], answer])
    cases = [
        (
            f"{generate_text(5, 90_000)} {question} {answer} {generate_text(6, 50)}",
            [(1, 1, 1)],
        ),
        (question.upper().replace(" ", ",\n"), [(1, 1, 0)]),
        (f"{answer} {generate_text(7, 300)}", [(1, 0, 1)]),
        (edited_item, [(1, 20 / 23, 1)]),
        (f"{short_question}? Yes! {long_question}", [(None, 1, 0), (2, 1, 1)]),
        *(
            (f"{generate_text(8, n)} {question} {generate_text(9, 200)}", [(1, 1, 0)])
            for n in range(0, 140, 7)
        ),
        *(
            (text, [])
            for text in (
                None,
                "",
                "yes",
                generate_text(10, 5000),
                " ".join(words(1, 25)[::-1]),
            )
        ),
    ]
    docs_df = table(spark, [(i % 3 or None, text) for i, (text, _) in enumerate(cases)])
    rows = find_leaks(
        docs_df,
        table(spark, items, ITEMS_SCHEMA),
        ContaminationRule(index_words=index_words),
    ).collect()
    assert len(rows) == len(cases)
    for row in rows:
        leaks = [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        assert (leaks, row.contaminated, row.row) == (
            dict(cases)[row.text],
            bool(leaks),
            "own row",
        )


def test_empty_tables_have_no_leaks(spark):
    docs_df = table(spark, [(1, "a b c")])
    items_df = table(spark, [(1, "a b", "c")], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, items_df.limit(0)).collect() == docs_df.collect()
    assert drop_contaminated(docs_df.limit(0), items_df).collect() == []


def test_query_flags_all_verbatim_copies_with_few_extra_matches(spark, sample_dir):
    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_rows = (
        benchmark_decontamination(spark, sample_dir).filter("contaminated").collect()
    )
    assert verbatim_ids <= {row.doc_id for row in flagged_rows}
    assert 0 < len(flagged_rows) <= 1.1 * len(verbatim_ids)
