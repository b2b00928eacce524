"""Test winnowing-based line deduplication against a brute-force scan of all line sequences."""

import random
from collections import Counter

import pytest

from linetally.llm.line_dedup import remove_repeated_lines
from linetally.llm.queries import TEXTS_WITHOUT_REPEATED_LINES_SQL, line_dedup
from tests.llm.corpus import assert_matches_sql, doc_id_sort_key, generate_text, table


def brute_force_line_dedup(rows, min_lines, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: doc_id_sort_key(row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip(" \t\r") for i in nonblank_indices[first : last + 1]
                )
                meets_threshold = (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                )
                if meets_threshold and run in seen:
                    removed_indices.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, deduped_text, len(removed_indices))
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("min_lines, min_bytes", [(3, 200), (5, 10**6)])
def test_edge_cases_match_brute_force_and_preserve_extra_columns(
    spark, min_lines, min_bytes
):
    rng = random.Random(min_lines)
    lines = [
        "",
        "  ",
        "a",
        " a\r",
        "b",
        "c",
        "d",
        "é" * 60,
        generate_text(1, 15),
        generate_text(2, 50),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 20))) for _ in range(150)]
    texts += [None, "", "\n\n", "z\n" * 60, generate_text(3, 100_000) + "\na\nb\nc"]
    rows = [*enumerate(texts), (None, texts[0]), (-1, texts[1]), (-1, texts[1])]
    result_df = remove_repeated_lines(table(spark, rows), min_lines, min_bytes)
    actual = result_df.collect()
    expected = brute_force_line_dedup(rows, min_lines, min_bytes)
    assert (
        Counter((row.doc_id, row.text, row.n_removed_lines) for row in actual)
        == expected
    )
    assert {(row.lines, row.removed) for row in actual} == {
        ("own lines", "own removed")
    }
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_lines_across_texts_with_same_id(spark):
    result_df = remove_repeated_lines(
        table(spark, [(1, "x\na\nb\nc"), (1, "y\na\nb\nc")])
    )
    assert sorted(result_df.select("n_removed_lines", "n_removed_runs").collect()) == [
        (0, 0),
        (3, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        line_dedup(spark, sample_dir), TEXTS_WITHOUT_REPEATED_LINES_SQL, sample_dir
    )
