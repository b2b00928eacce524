"""Tests for the corpus CLI commands, which read and write Parquet tables."""

from itertools import count

import pytest

from linetally.llm.cli import main
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, table


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / f"table{index}") for index in count())


@pytest.fixture
def stored(spark, paths):
    def write_table(rows, schema=DOCUMENTS_SCHEMA):
        table(spark, rows, schema).write.parquet(path := next(paths))
        return path

    return write_table


@pytest.fixture
def run(spark, paths):
    def run_command(command, input_path, *options):
        main([command, input_path, output_path := next(paths), *options], spark)
        return output_path

    return run_command


@pytest.fixture
def read(spark):
    return lambda path, *columns: sorted(
        spark.read.parquet(path).select(*columns).collect()
    )


def test_chained_commands_preserve_clean_texts_and_extra_columns(stored, run, read):
    question = generate_text(1, 15)
    answer = generate_text(2, 15)
    texts = [
        "a\nb",
        "c\na\nb",
        generate_text(3, 100),
        generate_text(3, 99),
        f"{generate_text(4, 50)} {question} {answer}",
    ]
    benchmark_path = stored(
        [(1, question, answer)], "item_id bigint, question string, answer string"
    )
    docs_path = run("dedup-lines", stored(list(enumerate(texts))), "--min-lines", "2")
    docs_path = run(
        "decontaminate",
        run("dedup-documents", docs_path),
        "--benchmark",
        benchmark_path,
    )
    shards_path = run("shard", run("encode", docs_path), "--weights", "0", "1")
    assert read(run("decode", shards_path), "doc_id", "text", "shard", "row") == [
        (doc_id, text, 1, "own row")
        for doc_id, text in enumerate(["a\nb", "c", texts[2]])
    ]


def test_classifiers_drop_toxic_and_keep_high_quality_documents(stored, run, read):
    # Add synthetic toxic text to odd-numbered documents.
    docs_path = stored(
        [(n, generate_text(n, 40) + " you idiot" * 20 * (n % 2)) for n in range(80)]
    )
    label_rows = [(n, n % 2, 1 - n % 2) for n in range(80)]
    labels_path = stored(label_rows, "doc_id bigint, toxic int, quality int")
    for command in ("drop-toxic", "keep-good"):
        retained_ids = read(run(command, docs_path, "--labels", labels_path), "doc_id")
        assert retained_ids == [(n,) for n in range(0, 80, 2)]


def test_html_extraction_substring_dedup_and_vector_clustering(stored, run, read):
    pages_path = stored(
        [("<nav>Home</nav><article><p>It rained.</article>",)], "html string"
    )
    assert read(run("extract", pages_path), "text") == [("It rained.",)]
    deduped_path = run(
        "dedup-substrings",
        stored([(1, "0123456789"), (2, "x01234567y")]),
        "--min-bytes=8",
    )
    assert read(deduped_path, "doc_id", "text") == [(1, "0123456789"), (2, "xy")]
    rows = [(1, [1, 0]), (2, [1, 0.5]), (3, [0, 1])]
    vectors_path = stored(rows, "vec_id bigint, embedding array<float>")
    clusters_path = run("group-vectors", vectors_path, "--cosine=0.8")
    assert read(clusters_path, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_rejects_existing_output_path_and_unmatched_labels(spark, stored, run, read):
    docs_path = stored([(1, "text")])
    with pytest.raises(FileExistsError):
        main(["dedup-lines", docs_path, docs_path], spark)
    assert read(docs_path, "doc_id", "text") == [(1, "text")]
    with pytest.raises(ValueError, match="labels none"):
        run(
            "drop-toxic",
            docs_path,
            "--labels",
            stored([(2, 1)], "doc_id bigint, toxic int"),
        )
