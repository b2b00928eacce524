"""Test the five pipeline stages on a synthetic corpus with one targeted case per stage."""

import corpus_pipeline
from linetally.storage.scratch import materialise
from tests.llm.corpus import generate_text, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, texts, toxic_labels, benchmark_items):
    documents = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", toxic_labels, "doc_id bigint, toxic int"),
        ("benchmark", benchmark_items, "item_id bigint, text string"),
    ):
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # Add synthetic toxic text to every fourth document.
    texts = [
        (n, generate_text(n, 40) + " you idiot" * 3 * (n % 4 == 0)) for n in range(80)
    ]
    passage = generate_text(200, 60)
    benchmark_text = generate_text(201, 30)
    texts += [
        (100, f"{passage}\n{generate_text(202, 80)}"),
        (101, f"{generate_text(203, 80)}\n{passage}"),
    ]
    texts += [
        (102, passage),
        (103, generate_text(204, 200)),
        (104, generate_text(204, 198)),
    ]
    texts += [
        (105, f"{generate_text(205, 300)} {benchmark_text}"),
        (106, None),
        (107, ""),
        (None, "no id"),
    ]
    texts += [(108, generate_text(206, 100_000)), texts[1]]
    labels = [(n, int(n % 4 == 0)) for n in range(60)]
    data_dir = write_tables(spark, tmp_path, texts, labels, [(1, benchmark_text)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, remaining_ids, dropped_by_stage = (
        docs_df.dtypes,
        dict(texts).keys(),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, data_dir))
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = rows_by_id.keys()

    assert dropped_by_stage == [set(range(0, 80, 4)), {102}, {104}, {105}, set()]
    assert docs_df.count() == len(rows_by_id)
    assert (rows_by_id[101].text, rows_by_id[101].n_chars) == (
        generate_text(203, 80),
        len(generate_text(203, 80)),
    )
    assert all(
        rows_by_id[doc_id].text == dict(texts)[doc_id]
        for doc_id in remaining_ids - {101}
    )
    assert {(row.round_trips, row.row, row.leaks) for row in rows_by_id.values()} == {
        (True, "own row", "own leaks")
    }


def test_empty_input_returns_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
