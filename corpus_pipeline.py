"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the previous stage's output and the directory containing the other tables.
All stages except the last preserve the input columns. Null, empty and very long texts are
supported, and an empty input produces an empty output. Extra columns are passed through unchanged,
including nulls, and do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, struct, when

from linetally.llm.bpe import default_tokenizer_path, encode_and_decode
from linetally.llm.decontamination import drop_contaminated, split_items
from linetally.llm.keys import unpack_rows
from linetally.llm.line_dedup import remove_repeated_lines
from linetally.llm.minhash import drop_near_duplicates
from linetally.llm.queries import read_corpus_table
from linetally.llm.toxicity import drop_toxic, fit_toxicity
from linetally.storage.scratch import materialise


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Nothing is dropped if ``labels`` is empty. Null text is scored as empty text, and duplicate rows
    get the same result. Labels that are null, conflicting or missing an id are ignored in training.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become blank as a result.

    ``n_chars`` is recomputed for shortened texts. Texts that were already null or blank are kept.
    Each sequence is retained in the document with the lowest id (nulls last), and exact duplicate
    rows have the same lines removed.
    """
    packed_row = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", packed_row))
    is_shortened = col("n_removed_lines") > 0
    n_chars = when(is_shortened, length("text")).otherwise(col("row.n_chars"))
    retained_df = deduped_df.filter(~is_shortened | col("text").rlike(r"\S"))
    return unpack_rows(retained_df, text=col("text"), n_chars=n_chars)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, using an 80% similarity threshold on five-word shingles.

    Each group keeps the document with the lowest id (nulls last). Exact duplicate rows are reduced
    to one. Texts without words, including nulls, are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. An empty benchmark drops nothing.

    Rows are checked independently, regardless of id. Null texts and texts without words are kept.
    """
    return drop_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Existing columns with these names are overwritten. All rows are kept, and null or empty text
    produces no tokens.
    """
    encoded_df = encode_and_decode(docs, default_tokenizer_path())
    return encoded_df.withColumn(
        "round_trips", expr("decoded = coalesce(text, '')")
    ).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the tokenized corpus, materialising each stage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
