"""Queries that run each corpus operator on a directory of tables with its production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages``
(page_id, url, html). Each query returns one row per input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from linetally.llm.bpe import default_tokenizer_path, encode_and_decode
from linetally.llm.decontamination import find_leaks, split_items
from linetally.llm.embedding_dedup import cluster_near_duplicate_vectors
from linetally.llm.html_text import extract_main_text
from linetally.llm.line_dedup import remove_repeated_lines
from linetally.llm.minhash import MinHashConfig, cluster_near_duplicates
from linetally.llm.quality import fit_quality, quality_score
from linetally.llm.sharding import assign_shards, shard_for_key
from linetally.llm.suffix_dedup import remove_repeated_substrings
from linetally.llm.toxicity import fit_toxicity, toxicity_score
from linetally.sources.tables import table_path

NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
DECISION_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(table_path(data_dir, table_name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs, default_tokenizer_path()).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 equal shards, and its shard across 25."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(col("doc_id"), [1] * (NUM_SHARDS + 1))
    return assign_shards(doc_stats, [1] * NUM_SHARDS).withColumn(
        "grown_shard", scaled_out_shard
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.95 and flag the first in each cluster."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and evidence for each."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    checked = find_leaks(read_corpus_table(spark, data_dir, "documents"), items)
    return checked.selectExpr(
        "doc_id", "contaminated", "bigint(size(leaks)) AS n_items", "leaks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, toxicity_score(model))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document counts and a digest of what remains."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, quality_score(model))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of 3-word shingles and flag the first of each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHashConfig(shingle_words=3, percent=85))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


# Brute-force DuckDB reference queries. Only suitable for small tables with unique ids.

TEXTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents WHERE text <> '')
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(13)) AS content,
        row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS place
    FROM lines WHERE content <> ''
), runs AS (
    SELECT doc_id, min(line_no) AS first_no, max(line_no) AS last_no,
        list(content ORDER BY place) AS run
    FROM filled, range(1, 4) AS lengths(wanted), range(3) AS steps(step)
    WHERE step < wanted
    GROUP BY doc_id, place - step, wanted
    HAVING count(*) = wanted AND (wanted = 3 OR sum(strlen(content)) >= 200)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_no, last_no + 1)) AS line_no, true AS gone
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_no) > 1)
), marked AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY line_no) AS follows_gone
    FROM lines LEFT JOIN removed USING (doc_id, line_no)
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), min(text)[:0])
        AS text,
    count(line_no) AS n_lines, count(gone) AS n_removed_lines,
    count(gone) FILTER (follows_gone IS NULL) AS n_removed_runs
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id, doc_id = component_id AS kept
FROM reach GROUP BY doc_id
"""
