"""Detect benchmark contamination in training documents by BM25 retrieval and n-gram overlap.

Benchmark questions and answers are indexed with BM25 weights. Each document passage queries the
index using block-max WAND and retrieves every entry for which it reaches a minimum fraction of the
entry's maximum score. A candidate item has leaked if the document contains enough of the word
n-grams in its question or answer. Matching ignores case, whitespace and punctuation.

The corpus is never shuffled. The index is broadcast, so a large benchmark is split into several
indexes of bounded size, each requiring its own pass over the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    flatten,
    greatest,
    least,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from linetally.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    isin_sorted,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    sorted_distinct,
)
from linetally.llm.batches import to_list_array, map_texts, sanitize_text
from linetally.llm.block_max_wand import BlockMaxIndex
from linetally.llm.keys import unpack_rows
from linetally.llm.texts import tokenize_normalized, hash_shingles
from linetally.storage.scratch import materialise

K1, B = 1.2, 0.75

_LEAK_FIELD_NAMES = ("item_id", "score", "question_overlap", "answer_overlap")
_LEAKS_TYPE = f"array<struct<item_id: bigint, {', '.join(f'{f}: double' for f in _LEAK_FIELD_NAMES[1:])}>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A passage must reach a ``min_score`` fraction of an index entry's BM25 self-score. The document
    must then contain a ``min_overlap`` fraction of the ``gram_words``-grams in the question, the
    answer, or both combined. A part shorter than ``min_part_words`` words is insufficient evidence
    on its own and is indexed with the other part. Entries have at most ``entry_words`` words;
    passages are twice as long and overlap by half, so a copied entry always fits in one passage.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    gram_words: int = 3
    min_part_words: int = 10
    entry_words: int = 64
    index_words: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError(f"not a usable rule: {self}")


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text``, returning ``item_id, question, answer``.

    The answer is the text after ``Answer:``, or else after the last question mark followed by
    words. Items with neither are split into prompt and continuation at the middle word.
    """
    text = sanitize_text()
    first_half = substring(text, 1, (length(text) / 2).cast("int"))
    prefixes = (
        regexp_extract(text, r"(?is)^(.*\banswer\s*:)", 1),
        regexp_extract(text, r"(?s)^(.*\?)(?=[^?]*[\p{L}\p{N}])", 1),
        regexp_extract(first_half, r"(?s)^(.*\s)", 1),
    )
    question = coalesce(*(nullif(prefix, lit("")) for prefix in prefixes), text)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add a ``leaks`` array and a ``contaminated`` flag to each document.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. Each leak has the ``item_id``,
    plus the best ``score``, ``question_overlap`` and ``answer_overlap``, each in [0, 1]. Null text
    is treated as empty, and items or documents without words never match. Exact duplicate items
    count once, and items with null ids are matched normally. Documents are checked independently.
    """

    def hash_words(col_name: str) -> Column:
        return map_texts(_word_hashes, sanitize_text(col_name), "array<bigint>").alias(
            col_name
        )

    hashed_items = items.select(
        col("item_id").cast("bigint"), hash_words("question"), hash_words("answer")
    )
    hashed_items = materialise(
        hashed_items.distinct().withColumn("item", monotonically_increasing_id())
    )
    postings = _bm25_postings(hashed_items, rule)
    total_words = (
        hashed_items.agg(F.sum(F.size("question") + F.size("answer"))).first()[0] or 0
    )
    num_shards = -(-total_words // rule.index_words)

    df = docs.select(struct("*").alias("row"), array().cast(_LEAKS_TYPE).alias("leaks"))
    for shard_id in range(num_shards):
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard_id
        detector = _LeakDetector(
            hashed_items.filter(in_shard), postings.filter(in_shard), rule
        )
        new_leaks = map_texts(detector, sanitize_text("row.text"), _LEAKS_TYPE)
        df = (materialise(df) if shard_id else df).withColumn(
            "leaks", concat("leaks", new_leaks)
        )
    return unpack_rows(df, leaks=sort_array("leaks"), contaminated=F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving the rest unchanged."""
    flagged_df = find_leaks(docs.select("text", struct("*").alias("row")), items, rule)
    return unpack_rows(flagged_df.filter("NOT contaminated"))


def _word_hashes(texts: pa.Array) -> pa.Array:
    words = tokenize_normalized(texts)
    return to_list_array(words.hashes.view(np.int64), words.offsets)


def _bm25_postings(hashed_items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Build one posting per ``item``, ``entry`` and ``term``.

    ``impact`` is the term's fraction of the entry's total BM25 score.
    """

    def chunk_evenly(words: Column) -> Column:
        num_chunks = greatest(ceil(F.size(words) / rule.entry_words), lit(1))
        size = ceil(F.size(words) / num_chunks)
        starts = transform(
            sequence(lit(0), num_chunks - 1),
            lambda n: least(n * size, F.size(words) - size),
        )
        return transform(starts, lambda start: F.slice(words, start + 1, size))

    index_separately = (
        least(F.size("question"), F.size("answer")) >= rule.min_part_words
    )
    combined = array(concat("question", "answer"))
    texts = when(index_separately, array("question", "answer")).otherwise(combined)
    entries = hashed_items.select(
        "item",
        posexplode(flatten(transform(texts, chunk_evenly))).alias("entry", "words"),
    ).filter("size(words) > 0")
    num_entries, mean_length = entries.agg(count("*"), avg(F.size("words"))).first()

    term_freqs = (
        entries.selectExpr(
            "item", "entry", "size(words) AS length", "explode(words) AS term"
        )
        .groupBy("item", "entry", "length", "term")
        .agg(count("*").alias("tf"))
    )
    idf = log1p((num_entries - count("*") + 0.5) / (count("*") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") / (mean_length or 1))
    weight = col("idf") * col("tf") * (K1 + 1) / (col("tf") + length_norm)
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "entry"))
    return term_freqs.join(
        term_freqs.groupBy("term").agg(idf.alias("idf")), "term"
    ).select("item", "entry", "length", "term", impact.alias("impact"))


class _LeakDetector:
    """Callable that finds leaks in each text using one benchmark shard's index and n-grams."""

    def __init__(
        self, hashed_items: DataFrame, postings: DataFrame, rule: ContaminationRule
    ):
        self._rule = rule
        items = hashed_items.toArrow().sort_by("item")
        self._item_ids = items["item_id"].combine_chunks()
        self._parts = []
        for name in ("question", "answer"):
            lengths = items[name].combine_chunks().value_lengths().to_numpy()
            words = items[name].combine_chunks().flatten().to_numpy().view(np.uint64)
            self._parts.append(
                (
                    *hash_shingles(words, lengths_to_offsets(lengths), rule.gram_words),
                    lengths,
                )
            )

        # Entries of similar length have similar impacts, so sorting keeps block-max bounds tight.
        sort_keys = [(key, "ascending") for key in ("length", "item", "entry")]
        table = postings.toArrow().sort_by(sort_keys)
        item, entry, term, impact = (
            table[name].to_numpy() for name in ("item", "entry", "term", "impact")
        )
        is_entry_start = run_start_mask(item, entry)
        self._item_of_entry = np.searchsorted(
            items["item"].to_numpy(), item[is_entry_start]
        )
        entry_ids = np.cumsum(is_entry_start) - 1
        self._index = BlockMaxIndex(
            term.view(np.uint64), entry_ids, impact, rule.min_score
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        docs, items, scores = self._retrieve(words.hashes, words.offsets)
        is_leak, overlaps = self._verify(words.hashes, words.offsets, docs, items)
        fields = [self._item_ids.take(items), np.minimum(scores, 1), *overlaps]
        leaks = pa.StructArray.from_arrays(fields, _LEAK_FIELD_NAMES).filter(is_leak)
        return to_list_array(
            leaks, np.searchsorted(docs[is_leak], np.arange(len(texts) + 1))
        )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidate (document, item) pairs, each with its best passage score."""
        stride = self._rule.entry_words
        passage_offsets = lengths_to_offsets(
            np.maximum((np.diff(offsets) - 1) // stride, 1)
        )
        terms = self._index.vocabulary.find(words)
        hit_positions = np.flatnonzero(terms >= 0)
        doc_start, first_passage, end_passage = (
            np.repeat(values, np.diff(np.searchsorted(hit_positions, offsets)))
            for values in (offsets[:-1], passage_offsets[:-1], passage_offsets[1:])
        )
        passage_idx = first_passage + (hit_positions - doc_start) // stride
        passages = np.concatenate(
            [
                np.maximum(passage_idx - 1, first_passage),
                np.minimum(passage_idx, end_passage - 1),
            ]
        )
        passages, entries, scores = self._index.search(
            passages, np.tile(terms[hit_positions], 2)
        )

        docs = np.searchsorted(passage_offsets, passages, "right") - 1
        items = self._item_of_entry[entries]
        order = np.lexsort((-scores, items, docs))
        best = order[run_start_mask(docs[order], items[order])]
        return docs[best], items[best], scores[best]

    def _verify(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        items: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a leak flag and the question and answer overlaps for each candidate pair."""
        rule = self._rule
        candidate_docs = sorted_distinct(docs)
        lengths = np.diff(offsets)[candidate_docs]
        words = words[concat_ranges(offsets[candidate_docs], lengths)]
        offsets = lengths_to_offsets(lengths)
        doc_ngrams = []
        # Hash every width: a question or answer shorter than n words is a single shorter n-gram.
        for width in range(1, rule.gram_words + 1):
            ngrams, ngram_offsets = hash_shingles(words, offsets, width)
            doc_ngrams.append(
                _salt_ngrams_by_doc(ngrams, candidate_docs, np.diff(ngram_offsets))
            )
        doc_ngrams = np.sort(np.concatenate(doc_ngrams))

        matches, totals, is_long_enough = np.empty((3, 2, len(docs)))
        for part, (ngrams, ngram_offsets, part_lengths) in enumerate(self._parts):
            totals[part] = counts = ngram_offsets[items + 1] - ngram_offsets[items]
            item_ngrams = _salt_ngrams_by_doc(
                ngrams[concat_ranges(ngram_offsets[items], counts)], docs, counts
            )
            matches[part] = segment_sums(
                isin_sorted(item_ngrams, doc_ngrams), lengths_to_offsets(counts)
            )
            is_long_enough[part] = part_lengths[items] >= rule.min_part_words
        overlaps = matches / np.maximum(totals, 1)
        best = np.maximum(
            (overlaps * is_long_enough).max(axis=0), matches.sum(0) / totals.sum(0)
        )
        return best >= rule.min_overlap, overlaps


def _salt_ngrams_by_doc(
    ngrams: np.ndarray, docs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Salt n-gram hashes with the document index so they only match within a document."""
    return ngrams + np.repeat(docs.view(np.uint64) * GOLDEN_GAMMA, counts)
