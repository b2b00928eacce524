"""Word vectors by random indexing (Kanerva, Kristofersson and Holst 2000; Sahlgren 2005).

A word's *index vector* is a sparse vector of random signs derived from its hash. Its *context
vector* is the sum of its neighbours' index vectors over the whole corpus, so words that occur in
similar contexts get similar vectors. Tokenization preserves case and treats runs of symbols as
words, because these features distinguish low-quality text from prose. Words are hashed into a fixed
number of buckets, so the table size is independent of the corpus and no word is out of vocabulary.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linetally.llm.arrays import (
    run_start_mask,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from linetally.llm.batches import Batches, chunk_text_batches, sanitize_text
from linetally.llm.texts import Texts, Words, tokenize_words

NUM_HASH_BUCKETS = 2**15
# The first half of the dimensions encodes the previous word, and the second half the next word.
DIMENSIONS = 64
NONZEROS_PER_WORD = 2
# Weight of each pooled feature. The mean and standard deviation span all dimensions, so their
# components are downweighted.
POOLED_WEIGHTS = np.repeat([0.25, 1], [2 * DIMENSIONS, 6])

_HALF_DIMENSIONS = DIMENSIONS // 2


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit context vector per hash bucket from ``text``. Unseen buckets get zeros."""
    sum_cols = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]

    def aggregate_partition(batches: Batches) -> Batches:
        sums = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), np.int64)
        for batch in chunk_text_batches(batches):
            accumulate_context_vectors(sums, batch["text"])
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["slot", *sum_cols]
        )

    schema = ", ".join(f"{name} bigint" for name in ("slot", *sum_cols))
    partials = docs.select(sanitize_text().alias("text")).mapInArrow(
        aggregate_partition, schema
    )
    buckets, *sums = partials.groupBy("slot").sum(*sum_cols).toArrow().columns
    vectors = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS))
    vectors[buckets.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def accumulate_context_vectors(sums: np.ndarray, texts: pa.Array) -> None:
    """Add to each word's row in ``sums`` the index vectors of adjacent words in the same text."""
    words = _tokenize(texts)
    row_starts = _hash_buckets(words) * DIMENSIONS
    is_pair = ~run_start_mask(offsets_to_segment_ids(words.offsets))[1:]
    for dims, signs in _index_vectors(words):
        np.add.at(sums.reshape(-1), row_starts[1:] + dims[:-1], signs[:-1] * is_pair)
        np.add.at(
            sums.reshape(-1),
            row_starts[:-1] + _HALF_DIMENSIONS + dims[1:],
            signs[1:] * is_pair,
        )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into their mean, standard deviation and six scalar features.

    The scalars are the norms of the mean and standard deviation, the fraction of words in the same
    hash bucket as the previous word, and the logs of the total, distinct and effective (inverse
    Simpson) vector counts. They capture repetition regardless of which words are repeated.
    """
    words = _tokenize(texts)
    keys = offsets_to_segment_ids(words.offsets) * NUM_HASH_BUCKETS + _hash_buckets(
        words
    )
    sorted_keys = np.sort(keys)
    runs = run_offsets(run_start_mask(sorted_keys))
    offsets = np.searchsorted(runs, words.offsets)
    text_ids, buckets = np.divmod(sorted_keys[runs[:-1]], NUM_HASH_BUCKETS)
    counts = np.diff(words.offsets)
    freqs = (np.diff(runs) / counts[text_ids]).astype(np.float32)

    means, mean_squares = np.zeros((2, len(texts), DIMENSIONS))
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        vecs = vectors.take(buckets[start:end], axis=0)
        means[i], mean_squares[i] = freqs[start:end] @ vecs, freqs[start:end] @ (
            vecs * vecs
        )
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    simpson_index = np.bincount(text_ids, freqs**2, len(texts)) + (counts == 0)
    norms = (np.linalg.norm(pooled, axis=1) for pooled in (means, stddevs))
    repeat_rates = segment_sums(~run_start_mask(keys), words.offsets) / np.maximum(
        counts, 1
    )
    log_counts = np.log1p(counts), np.log1p(np.diff(offsets)), -np.log(simpson_index)
    return np.column_stack([means, stddevs, *norms, repeat_rates, *log_counts])


def _tokenize(texts: pa.Array) -> Words:
    return tokenize_words(Texts.of(texts), with_symbols=True)


def _hash_buckets(words: Words) -> np.ndarray:
    return words.hashes.view(np.int64) & (NUM_HASH_BUCKETS - 1)


def _index_vectors(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the indices and signs of the non-zero components of each word's index vector."""
    hash_bits = (
        words.hashes.view(np.int64) >> (32 + 8 * n) for n in range(NONZEROS_PER_WORD)
    )
    return [
        ((bits >> 1) & (_HALF_DIMENSIONS - 1), 2 * (bits & 1) - 1) for bits in hash_bits
    ]
