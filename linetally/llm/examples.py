"""Bounded sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from linetally.llm.batches import map_texts, sanitize_text
from linetally.llm.texts import tokenize_normalized, hash_shingles
from linetally.storage.scratch import materialise

MAX_EXAMPLES = 20_000
NUM_FOLDS = 5
_GROUP_KEY_WORDS = 4


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash; return ``text``, ``label`` and ``fold``.

    Null ids and ids with null, non-binary or conflicting labels are excluded. Near duplicates
    usually share their minimum shingle hash, which is used as the group key ``family``. Each group
    contributes one example per label and is assigned to a single fold. This prevents overfitting
    to heavily duplicated texts and leakage between folds.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_column).cast("int").alias("label"),
            F.max(label_column).alias("greatest"),
        )
        .filter("label = greatest")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialise(
        texts.withColumn("family", map_texts(_fold_group_keys, col("text"), "bigint"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod("family", lit(NUM_FOLDS)))
    )


def collect_features(examples: DataFrame, max_examples: int) -> tuple[np.ndarray, ...]:
    """Collect features, labels and folds to the driver, in an order independent of partitioning."""
    rows = examples.select("family", "label", "fold", "features")
    table = rows.orderBy(xxhash64("family"), "label").limit(max_examples).toArrow()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    features = features.reshape(len(table), -1 if len(table) else 0)
    return features, table["label"].to_numpy(), table["fold"].to_numpy()


def _fold_group_keys(texts: pa.Array) -> pa.Array:
    words = tokenize_normalized(texts)
    shingles, offsets = hash_shingles(words.hashes, words.offsets, _GROUP_KEY_WORDS)
    group_keys = np.zeros(len(texts), np.uint64)
    is_nonempty = np.diff(offsets) > 0
    group_keys[is_nonempty] = np.minimum.reduceat(shingles, offsets[:-1][is_nonempty])
    return pa.array(group_keys.view(np.int64))
