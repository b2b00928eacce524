"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Abusive language varies by language and community, so a learned lexicon supplements a fixed list of
insults: Spark finds the words and stems that occur in toxic examples and rarely elsewhere. Each
example's features use an out-of-fold lexicon to prevent target leakage, and the calibration is
fitted on out-of-fold margins only.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    lit,
    log,
    octet_length,
    posexplode,
    row_number,
    struct,
    when,
)

from linetally.llm.arrays import run_start_mask, offsets_to_segment_ids, run_offsets
from linetally.llm.batches import (
    Batches,
    map_texts,
    matrix_to_list_array,
    chunk_text_batches,
    sanitize_text,
)
from linetally.llm.boosting import BoostedTrees
from linetally.llm.calibration import IsotonicCurve, platt_targets
from linetally.llm.examples import (
    NUM_FOLDS,
    MAX_EXAMPLES,
    collect_features,
    sample_labelled_examples,
)
from linetally.llm.toxicity_features import (
    EVIDENCE_TIERS,
    Lexicon,
    extract_terms,
    toxicity_features,
    deobfuscate,
)

MAX_TERMS = 20_000
MIN_LIFT = 30
_MAX_TERM_COUNT_PER_DOC = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. Its size is bounded by ``max_terms`` regardless of corpus size."""

    lexicon: Lexicon
    trees: BoostedTrees
    curve: IsotonicCurve

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.curve(self.trees.margins(toxicity_features(texts, self.lexicon)))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel | None:
    """Fit a model that predicts ``labels.toxic``, using at most ``max_examples`` documents.

    Null and conflicting labels are ignored, and duplicate rows count once. Returns None if there
    are no training examples.
    """
    examples = sample_labelled_examples(docs, labels, "toxic", max_examples)
    *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, max_terms)

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons):
                for chunk in chunk_text_batches(
                    [batch.filter(batch["fold"].to_numpy() == fold)]
                ):
                    features = matrix_to_list_array(
                        toxicity_features(chunk["text"], fold_lexicon)
                    )
                    yield chunk.drop_columns("text").append_column("features", features)

    schema = "family bigint, label int, fold bigint, features array<double>"
    features, y, folds = collect_features(
        examples.mapInArrow(extract_features, schema), max_examples
    )
    if not len(y):
        return None
    margins = np.empty(len(y))
    for fold in np.unique(folds):
        holdout = folds == fold
        margins[holdout] = BoostedTrees(features[~holdout], y[~holdout]).margins(
            features[holdout]
        )
    curve = IsotonicCurve(margins, platt_targets(y))
    return ToxicityModel(lexicon, BoostedTrees(features, y), curve)


def toxicity_score(model: ToxicityModel | None) -> Column:
    """Return the probability that a row's full ``text`` is toxic, based on that text alone.

    Null text is scored as an empty string. If ``model`` is None, every row scores 0.5.
    """
    return map_texts(model, sanitize_text(), "double") if model else lit(0.5)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, unchanged."""
    return docs.filter(toxicity_score(model) < threshold)


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds.

    A term must be at least ``MIN_LIFT`` times as frequent in toxic text as in clean text. Its
    evidence is the log-likelihood ratio against the null hypothesis of equal frequency in both.
    """
    label_bytes = dict(
        examples.groupBy("label").agg(F.sum(octet_length("text"))).collect()
    )
    toxic_prior = (label_bytes.get(1, 0) + 1) / (sum(label_bytes.values()) + 2)

    def out_of_fold_count(fold: int, label: int) -> Column:
        is_included = (col("fold") != fold) & (col("label") == label)
        return F.sum(when(is_included, col("votes")).otherwise(0))

    fold_counts = (
        struct(
            out_of_fold_count(fold, 1).alias("toxic"),
            out_of_fold_count(fold, 0).alias("clean"),
        )
        for fold in range(NUM_FOLDS + 1)
    )
    n_toxic = col("tally.toxic")
    n_clean = col("tally.clean")
    evidence = sum(
        count
        * log(greatest(count, lit(1)) / greatest(n_toxic + n_clean, lit(1)) / prior)
        for count, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    )
    rank_window = Window.partitionBy("without").orderBy(desc("evidence"), "term")
    top_terms = (
        examples.mapInArrow(
            _count_terms, "term bigint, fold bigint, label bigint, votes bigint"
        )
        .groupBy("term")
        .agg(array(*fold_counts).alias("tallies"))
        .filter(col("tallies")[NUM_FOLDS]["toxic"] > 1)
        .select("term", posexplode("tallies").alias("without", "tally"))
        .filter(
            (n_toxic > 1)
            & (n_toxic * (1 - toxic_prior) >= MIN_LIFT * n_clean * toxic_prior)
        )
        .select("without", "term", evidence.alias("evidence"))
        .filter(col("evidence") >= EVIDENCE_TIERS[0])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_terms)
        .toArrow()
    )
    folds, terms, scores = (
        top_terms[name].to_numpy() for name in ("without", "term", "evidence")
    )
    return [
        Lexicon(terms[folds == fold].view(np.uint64), scores[folds == fold])
        for fold in range(NUM_FOLDS + 1)
    ]


def _count_terms(batches: Batches) -> Batches:
    """Count occurrences by term, fold and label, capping each document's contribution."""
    for batch in batches:
        group_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for group_id in np.unique(group_ids):
            for chunk in chunk_text_batches(
                [batch.filter(group_ids == group_id)], 2**21
            ):
                terms, counts = capped_term_counts(chunk["text"])
                fold, label = (
                    np.full(len(terms), value) for value in divmod(group_id, 2)
                )
                columns = [terms.view(np.int64), fold, label, counts]
                yield pa.record_batch(columns, ["term", "fold", "label", "votes"])


def capped_term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct term hashes and their occurrence counts, capped per document."""
    words = deobfuscate(texts).words
    positions, terms = map(np.concatenate, zip(*extract_terms(words), strict=True))
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    term_doc_keys = np.sort(
        (term_ids << 32) | offsets_to_segment_ids(words.offsets)[positions]
    )
    offsets = run_offsets(run_start_mask(term_doc_keys))
    counts = np.bincount(
        term_doc_keys[offsets[:-1]] >> 32,
        np.minimum(np.diff(offsets), _MAX_TERM_COUNT_PER_DOC),
    )
    return vocabulary, counts.astype(np.int64)
