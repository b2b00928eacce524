"""Quality scoring with pooled random-indexing vectors and a temperature-calibrated network.

Word vectors are learned in one unsupervised pass over the corpus. The network is trained on a
bounded sample of labelled documents and calibrated by temperature scaling on out-of-fold logits
(Guo et al., ICML 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from linetally.llm.batches import map_texts, matrix_to_list_array, sanitize_text
from linetally.llm.calibration import fit_temperature, platt_targets, sigmoid
from linetally.llm.examples import (
    MAX_EXAMPLES,
    collect_features,
    sample_labelled_examples,
)
from linetally.llm.network import TwoLayerNetwork
from linetally.llm.random_indexing import (
    POOLED_WEIGHTS,
    learn_word_vectors,
    pool_word_vectors,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality scorer, about 8 MB regardless of corpus size."""

    vectors: np.ndarray
    network: TwoLayerNetwork
    temperature: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        logits = self.network.margins(pool_word_vectors(texts, self.vectors))
        return pa.array(sigmoid(logits / self.temperature))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel | None:
    """Fit a model to ``labels.quality`` using at most ``max_examples`` documents.

    Null and conflicting labels are ignored, and duplicate rows count as one example. Returns None
    if there are no usable examples.
    """
    vectors = learn_word_vectors(docs)
    pooled = map_texts(
        lambda texts: matrix_to_list_array(pool_word_vectors(texts, vectors)),
        "text",
        "array<double>",
    )
    examples = sample_labelled_examples(docs, labels, "quality", max_examples)
    features, y_true, folds = collect_features(
        examples.withColumn("features", pooled), max_examples
    )
    if not len(y_true):
        return None
    network = TwoLayerNetwork(features, platt_targets(y_true), POOLED_WEIGHTS)
    return QualityModel(
        vectors, network, _calibrate_temperature(features, platt_targets(y_true), folds)
    )


def quality_score(model: QualityModel | None) -> Column:
    """Return the probability that a document is high quality, based only on its full ``text``.

    Null text is scored as an empty string. If ``model`` is None, every row scores 0.5.
    """
    return map_texts(model, sanitize_text(), "double") if model else lit(0.5)


def _calibrate_temperature(
    features: np.ndarray, targets: np.ndarray, folds: np.ndarray
) -> float:
    if len(np.unique(folds)) == 1:
        return 1.0
    logits = np.empty(len(targets))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        network = TwoLayerNetwork(
            features[~is_holdout], targets[~is_holdout], POOLED_WEIGHTS
        )
        logits[is_holdout] = network.margins(features[is_holdout])
    return fit_temperature(logits, targets)
