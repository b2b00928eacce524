"""Tests for the toxicity and quality classifiers: components, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from linetally.llm.boosting import BoostedTrees
from linetally.llm.calibration import IsotonicCurve, fit_temperature, sigmoid
from linetally.llm.examples import sample_labelled_examples
from linetally.llm.network import TwoLayerNetwork
from linetally.llm.quality import fit_quality, quality_score
from linetally.llm.queries import quality_scores, read_corpus_table, toxicity_scores
from linetally.llm.random_indexing import learn_word_vectors, pool_word_vectors
from linetally.llm.toxicity import fit_toxicity, toxicity_score
from linetally.llm.toxicity_features import Lexicon, toxicity_features
from tests.llm.corpus import generate_text, table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = [(fit_toxicity, toxicity_score), (fit_quality, quality_score)]


@pytest.mark.parametrize("learner", [BoostedTrees, TwoLayerNetwork])
def test_learners_fit_nonlinear_decision_boundary(learner):
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = (np.abs(features[:, :2]) < 0.65).all(axis=1)
    margins = learner(features[:2000], labels[:2000].astype(int)).margins(
        features[2000:]
    )
    assert np.mean((margins > 0) == labels[2000:]) > 0.95


def test_isotonic_curve_pools_adjacent_violators_and_ties():
    curve = IsotonicCurve(
        np.array([1.0, 2, 3, 4, 4, 4]), np.array([0.0, 1, 0, 1, 1, 0])
    )
    assert curve(np.array([0, 1, 2.5, 4, 9])) == pytest.approx(
        [0, 0, 1 / 2, 2 / 3, 2 / 3]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 2, 20_000)
    labels = rng.random(len(margins)) < sigmoid(margins)
    assert fit_temperature(3 * margins, labels) == pytest.approx(3, rel=0.1)


def test_toxicity_features_detect_obfuscated_and_targeted_insults():
    # Synthetic examples of abusive text.
    texts = ["You are an ID1OT!", "idiot a b c d e you", "thank you", "idiot", ""]
    features = toxicity_features(
        pa.array(texts), Lexicon(np.empty(0, np.uint64), np.empty(0))
    )
    assert features[:, 0] == pytest.approx([1 / 4, 1 / 7, 0, 1, 0])
    assert features[:, 2].tolist() == [1, 0, 0, 0, 0]
    assert features[0, -7:] == pytest.approx(
        [4, 1 / 4, 5 / 17, 1 / 17, 1 / 4, 1 / 4, 0]
    )
    assert not features[4].any()


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we run fast", None]
    vectors = learn_word_vectors(table(spark, list(enumerate(texts))))
    cat, dog, run = pool_word_vectors(pa.array(["cat", "dog", "run"]), vectors)[
        :, : vectors.shape[1]
    ]
    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ run) < 0.6


def test_sample_respects_limit_and_excludes_invalid_labels_and_duplicates(spark):
    docs = table(
        spark,
        [(n, generate_text(min(n, 8), 30)) for n in (*range(12), 5)]
        + [(None, "no id")],
    )
    labels = [(0, None, None), (1, 0, 0), (1, 1, 1), (2, 7, 7), (None, 1, 1), (3, 1, 1)]
    labels = table(spark, labels + [(n, 1, 1) for n in range(3, 12)], LABELS_SCHEMA)
    assert sample_labelled_examples(docs, labels, "toxic", 100).count() == len(
        range(3, 9)
    )
    assert sample_labelled_examples(docs, labels, "toxic", 2).count() <= 2


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_learns_synthetic_marker_and_scores_edge_case_rows(spark, fit, score):
    rows = [
        (n, generate_text(n, 40).replace(" ", " zorgle ", 6 * (n % 2)))
        for n in range(240)
    ]
    labels = table(
        spark, [(n, n % 2, n % 2) for n in range(200)] + [(300, 0, 0)], LABELS_SCHEMA
    )
    edge_cases = [
        (300, None),
        (301, ""),
        (None, rows[201][1]),
        rows[3],
        (302, generate_text(1, 150_000)),
    ]
    docs = table(spark, rows + edge_cases)
    scored_rows = docs.select("doc_id", score(fit(docs, labels))).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_cases)
    assert all(0 <= value <= 1 for value in scores.values())
    assert all((scores[n] >= 0.7) == n % 2 for n in range(200, 240))
    assert (scores[300], scores[None]) == pytest.approx((scores[301], scores[201]))


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_empty_training_set_gives_neutral_score(spark, fit, score):
    model = fit(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert table(spark, [(1, "text")]).select(score(model)).collect() == [(0.5,)]


@pytest.mark.parametrize(
    "query, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_queries_are_accurate_on_held_out_labels(spark, large_dir, query, label):
    labels = read_corpus_table(spark, large_dir, "labels")
    held_out = query(spark, large_dir).filter("held_out").join(labels, "doc_id")
    positive_rate_by_label = dict(
        held_out.groupBy(label).agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.03
