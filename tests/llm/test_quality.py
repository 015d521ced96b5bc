"""Tests for the quality classifier: word vectors, gradients and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hearthmark.llm import queries
from hearthmark.llm.network import MLPClassifier, fit_temperature
from hearthmark.llm.quality import QualityModel, WordVectors
from tests.llm.corpora import (
    collect_by_id,
    documents,
    labels,
    sample_zipf_words,
    vocabulary,
)
from tests.support import read_rows

WORDS = vocabulary(21)


def generate_labeled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and their labels: 1 for prose, 0 for tag lists or a single repeated word."""
    rng = random.Random(seed)
    formatters = [
        " ".join,
        " ".join,
        " ## ".join,
        lambda words: " ".join([words[0]] * 50),
    ]
    texts = [formatters[i % 4](sample_zipf_words(rng, WORDS, 60)) for i in range(count)]
    return texts, [int(i % 4 < 2) for i in range(count)]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    texts, targets = generate_labeled_texts(1, 400)
    docs_df = documents(spark, [*texts, None, "", "unlabelled"])
    return QualityModel.fit(
        docs_df.union(docs_df.limit(9)),
        labels(spark, [*targets, 1, 0, None]),
        300,
        steps=500,
    )


def test_classifies_unseen_texts(spark, model):
    texts, targets = generate_labeled_texts(2, 80)
    assert [
        row.score >= 0.3 for row in model.score(documents(spark, texts)).collect()
    ] == targets


def test_handles_edge_case_rows(spark, model):
    prose = generate_labeled_texts(3, 1)[0][0]
    texts = [
        None,
        "",
        " \n",
        prose + " ## tag" * 200_000,
        f"{prose} " * 5000,
        prose,
        prose,
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, None, 5, 5])
    scores = [row.score for row in model.score(docs_df).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] < 0.3 < min(scores[4:])
        and max(scores) <= 1
    )
    assert model.accepted(docs_df, 0.3).collect() == docs_df.collect()[4:]
    assert model.score(documents(spark, [])).count() == 0


def test_empty_training_set_gives_neutral_score(spark):
    empty_model = QualityModel.fit(documents(spark, []), labels(spark, []))
    assert empty_model.score(documents(spark, ["some words", None])).collect() == [
        (0, 0.5),
        (1, 0),
    ]


def test_words_with_same_neighbours_share_context_vector(spark):
    vectors = WordVectors.fit(
        documents(spark, ["the cat sat", "the dog sat", "up we go"]), dimensions=4096
    )
    cat, dog, other = (
        vectors.pooled(pa.array([word]))[0] for word in ("cat", "dog", "we")
    )
    assert [cat @ cat, cat @ dog, cat @ other] == pytest.approx([2, 1, 0], abs=1e-6)
    np.testing.assert_allclose(
        vectors.pooled(pa.array(["cat dog"]))[0], (cat + dog) / 2, atol=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(40, 3))
    targets = rng.integers(0, 2, 40)
    network = MLPClassifier.fit(inputs, targets, units=4, steps=50, seed=0)

    def compute_loss() -> float:
        return np.mean(
            np.logaddexp(0, network.logits(inputs)) - targets * network.logits(inputs)
        )

    for layer, gradient in zip(network.layers, network.slopes(inputs, targets)):
        base_loss = compute_loss()
        layer.flat[0] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[0], abs=1e-5
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_held_out_accuracy(spark, supplied):
    predictions = collect_by_id(queries.score_quality(spark, supplied))
    assert len(predictions) == len(read_rows(supplied, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    held_out = [
        row
        for row in read_rows(supplied, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        > 0.95
    )
