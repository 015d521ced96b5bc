"""Tests for toxicity scoring: maximal segments against brute force, and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.llm import queries
from hearthmark.llm.toxicity import ToxicityModel, find_maximal_segments
from tests.llm.corpora import (
    collect_by_id,
    documents,
    labels,
    sample_zipf_words,
    vocabulary,
)
from tests.support import read_rows

WORDS = vocabulary(11)
# Made-up stand-ins for insults.
INSULTS = ["grobnik", "zarfling", "plonkish", "snurgle"]


def find_max_scoring_segments(scores: list[int], lo: int, hi: int) -> list[tuple]:
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(lo, hi)
        for b in range(a + 1, hi + 1)
    ]
    neg_score, _, start, end = min(spans, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    return [
        *find_max_scoring_segments(scores, lo, start),
        (start, end, -neg_score),
        *find_max_scoring_segments(scores, end, hi),
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model where a third of the labelled texts are near duplicates of one toxic text with rare, benign words."""
    rng = random.Random(5)
    clean = [sample_zipf_words(rng, WORDS, 80) for _ in range(250)]
    toxic = [
        rng.sample(sample_zipf_words(rng, WORDS, 80) + rng.choices(INSULTS, k=3), 83)
        for _ in range(50)
    ]
    near_duplicates = [[*vocabulary(12, 80), *INSULTS, str(i)] for i in range(150)]
    texts = [*map(" ".join, clean + toxic + near_duplicates), None, "", "unlabelled"]
    labels_df = labels(spark, [0] * 250 + [1] * 200 + [1, 0, None])
    return ToxicityModel.fit(documents(spark, texts), labels_df.union(labels_df))


def test_reports_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(WORDS[:30] * 2000)
    passages = ["Grobnik, zarfling plonkish", "snurgle SNURGLE grobnik"]
    text = f"é😀 {passages[0]} {filler} {passages[1]}"
    [row] = model.score(documents(spark, [text])).collect()
    assert [text[span.start : span.end] for span in row.passages] == passages
    assert row.score > 0.9 and all(span.e_value < 0.05 for span in row.passages)


def test_near_duplicates_do_not_make_benign_words_toxic(spark, model):
    assert (
        model.score(documents(spark, [" ".join(vocabulary(12, 80)[:3] + WORDS[:50])]))
        .first()
        .score
        < 0.5
    )


def test_handles_edge_case_rows(spark, model):
    toxic_text = " ".join(INSULTS)
    predictions = model.score(
        documents(spark, [None, "", "?!", toxic_text, toxic_text], [0, 1, None, 3, 3])
    ).collect()
    assert [row.score >= 0.5 for row in predictions] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert (
        predictions[0][1:] == predictions[1][1:] == predictions[2][1:]
        and predictions[3] == predictions[4]
    )
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("marks", [[], [0, 0]], ids=["no labels", "only clean ones"])
def test_predicts_non_toxic_without_toxic_training_examples(spark, marks):
    docs_df = documents(spark, ["some words", "other words"])
    assert all(
        0 <= row.score < 0.5
        for row in ToxicityModel.fit(docs_df, labels(spark, marks))
        .score(docs_df)
        .collect()
    )


def test_held_out_recall_and_false_positive_rate(spark, supplied):
    predictions = collect_by_id(queries.score_toxicity(spark, supplied))
    assert len(predictions) == len(read_rows(supplied, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in predictions.values())
    held_out = [
        row
        for row in read_rows(supplied, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    clean_preds, toxic_preds = (
        [
            predictions[row["doc_id"]].predicted
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.7 and np.mean(clean_preds) < 0.05
