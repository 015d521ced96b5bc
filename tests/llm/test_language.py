"""Tests for language identification: held-out accuracy and n-gram backoff against a reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from hearthmark.llm import queries
from hearthmark.llm.language import LanguageModel
from tests.llm.corpora import (
    collect_by_id,
    documents,
    sample_zipf_words,
    vocabulary,
    add_conflicting_columns,
)
from tests.support import read_rows

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkö", "cc": "abijkßxy"}


def ngrams(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


@pytest.fixture(scope="module")
def taught() -> list[tuple]:
    rng = random.Random(1)
    return [
        (lang, " ".join(sample_zipf_words(rng, vocabulary(2, alphabet=alphabet), 80)))
        for num_docs, (lang, alphabet) in enumerate(ALPHABETS.items(), 8)
        for _ in range(num_docs)
    ]


@pytest.fixture(scope="module")
def model(spark, taught) -> LanguageModel:
    rows = [*taught, (None, "zzz"), ("dd", None)]
    return LanguageModel.fit(
        add_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        ),
        3,
    )


def test_scores_match_reference_backoff(spark, taught, model):
    counts = defaultdict(Counter)
    for lang, text in taught:
        for length in range(4):
            counts[length, lang].update(
                gram for word in text.split() for gram in ngrams(word, length)
            )
    unseen_costs = {
        n: 2
        + max(
            math.log(counts[n, lang].total() / min(counts[n, lang].values()))
            for lang in ALPHABETS
        )
        for n in range(4)
    }

    def compute_cost(word: str, lang: str) -> float:
        for length in (0, 3, 2, 1):
            lang_counts = counts[length, lang]
            if known_ngrams := [
                g
                for g in ngrams(word, length)
                if any(counts[length, other][g] for other in ALPHABETS)
            ]:
                return fmean(
                    (
                        math.log(lang_counts.total() / lang_counts[g])
                        if lang_counts[g]
                        else unseen_costs[length]
                    )
                    for g in known_ngrams
                )
        return 0

    words = vocabulary(5, 90, "abcdefghijkößxyz") + taught[0][1].split()[:10]
    texts = [" ".join(random.Random(seed).sample(words, 2)) for seed in range(80)]
    for doc_id, row in collect_by_id(model.predict(documents(spark, texts))).items():
        likelihoods = {
            lang: math.exp(
                -sum(compute_cost(w, lang) for w in texts[doc_id].split()) / 2**0.5
            )
            for lang in ALPHABETS
        }
        assert likelihoods[row.lang_pred] == pytest.approx(max(likelihoods.values()))
        assert row.score == pytest.approx(
            likelihoods[row.lang_pred] / sum(likelihoods.values())
        )


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 + 3 ́",
        "字",
        "ÖKÖ " * 300_000,
        "cd" * 200_000,
        "XYßX",
        "XYßX",
    ]
    predictions = model.predict(
        documents(spark, texts, [0, 1, 2, 3, 4, None, 6, 6])
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "aa",
        "cc",
        "cc",
    ]
    assert [row.score for row in predictions[:4]] == pytest.approx([0, 0, 0, 1 / 3])
    assert model.predict(documents(spark, [])).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(
        spark.createDataFrame([], "lang string, text string")
    )
    assert empty_model.predict(documents(spark, ["some words"])).collect() == [
        (0, "und", 0)
    ]


def test_model_respects_max_features(spark, taught):
    small_model = LanguageModel.fit(
        spark.createDataFrame(taught, "lang string, text string"), 3, max_features=200
    )
    predictions = small_model.predict(
        documents(spark, [text for _, text in taught])
    ).collect()
    assert len(small_model.keys) <= 200 and [row.lang_pred for row in predictions] == [
        lang for lang, _ in taught
    ]


def test_held_out_accuracy(spark, supplied):
    predictions = collect_by_id(queries.identify_languages(spark, supplied))
    docs = read_rows(supplied, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(docs)
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        fmean(predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out)
        > 0.98
    )
