"""Tests for source mixing: hand-computed targets, even interleaving and text round trips."""

import random
from collections import Counter, defaultdict

import pytest

from hearthmark.llm.mixing import Mixture, assign_cyclic_weights
from tests.llm.corpora import (
    collect_by_id,
    sample_zipf_words,
    vocabulary,
    add_conflicting_columns,
)

BLOCK_SIZE = 16


def corpus(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build rows for sources of 3,000, 1,000, 100 and 900 words, plus one source with no words."""
    rng, words = random.Random(1), vocabulary(1)
    sizes_by_source = {
        "B": [2000] + [10] * 100,
        "a": [50] * 20,
        "b": [25] * 4,
        "é": [0],
        None: [9] * 100,
    }
    docs = [
        (" \n".join(sample_zipf_words(rng, words, size)), source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [
        (doc_id, *row) for doc_id, row in enumerate([*docs, (None, "a"), (" ", "a")])
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows) -> Mixture:
    docs_df = corpus(spark, [*rows, rows[5], (None, "no id", "a")])
    return Mixture(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), block_words=BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def pieces(mixture) -> list:
    return mixture.texts().orderBy("slot", "position").collect()


def test_excess_is_redistributed_until_no_source_exceeds_cap(mixture, rows):
    usage = collect_by_id(mixture.usage())
    words_by_source = Counter()
    targets = {"B": 4380, "a": 1460, "b": 200, "é": 0, None: 1460}
    assert len(usage) == len(rows)
    for doc_id, text, source in rows:
        row = usage[doc_id]
        assert (
            row.size == len((text or "").split())
            and row.size <= row.taken <= 2 * row.size
        )
        assert row.target == pytest.approx(targets[source])
        words_by_source[source] += row.taken
    assert words_by_source == targets


def test_every_prefix_matches_target_proportions(pieces):
    block_sizes = Counter()
    for chunk in pieces:
        assert chunk.position == block_sizes[chunk.slot, chunk.source]
        block_sizes[chunk.slot, chunk.source] += chunk.words
    totals = Counter(source for _, source in block_sizes)
    running_counts = Counter()
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert sum(size != BLOCK_SIZE for size in block_sizes.values()) <= len(totals)
    for count, (_, source) in enumerate(block_sizes, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * total / len(block_sizes)) < 3
            for name, total in totals.items()
        )


def test_epoch_chunks_reconstruct_documents(pieces, rows):
    reconstructed = defaultdict(str)
    for chunk in pieces:
        assert len(chunk.text.split()) == chunk.words
        reconstructed[chunk.epoch, chunk.doc_id] += chunk.text
    for doc_id, text, _ in rows[:-2]:
        assert reconstructed[0, doc_id] == text and text.startswith(
            reconstructed[1, doc_id]
        )


def test_output_is_independent_of_partitioning_and_limits(spark, rows, pieces, cramped):
    docs_df = corpus(spark, rows[::-1]).repartition(3)
    rerun = Mixture(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), block_words=BLOCK_SIZE
    )
    assert rerun.texts().orderBy("slot", "position").collect() == pieces


def test_skips_unweighted_sources_and_caps_weighted_sources(spark):
    docs_df = corpus(spark, [(1, "a b c", "x"), (2, "d " * 9, "y"), (3, "e", "z")])
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("y", None), ("unused", 5.0)], "source string, weight double"
    )
    assert {
        doc_id: row.taken
        for doc_id, row in collect_by_id(Mixture(docs_df, weights_df).usage()).items()
    } == {1: 6, 2: 0, 3: 0}


def test_empty_corpus_returns_no_rows(spark):
    docs_df = corpus(spark, [])
    assert (
        Mixture(docs_df, assign_cyclic_weights(docs_df, (1,))).usage().collect() == []
    )
