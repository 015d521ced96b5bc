"""Tests for benchmark matching against a reference edit-distance implementation. All data is synthetic."""

import random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.llm import queries
from hearthmark.llm.decontamination import (
    find_benchmark_matches,
    find_closest_match,
    build_contamination_report,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    sample_zipf_words,
    vocabulary,
    add_conflicting_columns,
)
from tests.support import read_rows


def edit_distances(pattern: list, text: list, free_start: bool = True) -> list[int]:
    """Return the minimum edit distance from ``pattern`` to a span ending at each position in ``text``."""
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def benchmark(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distances(pattern, text)
    assert find_closest_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 400], ids=["one shard", "several shards"]
)
def test_finds_all_items_within_edit_distance_threshold(spark, shard_bytes):
    rng, words = random.Random(3), vocabulary(3, 25)
    items = [
        sample_zipf_words(rng, words, count) for count in (5, 7, 8, 12, 20, 33, 70)
    ]
    texts = []
    for item in items * 12:
        mutated = list(item)
        for _ in range(rng.randint(0, len(item) // 2)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randint(0, 1)] = rng.choices(
                words, k=rng.randint(0, 1)
            )
        padding = [sample_zipf_words(rng, words, rng.choice([0, 30])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n"]).join(padding[0] + mutated + padding[1]).title()
        )

    expected = {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(edit_distances(item, tokenize(text)))) <= len(item) // 4
    }
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark_df, shard_bytes=shard_bytes
    ).collect()
    assert (
        40 < len(expected) == len(matches)
        and {row[:2]: row.distance for row in matches} == expected
    )
    for row in matches:
        span_tokens = tokenize(texts[row.doc_id][row.start : row.end])
        assert (
            edit_distances(items[row.item_id], span_tokens, free_start=False)[-1]
            == row.distance
        )


def test_common_prefix_in_large_benchmark_causes_no_false_positives(spark):
    rng = random.Random(5)
    words = vocabulary(5, 3000)
    prefix = "which of the following is"
    items = [" ".join([prefix, *rng.choices(words, k=60)]) for _ in range(6000)]
    texts = [
        f"{prefix} {' '.join(rng.choices(words, k=200))}",
        items[0],
        f"see {items[-1]} too",
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, list(enumerate(items)))
    )
    assert sorted(row[:3] for row in matches_df.collect()) == [
        (1, 0, 0),
        (2, len(items) - 1, 0),
    ]


def test_handles_null_duplicate_long_and_empty_inputs(spark):
    item = "what is the capital of the moon"
    benchmark_df = benchmark(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "the moon"), (None, "a " * 8)],
    )
    texts = [
        None,
        "",
        "the moon",
        "a " * 400_000 + item,
        item,
        item,
        "what is the",
        "capital of the moon",
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 4, 4, 5, 6])
    report = (
        build_contamination_report(
            docs_df, find_benchmark_matches(docs_df, benchmark_df)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_items for row in report] == [0, 0, 0, 2, 1, 1, 0, 0]
    assert report[4] == (4, True, 1, 0, 1, 0, len(item))
    assert find_benchmark_matches(docs_df, benchmark_df.limit(0)).isEmpty()
    assert find_benchmark_matches(documents(spark, []), benchmark_df).isEmpty()


def test_sample_documents_are_flagged_only_for_items_they_contain(spark, supplied):
    items = {
        row["item_id"]: tokenize(row["text"])
        for row in read_rows(supplied, "benchmark")
    }
    report = collect_by_id(queries.find_benchmark_leaks(spark, supplied))
    for doc in read_rows(supplied, "documents"):
        row, words = report[doc["doc_id"]], tokenize(doc["text"])
        if row.contaminated:
            assert min(edit_distances(items[row.item_id], words)) == row.distance
        else:
            assert not any(" ".join(item) in " ".join(words) for item in items.values())
    assert any(row.contaminated for row in report.values())
