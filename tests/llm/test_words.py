"""Tests for word tokenization and shingling, checked against regular expressions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.llm.words import (
    TokenizedTexts,
    non_blanks,
    preaggregate_by_key,
    iter_text_slices,
)

TEXTS = st.lists(st.none() | st.text("ab é😀\n\t\xa0\x00", max_size=25), max_size=6)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_tokens_offsets_and_shingles_match_regex(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()), non_blanks)
    actual = zip(
        tokenized.rows,
        tokenized.starts,
        tokenized.ends,
        tokenized.spellings.take(tokenized.ids).to_pylist(),
    )
    matches_by_row = [list(re.finditer("[^ \t\n]+", text or "")) for text in texts]
    assert list(actual) == [
        (row, *match.span(), match[0])
        for row, matches in enumerate(matches_by_row)
        for match in matches
    ]
    for shingles, matches in zip(tokenized.shingle_sets(2), matches_by_row):
        tokens = [match[0] for match in matches]
        assert len(shingles) == (len(set(zip(tokens, tokens[1:]))) or len(tokens))


def test_slices_preserve_all_rows_and_are_about_one_megabyte():
    batch = pa.record_batch({"text": ["x" * 300_000] * 9 + [None, ""]})
    assert [len(text_slice) for text_slice in iter_text_slices([batch, batch[:0]])] == [
        4,
        3,
        4,
    ]


def test_preaggregation_preserves_totals():
    tables = [pa.table({"key": [1, 2, 1], "n": [1, 2, 3]})] * 3
    partial_sums = pa.Table.from_batches(
        preaggregate_by_key(tables, ["key"], held_rows=5)
    ).to_pandas()
    assert len(partial_sums) == 4 and partial_sums.groupby("key").n.sum().to_dict() == {
        1: 12,
        2: 6,
    }
