"""Tests for incremental token counts, checked by encoding the full text with an independent tokenizer library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthmark.llm import queries
from hearthmark.llm.token_counts import TokenCounter, TokenSegmentTree, with_edits
from tests.llm.corpora import collect_by_id, documents, sample_zipf_words, vocabulary
from tests.support import read_rows

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "the",
        "ing",
        "'s",
        "'",
        "12",
        ".",
        ",",
        "。",
        "字",
        "😀",
        "_",
    ]
)
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=40).map("".join)
EDIT_LOG_SCHEMA = "doc_id bigint, edit_no int, start int, end int, replacement string"


@pytest.fixture(scope="module")
def counter(spark) -> TokenCounter:
    return TokenCounter.load(spark)


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 70), st.integers(0, 20), TEXTS), max_size=8),
    st.integers(1, 9),
)
def test_counts_match_reference_after_each_edit(counter, count, text, edits, run_chars):
    tree = TokenSegmentTree.of(text, counter.count, run_chars)
    assert tree.tokens == count(text)
    for start, length, replacement in edits:
        tree.edit(start, start + length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.tokens, tree.char_sums[1]) == (
            text,
            count(text),
            len(text),
        )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.text(" \n\t\x1c\x85 a's1.", max_size=30))
def test_long_texts_split_only_at_pre_token_boundaries(counter, count, ending):
    text = "word " * 2_100 + ending
    assert counter.count(text) == count(text)


@pytest.mark.parametrize(("blank", "ending"), [(" ", "z"), ("\n", "")])
def test_handles_very_long_whitespace_runs(counter, count, blank, ending):
    text = "a" + blank * 1_100_000 + ending
    assert TokenSegmentTree.of(text, counter.count, counter.run_chars).tokens == count(
        text
    )


def test_persisted_index_updates_incrementally(spark, counter, count, tmp_path):
    text = " ".join(sample_zipf_words(random.Random(1), vocabulary(1), 100_000))
    counter.index(documents(spark, [text])).write.parquet(f"{tmp_path}/index")
    edits_df = spark.createDataFrame(
        [(0, 2, 5, 9, ""), (0, 1, 300_000, 300_004, "new words")], EDIT_LOG_SCHEMA
    )
    [row] = counter.apply_edits(
        with_edits(spark.read.parquet(f"{tmp_path}/index"), edits_df)
    ).collect()
    assert row.text == text[:5] + text[9:300_000] + "new words" + text[300_004:]
    assert (row.tokens_before, row.n_tokens, row.n_edits) == (
        count(text),
        count(row.text),
        2,
    )
    assert row.reencoded_chars < 5 * counter.run_chars


def test_handles_edge_case_rows_and_edits(spark, counter, count):
    texts = [
        None,
        "",
        "one two",
        "one two",
        "<|endoftext|>",
        "ab" * 50_000 + " " * 100_000 + "c",
    ]
    edits = [
        (0, 1, 0, 0, "x"),
        (1, 1, 7, None, "new"),
        (2, 1, -5, 3, None),
        (2, 1, -5, 3, None),
        (2, 2, None, 1, "y"),
    ]
    docs_df = with_edits(
        documents(spark, texts, [0, 1, 2, 2, None, 4]),
        spark.createDataFrame(edits, EDIT_LOG_SCHEMA),
    )
    expected = [None, "new", " two", " two", *texts[4:]]
    actual = counter.apply_edits(docs_df).select("text", "n_tokens").collect()
    assert actual == [(text, count(text)) for text in expected]
    assert counter.index(documents(spark, [])).count() == 0


def test_counts_before_and_after_pseudonymisation(spark, supplied, count):
    token_counts = collect_by_id(queries.count_tokens(spark, supplied))
    pseudonymised = collect_by_id(queries.pseudonymise_documents(spark, supplied))
    for doc in read_rows(supplied, "documents"):
        edited_doc = pseudonymised[doc["doc_id"]]
        assert token_counts[doc["doc_id"]][1:4] == (
            count(doc["text"]),
            edited_doc.n_replaced,
            count(edited_doc.text),
        )
