"""Tests for the Jaccard similarity join and connected components, checked against brute force."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.llm import queries
from hearthmark.llm.components import connected_components
from hearthmark.llm.jaccard import jaccard_components
from hearthmark.llm.voronoi import RegionJoin, assign_regions
from tests.llm.corpora import collect_by_id, documents, sample_zipf_words, vocabulary
from tests.support import read_rows

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict, width: int = 5, percent: int = 75) -> dict:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return {
        doc_id: (
            doc_id,
            len(shingles),
            roots[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id, shingles in shingle_sets.items()
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build a corpus with exact and near duplicates, a chain of edits, shared boilerplate and edge cases."""
    rng, words = random.Random(7), vocabulary(7)

    def replace_words(text: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(text)), num_edits)
        return [
            rng.choice(words) if i in positions else word for i, word in enumerate(text)
        ]

    base_doc = sample_zipf_words(rng, words, 90)
    boilerplate = sample_zipf_words(rng, words, 60)
    chain = [sample_zipf_words(rng, words, 50)]
    for _ in range(70):
        chain.append(replace_words(chain[-1], 1))
    corpus = (
        [base_doc] * 120
        + [replace_words(base_doc, rng.randint(1, 4)) for _ in range(80)]
        + chain
    )
    corpus += [
        boilerplate + sample_zipf_words(rng, words, count)
        for count in range(1, 40)
        for _ in range(2)
    ]
    corpus += [words[100:120] + [f"{number}"] * 5 for number in range(3)]
    corpus += [sample_zipf_words(rng, words, count) for count in range(1, 30)] + [
        words[:8],
        words[:7],
        words[:6],
    ]
    long_doc = sample_zipf_words(rng, vocabulary(8, 5000), 30_000)
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 500,
        "x " * 5,
    ]
    corpus = [
        *map(" ".join, [*corpus, long_doc, replace_words(long_doc, 100)]),
        *edge_cases,
    ]
    rng.shuffle(corpus)
    return corpus


def test_finds_all_similar_pairs(spark, texts):
    assert collect_by_id(
        jaccard_components(documents(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_oversized_regions_are_split_and_tiled(spark, texts, cramped):
    join = RegionJoin(pivots=3, leaf_sets=4, task_sets=30)
    result_df = jaccard_components(documents(spark, texts), join=join)
    assert collect_by_id(result_df) == brute_force_clusters(dict(enumerate(texts)))


def test_dense_clusters_are_counted_without_pairwise_comparison(spark):
    # Near duplicates of one template, plus a dense cluster in which each text shares its tag with one other.
    template = " ".join(vocabulary(9, 30))
    page = " ".join(vocabulary(10, 40))
    text_expr = (
        f"if(id < 30000, '{template} ' || id || ' a b', id || ' {page} ' || id DIV 2)"
    )
    result_df = jaccard_components(
        spark.range(60_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert sorted(result_df.drop("doc_id").distinct().collect()) == [
        (29, 0, 29_999),
        (38, 30_000, 29_999),
    ]


def test_small_dense_sets_with_many_ties(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))) for _ in range(150)
    ]
    result_df = jaccard_components(
        documents(spark, texts), width=1, join=RegionJoin(percent=80, leaf_sets=4)
    )
    assert collect_by_id(result_df) == brute_force_clusters(
        dict(enumerate(texts)), width=1, percent=80
    )


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(
        spark, ["a b", "a b", "z", "a b", "z", "a b"], [5, 5, 7, 7, 9, None]
    )
    assert collect_by_id(jaccard_components(docs_df)) == brute_force_clusters(
        {5: "a b", 7: "z", 9: "z"}
    )


def test_empty_corpus_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_supplied_documents(spark, supplied):
    texts = {row["doc_id"]: row["text"] for row in read_rows(supplied, "documents")}
    assert collect_by_id(
        queries.jaccard_components(spark, supplied)
    ) == brute_force_clusters(texts)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=4, max_size=30),
    st.integers(1, 4),
)
def test_home_region_contains_all_similar_sets(shingle_sets, num_pivots):
    arrays = [np.array(sorted(shingles)) for shingles in shingle_sets]
    home_regions, membership = assign_regions(arrays, arrays[:num_pivots], 0.25)
    for i, left in enumerate(shingle_sets):
        neighbours = [
            j
            for j, right in enumerate(shingle_sets)
            if 4 * len(left & right) >= 3 * len(left | right)
        ]
        assert membership[neighbours, home_regions[i]].all()


def test_connected_components_on_path_and_star_graphs(spark, any_limits):
    path = random.Random(4).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
    ]
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert dict(result_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
