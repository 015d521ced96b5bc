"""Tests for top-k inner product search, checked against brute force."""

import numpy as np
import pytest

from hearthmark.llm.top_products import TopKInnerProductSearch, build_candidate_mask
from tests.llm.corpora import add_conflicting_columns

SMALL_TILES = {"shard_rows": 150, "bucket_rows": 40, "block_rows": 16}
SMALL_BUCKETS = {"shard_rows": 400, "bucket_rows": 3}


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
        products = {
            vec_id: sum(a * b for a, b in zip(query, vectors[vec_id]))
            for vec_id in candidate_ids
        }
        scores = {
            vec_id: min(max(product, -(2**63)), 2**63 - 1)
            for vec_id, product in products.items()
        }
        top_ids = sorted(candidate_ids, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, vector array<bigint>")
    )


@pytest.mark.parametrize(
    "tiles", [{}, SMALL_TILES, SMALL_BUCKETS], ids=["one tile", "many tiles", "slices"]
)
def test_handles_skewed_norms_duplicate_vectors_and_ties(spark, tiles):
    rng = np.random.default_rng(1)
    skewed_vectors = (
        (rng.normal(size=(400, 4)) * rng.lognormal(2, 0.6, (400, 1)))
        .astype(int)
        .tolist()
    )
    rows = skewed_vectors + [[30, -20, 0, 10]] * 200 + [[0, 0, 0, 0]] * 30
    vectors = dict(zip(rng.permutation(len(rows)).tolist(), rows))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    result_df = TopKInnerProductSearch(7, **tiles).search(
        table(spark, queries.items()), table(spark, vectors.items())
    )
    assert sorted(result_df.collect()) == brute_force_top_k(queries, vectors, 7)


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_vectors(spark, k):
    valid_vectors = {
        1: [3, -4],
        2: [-3],
        3: [],
        4: [-1, 1, 9],
        5: [2**40, 1],
        6: [-(2**40), 3],
        7: [2**22 + 1, 5],
    }
    rows = [
        *valid_vectors.items(),
        (1, [3, -4]),
        (2, [-9]),
        (8, None),
        (9, [1, None]),
        (None, [5, 5]),
    ]
    result_df = TopKInnerProductSearch(k, shard_rows=3, bucket_rows=2).search(
        table(spark, rows), table(spark, rows)
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, k
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert all(
        TopKInnerProductSearch().search(*inputs).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )


@pytest.mark.parametrize(
    ("cosine", "most"), [(-0.5, 1), (0.3, 1), (0.95, 0.1), (1.01, 0)]
)
def test_pruning_is_selective_with_no_false_negatives(cosine, most):
    directions = np.random.default_rng(2).normal(size=(900, 4))
    vectors = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    candidate_mask = build_candidate_mask(
        vectors[:100], vectors[100:], np.full(100, cosine * 1e6)
    )
    assert (
        candidate_mask[vectors[:100] @ vectors[100:].T >= cosine * 1e6].all()
        and candidate_mask.mean() <= most
    )
