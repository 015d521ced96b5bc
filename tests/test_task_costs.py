"""Test limits on per-task memory use and repeated computation. All data is synthetic."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from hearthmark.models.moments import Moments
from hearthmark.models.solvers import Objective, Priors, evidence, solve
from hearthmark.models.splits import (
    Bins,
    Block,
    TreeParams,
    Tree,
    accumulate_histogram,
    find_best_splits,
    to_sparse_histogram,
)


def test_all_priors_share_one_eigendecomposition(monkeypatch):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(300, 12))
    prices = features @ rng.normal(size=12) + rng.normal(size=300)
    augmented, (row_idx, col_idx) = np.column_stack(
        [features, prices, np.ones(300)]
    ), np.triu_indices(14)
    sums = pa.table(
        {
            "row_no": row_idx,
            "column_no": col_idx,
            "total": (augmented.T @ augmented)[row_idx, col_idx],
        }
    )
    moments = Moments.from_sums(sums, 12, 0, range(12, 12))
    priors = [Priors(10.0**-n) for n in range(2, 8)]

    calls, original_eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg, "eigh", lambda matrix: calls.append(1) or original_eigh(matrix)
    )
    weights, _ = solve(moments, [Objective(priors=prior) for prior in priors])
    assert len(calls) == 1
    noise_precision, weight_precision = evidence(moments, priors[0])
    np.testing.assert_allclose(
        weights[0], moments.ridge(weight_precision / noise_precision / 300)[0]
    )


def test_level_histogram_takes_at_most_one_pass_per_feature_regardless_of_node_count(
    monkeypatch,
):
    rng = np.random.default_rng(4)
    bin_counts = [256, 40, 7, 3, 2]
    bins = Bins([np.arange(num_bins - 1) for num_bins in bin_counts])
    codes = rng.integers(0, bin_counts, (9000, 5)).T
    prices = rng.random(9000) + codes.sum(axis=0)
    block = Block(0, codes.astype(np.uint8), prices, np.zeros(9000, np.uint32))
    tree = Tree(bins, 0)
    params = TreeParams(1, 11, 256, 1, 0, 0, "all", 1, False, None, 1)
    node_ids, pass_counts = np.zeros(9000, int), []
    while len(tree.open):
        actual, expected = np.zeros((2, len(tree.open) + 1, bins.size), complex)
        for bin_indices in bins.starts[:, None] + codes:
            np.add.at(
                expected,
                (tree.open_numbers()[node_ids], bin_indices),
                1 + 1j * block.target,
            )
        with monkeypatch.context() as patch:
            patch.setattr(np, "add", Mock(wraps=np.add))
            accumulate_histogram(
                actual[:-1],
                block,
                tree,
                np.full((len(tree.open), 5), True),
                bins,
                params,
            )
            pass_counts.append(np.add.at.call_count)
        np.testing.assert_allclose(actual[:-1], expected[:-1])
        tree.split(
            find_best_splits(to_sparse_histogram(actual[:-1]), tree, bins, params),
            bins,
            params,
        )
        node_ids = tree.descend(block.codes, node_ids)
    assert len(pass_counts) == 11 and pass_counts[0] == 2 and max(pass_counts) <= 5
