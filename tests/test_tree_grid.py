"""Test that batched decision tree scoring matches separate fits. All listings are synthetic."""

import numpy as np
import pytest

from hearthmark.models.dataset import Dataset
from hearthmark.models.families import Candidate
from hearthmark.models.fold_scores import compute_error_terms
from hearthmark.models.splits import Bins, Block, TreeParams, grow_subtree
from hearthmark.models.tree_grid import TreeConfig, compute_subtree_errors
from hearthmark.models.validation import FoldResult, Trainer
from hearthmark.schema import NUMERIC_FEATURES
from hearthmark.sources.tables import load
from tests.support import write_rows
from tests.test_tree_growth import KEY, count_jobs


def tree(max_depth: int, min_leaf_rows: int) -> Candidate:
    return Candidate.of(
        "decision_tree", max_depth=max_depth, min_leaf_rows=min_leaf_rows
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    rng, rows = np.random.default_rng(8), []
    for key in range(1200):
        features = {name: int(rng.integers(1, 12)) for name in NUMERIC_FEATURES}
        price = 50_000 * (3 * features["net_area"] + key % 7 + int(rng.pareto(2) * 3))
        rows.append(
            features
            | {KEY: key, "neighborhood": f"place {key % 7}", "house_price": price}
        )
    data_dir = write_rows(tmp_path_factory.mktemp("homes"), "listings", rows)
    return Dataset.whole(load(spark, data_dir, "listings"), KEY).stored()


@pytest.mark.parametrize("count", [2, 40, 30_000])
def test_shared_subtree_errors_match_separate_subtrees(count):
    rng = np.random.default_rng(count)
    bins = Bins([np.arange(num_bins - 1) for num_bins in (2, 5, 64, 9)])
    codes = rng.integers(0, [2, 5, 64, 9], (count + 300, 4)).T.astype(np.uint8)
    prices = 50_000.0 * (codes[2] // 8 + rng.integers(1, 6, count + 300))
    block = Block(0, codes, prices, np.zeros(len(prices), np.uint32))
    train = block.take(np.arange(count))
    validation = block.take(np.arange(count, count + 300))
    configs = [
        TreeConfig(0, depth, leaf_size)
        for depth in (2, 3, 9, 30)
        for leaf_size in (1, 2, 3, 10)
    ]
    for config, actual in zip(
        configs, compute_subtree_errors(train, validation, 2, configs)
    ):
        params = TreeParams(
            1,
            config.max_depth,
            64,
            config.min_leaf_rows,
            0,
            0,
            "all",
            1,
            False,
            None,
            1,
        )
        predicted = grow_subtree(train, 0, 4, bins, params).predict(validation.codes)
        predicted = train.target.mean() if config.max_depth == 2 else predicted
        np.testing.assert_allclose(
            actual, compute_error_terms(validation.target, predicted).sum(axis=1)
        )


def test_batched_tree_scores_match_separate_fits(data):
    candidates = [tree(3, 1), tree(30, 1), tree(8, 2), tree(30, 4)]
    reference_trainer = Trainer(data)
    for candidate, folds in zip(
        candidates, Trainer(data).cross_validate(candidates, 2)
    ):
        [expected] = reference_trainer.cross_validate([candidate], 2)
        assert [vars(fold) for fold in folds] == [
            pytest.approx(vars(fold)) for fold in expected
        ]


def test_leaf_sizes_and_folds_share_scoring_jobs(spark, data):
    trainer = Trainer(data)
    stumps = [tree(1, leaf_size) for leaf_size in range(1, 11)]
    trainer.cross_validate([tree(2, 1), tree(2, 2)], 3)
    assert count_jobs(spark, lambda: trainer.cross_validate(stumps, 3)) <= 10


def test_invalid_candidate_does_not_fail_other_candidates(data):
    [invalid_result], [valid_result] = Trainer(data).cross_validate(
        [tree(3, 0), tree(3, 1)], 1
    )
    assert invalid_result == FoldResult() and valid_result.score > 0
