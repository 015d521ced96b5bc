"""Test that batched tree training matches MLlib while running far fewer Spark jobs."""

import uuid
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr
from hearthmark.models.dataset import (
    Dataset,
    get_fold_validation_rows,
    get_fold_train_rows,
)
from hearthmark.models.families import Candidate
from hearthmark.models.price_levels import with_tree_features
from hearthmark.models.splits import Bins
from hearthmark.models.trees import TreeModel, TreeTrainer, compute_one_hot_importances
from hearthmark.models.validation import Trainer
from hearthmark.schema import NUMERIC_FEATURES
from hearthmark.sources.tables import load
from tests.support import write_rows

KEY = "listing_id"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    # Synthetic listings whose price depends on net area and neighborhood.
    rng, rows = np.random.default_rng(5), []
    for key in range(1500):
        features = {name: int(rng.integers(1, 200)) for name in NUMERIC_FEATURES}
        neighborhood_id = key % 30
        price = (
            9_000 * features["net_area"]
            + 20_000 * neighborhood_id
            + int(rng.integers(300_000))
        )
        rows.append(
            features
            | {
                KEY: key,
                "neighborhood": f"place {neighborhood_id}",
                "house_price": price,
            }
        )
    data_dir = write_rows(tmp_path_factory.mktemp("homes"), "listings", rows)
    return Dataset.whole(load(spark, data_dir, "listings"), KEY).stored()


def count_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def assert_matches_mllib(data: Dataset, candidate: Candidate, fold: int = 3) -> None:
    trainer = TreeTrainer(data)
    features_df = with_tree_features(trainer._rows, fold)
    expected_df = (
        candidate.build()
        .fit(get_fold_train_rows(features_df, fold))
        .transform(get_fold_validation_rows(features_df, fold))
    )
    actual_df = trainer.predict_fold_at_sizes(
        candidate.build(), fold, candidate.size_setting, [candidate.size]
    )
    np.testing.assert_allclose(
        *(
            sorted(df.select("house_price", "predicted_price").collect())
            for df in (actual_df, expected_df)
        )
    )


def test_boosting_predictions_match_mllib(data):
    assert_matches_mllib(data, Candidate.of("boosting_b", trees=4, max_leaves=30))


def test_folds_share_one_job_per_tree_level(spark, data):
    trainer = Trainer(data)
    trainer.cross_validate([Candidate.of("gradient_boosting", trees=1)])
    ten_trees = Candidate.of("gradient_boosting", trees=10)
    assert 30 <= count_jobs(spark, lambda: trainer.cross_validate([ten_trees])) <= 60


def test_deep_forest_trials_avoid_per_level_jobs(spark, data):
    trainer = Trainer(data)
    trainer.cross_validate([Candidate.of("random_forest", trees=1, max_depth=1)], 3)
    trials = [
        Candidate.of("random_forest", trees=num_trees, max_depth=20, min_leaf_rows=2)
        for num_trees in (3, 6)
    ]
    assert count_jobs(spark, lambda: trainer.cross_validate(trials, 3)) <= 24
    assert all(
        fold.score > 0.5
        for folds in trainer.cross_validate(trials, 3)
        for fold in folds
    )


def test_deep_tree_refits_in_few_jobs_and_round_trips(spark, data, tmp_path):
    trainer = Trainer(data)
    deep_tree = Candidate.of("decision_tree", max_depth=30, min_leaf_rows=1)
    trainer.fit_all([deep_tree.resized(1)])
    assert count_jobs(spark, lambda: trainer.fit_all([deep_tree])) <= 9
    trainer.fit_all([deep_tree])[deep_tree].save(spark, str(tmp_path))
    predictions = (
        TreeModel.load(spark, str(tmp_path), data.space).predict(data.rows).toPandas()
    )
    np.testing.assert_allclose(predictions.predicted_price, predictions.house_price)


def test_subtrees_grown_in_tasks_match_mllib(data, any_limits):
    assert_matches_mllib(
        data, Candidate.of("decision_tree", max_depth=30, min_leaf_rows=12)
    )


def test_deep_tree_scoring_avoids_per_level_jobs(spark, data):
    trainer = Trainer(data)
    deep_tree = Candidate.of("decision_tree", max_depth=30, min_leaf_rows=1)
    trainer.cross_validate([deep_tree.resized(1)], 3)
    assert (
        count_jobs(
            spark, lambda: trainer.cross_validate([deep_tree, deep_tree.resized(8)], 3)
        )
        <= 18
    )
    [batched], [separate] = (
        t.cross_validate([deep_tree.resized(8)], 3) for t in (trainer, Trainer(data))
    )
    assert [fold.tpr2_5 for fold in batched] == pytest.approx(
        [fold.score for fold in separate]
    )


def test_one_hot_importances_match_mllib(data):
    estimator = Candidate.of("decision_tree", max_depth=9, min_leaf_rows=12).build()
    repriced_df = data.rows.withColumn(
        "house_price", expr("house_price + 900000 * coalesce(slots[3] % 4, 0)")
    )
    repriced_data = replace(data, rows=repriced_df)
    expected = estimator.fit(
        data.space.with_vector(repriced_data.training)
    ).featureImportances.toArray()
    actual = (
        compute_one_hot_importances(repriced_data, estimator)
        .orderBy("feature_no")
        .toPandas()
        .importance
    )
    assert expected[len(NUMERIC_FEATURES) :].sum() > 0.1
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_categorical_column_uses_one_code_per_row_regardless_of_cardinality():
    bins = Bins([np.array([0.5])], [range(1, 60_001)])
    assert bins.codes(np.array([[1.0, 60_000], [0.0, -1]])).tolist() == [
        [1, 0],
        [60_000, 0],
    ]
