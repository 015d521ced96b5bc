"""Test decision trees, random forests and boosted trees for held-out accuracy and data leakage."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from hearthmark.models.dataset import Dataset
from hearthmark.models.families import Candidate
from hearthmark.models.trees import TreeTrainer
from hearthmark.operators.sampling import build_fold_columns, with_train_test_split
from hearthmark.queries import features_sql, fitting
from hearthmark.schema import CATEGORY_FEATURES, MEASURES, NUMERIC_FEATURES
from hearthmark.sources.tables import load, read_table
from tests.support import get_latest_working_folder, run_sql, write_rows

KEY = "listing_id"
SMALL_FOREST = Candidate.of("random_forest", trees=4, max_depth=4, min_leaf_rows=2)


@pytest.fixture(scope="module")
def model_rows(supplied) -> pd.DataFrame:
    return pd.read_parquet(f"{supplied}/listings.parquet").dropna(subset=list(MEASURES))


def assert_valid_predictions(
    predictions: pd.DataFrame, model_rows: pd.DataFrame, max_mae_ratio: float
) -> None:
    """Assert one prediction per row, equal predictions for equal features, and test MAE below the mean baseline."""
    merged = predictions.merge(model_rows, on=[KEY, "house_price"], validate="1:1")
    assert len(merged) == len(model_rows) and np.isfinite(merged.predicted_price).all()
    assert (
        merged.groupby([*NUMERIC_FEATURES, *CATEGORY_FEATURES])
        .predicted_price.nunique()
        .max()
        == 1
    )
    train = merged[merged.split_name == "train"]
    test = merged[merged.split_name == "test"]
    baseline_mae = (test.house_price - train.house_price.mean()).abs().mean()
    assert (
        test.house_price - test.predicted_price
    ).abs().mean() <= max_mae_ratio * baseline_mae


def test_decision_tree_predicts_leaf_means(spark, supplied, model_rows):
    predictions = fitting.fit_decision_tree(spark, supplied).toPandas()
    assert_valid_predictions(predictions, model_rows, 0.6)
    leaves = (
        predictions[predictions.split_name == "train"]
        .groupby("predicted_price")
        .house_price
    )
    np.testing.assert_allclose(leaves.mean(), leaves.mean().index)
    assert leaves.size().min() >= 10


def test_forest_predictions_stay_within_training_range(spark, supplied, model_rows):
    predictions = fitting.fit_random_forest(spark, supplied).toPandas()
    assert_valid_predictions(predictions, model_rows, 0.6)
    train_prices = predictions[predictions.split_name == "train"].house_price
    assert predictions.predicted_price.between(
        train_prices.min(), train_prices.max()
    ).all()


def test_gradient_boosting(spark, supplied, model_rows):
    assert_valid_predictions(
        fitting.fit_gradient_boosting(spark, supplied).toPandas(), model_rows, 0.5
    )


def test_boosting_variants_share_train_test_split(spark, supplied, model_rows):
    predictions = fitting.fit_boosting_variants(spark, supplied).toPandas()
    assert set(predictions.model_name) == {"boosting_a", "boosting_b", "boosting_c"}
    assert predictions.groupby(KEY).split_name.nunique().max() == 1
    for _, model_predictions in predictions.groupby("model_name"):
        assert_valid_predictions(model_predictions, model_rows, 0.5)
    settings_df = read_table(
        spark, f"{get_latest_working_folder(spark, 'boosting')}/settings"
    ).orderBy("model_name")
    a, b, c = (json.loads(row.settings) for row in settings_df.collect())
    assert (
        3 <= a["max_depth"] <= 10
        and 0.6 <= a["row_share"] <= 0.9
        and 0.5 <= a["feature_share"] <= 0.9
    )
    assert 3 <= b["max_depth"] <= 12 and b["max_leaves"] <= 100
    assert 4 <= c["max_depth"] <= 10 and 32 <= c["cut_points"] <= 255


def test_importances_cover_all_features_and_favor_area_features(spark, supplied):
    ranked = (
        fitting.tree_feature_importances(spark, supplied)
        .toPandas()
        .sort_values("rank_no")
    )
    one_hot_features = (
        run_sql(features_sql.CATEGORY_DICTIONARY, supplied)["feature"]
        .drop_null()
        .to_pylist()
    )
    assert sorted(ranked.feature) == sorted([*NUMERIC_FEATURES, *one_hot_features])
    assert ranked.rank_no.tolist() == list(range(1, len(ranked) + 1))
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    is_area = ranked.feature.isin(["net_area", "gross_area"])
    assert ranked.importance[is_area].sum() > ranked.importance[~is_area].max()


def test_rare_expensive_neighborhood_has_highest_importance(spark, tmp_path):
    # Synthetic listings where neighborhood is the only feature that varies.
    features = dict.fromkeys(NUMERIC_FEATURES, 3)
    neighborhood_prices = [("ordinary", 1_000_000)] * 500 + [("rare", 9_000_000)] * 16
    rows = [
        features | {KEY: key, "neighborhood": name, "house_price": price}
        for key, (name, price) in enumerate(neighborhood_prices)
    ]
    top_feature_df = fitting.tree_feature_importances(
        spark, write_rows(tmp_path, "listings", rows)
    ).where("rank_no = 1")
    assert top_feature_df.select("feature", "importance").collect() == [
        ("neighborhood_rare", 1)
    ]


@pytest.mark.parametrize("family", ["decision_tree", "boosting_a"])
def test_truncated_model_matches_separate_fit_at_each_size(spark, awkward, family):
    trainer = TreeTrainer(Dataset.whole(load(spark, awkward, "listings"), KEY))
    candidate = Candidate.of(family)
    predictions = trainer.predict_fold_at_sizes(
        candidate.resized(6).build(), 4, candidate.size_setting, [3, 6]
    ).toPandas()
    for size, actual in predictions.groupby("size"):
        expected = (
            trainer.predict_fold(candidate.resized(size).build(), 4)
            .select("predicted_price")
            .toPandas()
        )
        np.testing.assert_allclose(actual.predicted_price, expected.predicted_price)


def test_truncating_forest_to_full_size_preserves_predictions(spark, awkward):
    trainer = TreeTrainer(Dataset.whole(load(spark, awkward, "listings"), KEY))
    actual = (
        trainer.predict_fold_at_sizes(SMALL_FOREST.build(), 0, "trees", [2, 4])
        .where("size = 4")
        .toPandas()
    )
    expected = (
        trainer.predict_fold(SMALL_FOREST.build(), 0)
        .select("predicted_price")
        .toPandas()
    )
    np.testing.assert_allclose(actual.predicted_price, expected.predicted_price)


def test_deep_trees_respect_max_leaves(spark, supplied):
    candidate = Candidate.of("boosting_b", trees=2, max_depth=12, max_leaves=20)
    model = TreeTrainer(Dataset.whole(load(spark, supplied, "listings"), KEY)).fit(
        candidate.build()
    )
    assert all(10 < (tree.numNodes + 1) / 2 <= 20 for tree in model.ensemble.trees)


def test_model_is_independent_of_test_labels_and_partitioning(spark, awkward):
    def fit_and_predict(df):
        data = Dataset.split(df, KEY)
        model = TreeTrainer(data).fit(SMALL_FOREST.build())
        return dict(model.predict(data.rows).select(KEY, "predicted_price").collect())

    listings_df = load(spark, awkward, "listings")
    price = expr("if(split_name = 'test', 7 * house_price, house_price)")
    perturbed_df = (
        with_train_test_split(listings_df, KEY)
        .withColumn("house_price", price)
        .repartition(5)
    )
    assert fit_and_predict(perturbed_df) == pytest.approx(fit_and_predict(listings_df))


def test_validation_labels_do_not_leak_into_trees_or_target_encoding(spark, awkward):
    def fit_and_predict(df):
        predictions_df = TreeTrainer(Dataset.whole(df, KEY)).predict_fold(
            SMALL_FOREST.build(), fold=7
        )
        return dict(predictions_df.select(KEY, "predicted_price").collect())

    listings_df = load(spark, awkward, "listings")
    factor = when(build_fold_columns(KEY)[1] == 2, 7).otherwise(1)
    perturbed_df = listings_df.withColumn("house_price", col("house_price") * factor)
    assert fit_and_predict(perturbed_df) == pytest.approx(fit_and_predict(listings_df))
