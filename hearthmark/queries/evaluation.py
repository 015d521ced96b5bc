"""Queries that evaluate models using their stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.operators import evaluation
from hearthmark.sources.scratch import create_working_folder
from hearthmark.sources.tables import load, publish_csv


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute standard regression metrics per model and split."""
    return evaluation.standard_metrics(load(spark, folder, "predictions"))


def tolerance_r2_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute R2 per model and split, treating errors within tolerance as zero."""
    return evaluation.compute_tolerance_scores(load(spark, folder, "predictions"))


def percentage_error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and percentiles of absolute percentage error per model and split."""
    return evaluation.error_percentiles(load(spark, folder, "predictions"))


def metrics_by_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's test metrics for the low and high price ranges."""
    return evaluation.compute_price_range_metrics(load(spark, folder, "predictions"))


def cv_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each model's cross-validation scores into the objective that tuning maximises."""
    summary = evaluation.summarize_cross_validation(load(spark, folder, "predictions"))
    return summary.drop("cv_mape_std", "cv_rmsle_std")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank models by cross-validation score, with overfitting metrics, and save the result as CSV."""
    leaderboard = evaluation.leaderboard(load(spark, folder, "predictions"))
    publish_csv(
        leaderboard, f"{create_working_folder(spark, 'leaderboard')}/model_comparison"
    )
    return leaderboard


def prediction_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ten random test predictions from the best model, with their errors."""
    best_model_predictions = evaluation.select_best_model_predictions(
        load(spark, folder, "predictions")
    )
    return evaluation.sample_test_predictions(best_model_predictions).select(
        "model_name",
        "listing_id",
        "actual_price",
        "predicted_price",
        "abs_error",
        "pct_error",
    )
