"""Model evaluation on a DataFrame of predictions with ``actual_price`` and ``predicted_price``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from hearthmark.functions.draws import DEFAULT_SEED
from hearthmark.functions.metrics import (
    ABSOLUTE_ERROR,
    IS_VALID_PREDICTION,
    PERCENTAGE_ERROR,
    metrics,
)
from hearthmark.operators.quantiles import compute_exact_quantiles
from hearthmark.operators.ranking import with_row_number
from hearthmark.operators.sampling import sample_rows

MODEL_SPLIT_KEYS = ("model_name", "split_name")
# Homes at or above this price fall in the high price range.
HIGH_PRICE_THRESHOLD = 3_500_000
# The score assigned to a failed fold, and the lower bound on the mean score used for tuning.
FAILED_FOLD_SCORE = -1.0
OBJECTIVE_FLOOR = -0.5
OVERFIT_METRIC_EXPRS = (
    "try_divide(train_tpr2, test_tpr2) AS overfit_ratio",
    "train_tpr2 - cv_mean AS train_cv_gap",
)

_PRICE_RANGE_EXPR = f"if(actual_price < {HIGH_PRICE_THRESHOLD}, 'low', 'high')"


def standard_metrics(
    predictions: DataFrame, keys: Sequence[str] = MODEL_SPLIT_KEYS, *more: str
) -> DataFrame:
    """Compute R2, RMSE, MAE, median absolute error, MAPE, RMSLE and any metrics named in ``more``."""
    valid_df = predictions.where(IS_VALID_PREDICTION)
    aggregates = metrics("row_count", "r2", "rmse", "mae", "mape", "rmsle", *more)
    metrics_df = compute_exact_quantiles(
        valid_df, keys, ABSOLUTE_ERROR, {"median_ae": 0.5}, aggregates=aggregates
    )
    return metrics_df.select(
        *keys, "row_count", "r2", "rmse", "mae", "median_ae", "mape", "rmsle", *more
    )


def compute_tolerance_scores(
    predictions: DataFrame, keys: Sequence[str] = MODEL_SPLIT_KEYS
) -> DataFrame:
    """Compute R2 scores that ignore errors within a tolerance of 5%, 7%, 10% or 100,000 lira."""
    scores = metrics("row_count", "tpr2_5", "tpr2_7", "tpr2_10", "tr2_100k")
    return predictions.where(IS_VALID_PREDICTION).groupBy(*keys).agg(*scores)


def error_percentiles(
    predictions: DataFrame, keys: Sequence[str] = MODEL_SPLIT_KEYS
) -> DataFrame:
    """Compute the mean and exact percentiles of the error as a percentage of the actual price."""
    valid_df = predictions.where(f"{IS_VALID_PREDICTION} AND actual_price <> 0")
    quantiles = {f"p{percent}": percent / 100 for percent in (25, 50, 75, 90, 95)}
    aggregates = [*metrics("row_count"), expr(f"avg({PERCENTAGE_ERROR}) AS mean_pct")]
    return compute_exact_quantiles(
        valid_df, keys, PERCENTAGE_ERROR, quantiles, aggregates=aggregates
    )


def compute_price_range_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each model's test metrics for the low and high price ranges."""
    price_range = expr(f"{_PRICE_RANGE_EXPR} AS price_range")
    return (
        predictions.where(
            f"split_name = 'test' AND actual_price >= 0 AND {IS_VALID_PREDICTION}"
        )
        .groupBy("model_name", price_range)
        .agg(
            *metrics("row_count", "r2", "rmse", "rmsle", "mae", "strict_mape", "tpr2_5")
        )
        .withColumnRenamed("strict_mape", "mape")
    )


def compute_segment_metrics(predictions: DataFrame) -> DataFrame:
    """Compute one model's metrics per ``scope`` and ``segment``: overall, by price range and by ``district``."""
    segments = f"stack(3, 'all', 'all', 'price_range', {_PRICE_RANGE_EXPR}, 'district', district)"
    segmented_df = predictions.selectExpr(
        f"{segments} AS (scope, segment)", "actual_price", "predicted_price"
    )
    return standard_metrics(segmented_df, ["scope", "segment"], "tpr2_5")


def fold_metrics(cv_predictions: DataFrame) -> DataFrame:
    """Compute the score that tuning maximises, MAPE and RMSLE per model and fold; null for failed folds."""
    fold_keys = ["model_name", "repeat_no", "fold_no"]
    metric_names = ("tpr2_5", "mape", "rmsle")
    return (
        cv_predictions.groupBy(*fold_keys, expr(f"{IS_VALID_PREDICTION} AS usable"))
        .agg(*metrics(*metric_names))
        .groupBy(*fold_keys)
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE usable) AS {name}")
                for name in metric_names
            )
        )
    )


def fold_summary(fold_scores: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of ``fold_metrics`` per model, penalising failed folds."""
    score = f"coalesce(tpr2_5, {FAILED_FOLD_SCORE}D)"
    return fold_scores.groupBy("model_name").agg(
        expr("count(*) AS fold_count"),
        expr("count_if(tpr2_5 IS NULL) AS failed_folds"),
        expr(f"avg({score}) AS cv_mean"),
        expr(f"stddev_pop({score}) AS cv_std"),
        expr(f"greatest(avg({score}), {OBJECTIVE_FLOOR}D) AS objective"),
        expr("avg(mape) AS cv_mape"),
        expr("avg(rmsle) AS cv_rmsle"),
        expr("stddev_pop(mape) AS cv_mape_std"),
        expr("stddev_pop(rmsle) AS cv_rmsle_std"),
    )


def summarize_cross_validation(predictions: DataFrame) -> DataFrame:
    """Return the ``fold_summary`` of the cross-validation rows in ``predictions``."""
    return fold_summary(fold_metrics(predictions.where("split_name = 'cv'")))


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank models by cross-validation score and include overfitting metrics."""
    split_scores = (
        compute_tolerance_scores(predictions.where("split_name IN ('train', 'test')"))
        .groupBy("model_name")
        .agg(
            expr("max(tpr2_5) FILTER (WHERE split_name = 'train') AS train_tpr2"),
            expr("max(tpr2_5) FILTER (WHERE split_name = 'test') AS test_tpr2"),
        )
    )
    cv_scores = summarize_cross_validation(predictions).select(
        "model_name", "cv_mean", "cv_std"
    )
    order_by = [desc("cv_mean"), "model_name"]
    ranked = with_row_number(
        cv_scores.join(split_scores, "model_name", "left"),
        [],
        order_by,
        "rank_no",
        kind="int",
    )
    return ranked.selectExpr(
        "model_name",
        "rank_no",
        "rank_no = 1 AS is_best",
        "cv_mean",
        "cv_std",
        "train_tpr2",
        "test_tpr2",
        *OVERFIT_METRIC_EXPRS,
    )


def select_best_model_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions of the model with the best cross-validation score."""
    ranking = summarize_cross_validation(predictions).orderBy(
        desc("cv_mean"), "model_name"
    )
    best_model_names = [row.model_name for row in ranking.select("model_name").take(1)]
    return predictions.where(col("model_name").isin(best_model_names))


def sample_test_predictions(
    predictions: DataFrame, sample_size: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of distinct test predictions, with their errors."""
    candidates = predictions.where(
        f"split_name = 'test' AND {IS_VALID_PREDICTION}"
    ).distinct()
    return sample_rows(candidates, sample_size, predictions.columns, seed).selectExpr(
        "*", f"{ABSOLUTE_ERROR} AS abs_error", f"{PERCENTAGE_ERROR} AS pct_error"
    )
