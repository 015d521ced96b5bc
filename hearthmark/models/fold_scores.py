"""Compute validation metrics for hundreds of linear models in a single pass.

Cross joining rows with models would multiply the row count by the number of trials. Instead, each
partition multiplies its rows by a matrix of all model weights and emits only partial error sums.
The results match those of ``hearthmark.functions.metrics``.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, var_pop, when

from hearthmark.functions.metrics import RELATIVE_ERROR_TOLERANCE, PRICE_EPSILON
from hearthmark.schema import PRICE_COLUMN
from hearthmark.sources.shipping import distribute_package

# Small enough for a batch's predictions to fit in the CPU cache.
_BATCH_ROWS = 64

ERROR_SUMS_COLUMNS = ["fold", "candidate", "unforgiven", "relative", "logarithmic"]
ERROR_SUMS_SCHEMA = (
    "fold int, candidate int, unforgiven double, relative double, logarithmic double"
)


def score_folds(
    train_df: DataFrame, models: Mapping[int, tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Compute ``tpr2_5``, ``mape`` and ``rmsle`` per ``fold`` and ``candidate``.

    ``models`` maps each fold to its weight matrix (one row per candidate) and intercepts.
    """
    return aggregate_fold_metrics(train_df, _compute_error_sums(train_df, models))


def aggregate_fold_metrics(train_df: DataFrame, error_sums_df: DataFrame) -> DataFrame:
    """Aggregate partial error sums into ``tpr2_5``, ``mape`` and ``rmsle`` per fold and candidate.

    ``error_sums_df`` must follow ``ERROR_SUMS_SCHEMA`` and cover each held-out row once per candidate.
    """
    sum_of_squares = when(
        F.min(PRICE_COLUMN) < F.max(PRICE_COLUMN), var_pop(PRICE_COLUMN) * count("*")
    )
    fold_stats_df = (
        train_df.select(explode("folds").alias("fold"), PRICE_COLUMN)
        .groupBy("fold")
        .agg(count("*").alias("size"), sum_of_squares.alias("deviations"))
    )
    errors_df = error_sums_df.join(fold_stats_df, "fold")
    return errors_df.groupBy("fold", "candidate", "size", "deviations").agg(
        expr("1 - sum(unforgiven) / deviations AS tpr2_5"),
        expr("100 * sum(relative) / size AS mape"),
        expr("sqrt(sum(logarithmic) / size) AS rmsle"),
    )


def compute_error_terms(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Return each prediction's three ``ERROR_SUMS_SCHEMA`` error terms, stacked along the first axis.

    The terms are squared error (zero within the tolerance), relative error and squared log error.
    """
    abs_error = np.abs(predicted - actual)
    with np.errstate(divide="ignore", invalid="ignore"):
        thresholded_error = abs_error * ~(
            abs_error / actual <= RELATIVE_ERROR_TOLERANCE
        )
    relative_error = abs_error / np.abs(actual + PRICE_EPSILON)
    log_error = np.log((1 + np.maximum(predicted, 0)) / (1 + np.maximum(actual, 0)))
    return np.array([thresholded_error**2, relative_error, log_error**2])


def _compute_error_sums(
    train_df: DataFrame, models: Mapping[int, tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    # Transpose the weights to one row per feature and append a row of zeros for null slots (index -1).
    transposed_models = {
        fold: (
            np.vstack([weights.T, np.zeros(len(weights))]).copy(order="C"),
            intercepts,
        )
        for fold, (weights, intercepts) in models.items()
    }

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            prices = batch[PRICE_COLUMN].to_numpy().astype(float)[:, None]
            scaled, slots, folds = (
                batch[name].flatten().fill_null(-1).to_numpy().reshape(len(batch), -1)
                for name in ("scaled", "slots", "folds")
            )
            for fold, (weights, intercepts) in transposed_models.items():
                held_out = np.flatnonzero((folds == fold).any(axis=1))
                for indices in np.array_split(
                    held_out, len(held_out) // _BATCH_ROWS + 1
                ):
                    predicted = (
                        intercepts + scaled[indices] @ weights[: scaled.shape[1]]
                    )
                    for slot in slots[indices].T:
                        predicted += weights[slot]
                    totals[fold] = totals.get(fold, 0) + compute_error_terms(
                        prices[indices], predicted
                    ).sum(axis=1)
        for fold, sums in totals.items():
            candidates = np.arange(sums.shape[1], dtype=np.int32)
            yield pa.record_batch(
                [np.full_like(candidates, fold), candidates, *sums], ERROR_SUMS_COLUMNS
            )

    distribute_package(train_df.sparkSession)
    return train_df.select(PRICE_COLUMN, "scaled", "slots", "folds").mapInArrow(
        sum_partition_errors, ERROR_SUMS_SCHEMA
    )
