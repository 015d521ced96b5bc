"""Linear price models.

Every linear fit depends on the data only through the Gram matrix of the features and the price.
One aggregation computes it for all folds, and any number of penalties can then be solved without
another pass. There are a few dozen entries per feature, so it scales with model size, not row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get

from hearthmark.models.dataset import FOLD_COUNT, Dataset
from hearthmark.models.features import FeatureSpace
from hearthmark.models.fold_scores import score_folds
from hearthmark.models.moments import Moments
from hearthmark.models.solvers import Objective, solve
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.sampling import NUM_FOLDS
from hearthmark.schema import CATEGORY_FEATURES, NUMERIC_FEATURES, PRICE_COLUMN
from hearthmark.session import get_broadcast_threshold, locked_cached_property
from hearthmark.sources.scratch import checkpointed
from hearthmark.sources.shipping import distribute_package
from hearthmark.sources.tables import create_small_table

_WEIGHTS_SCHEMA = "weights array<double>, intercept double"
# Fits used only for scoring can use a looser tolerance than those whose weights or predictions are kept.
_FOLD_TOLERANCE = 1e-5
_PREDICTIONS_PER_CORE = 1_000_000
_OBJECTIVES_PER_TASK = 200


def _predicted_price() -> Column:
    """Build the prediction expression for prepared rows with ``weights`` and ``intercept`` columns."""
    numeric = [
        f"weights[{index}] * scaled[{index}]" for index in range(len(NUMERIC_FEATURES))
    ]
    categorical = [
        f"coalesce(weights[slots[{index}]], 0D)"
        for index in range(len(CATEGORY_FEATURES))
    ]
    return expr(
        f"{' + '.join(['intercept', *numeric, *categorical])} AS predicted_price"
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept and one weight per feature, in lira per unit of the feature."""

    space: FeatureSpace
    weights: np.ndarray
    intercept: float

    def predict(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``predicted_price`` column."""
        weights = self.space.per_feature(self.weights)
        df = prepared_df
        terms = [
            f"{float(self.weights[index])!r}D * scaled[{index}]"
            for index in range(len(NUMERIC_FEATURES))
        ]
        for index, name in enumerate(CATEGORY_FEATURES):
            lookup = weights.select(
                col("feature_no").alias("_slot"), col("value").alias(f"_{name}_weight")
            )
            df = lookup.join(
                df.withColumn("_slot", get("slots", index)), ["_slot"], "left"
            )
            terms.append(f"coalesce(_{name}_weight, 0D)")
        return df.selectExpr(
            *prepared_df.columns,
            f"{self.intercept!r}D + {' + '.join(terms)} AS predicted_price",
        )

    def effects(self) -> DataFrame:
        """Return the features, renumbered consecutively, with their weights as ``effect``."""
        weights_df = self.space.per_feature(self.weights).join(
            self.space.features(), ["feature_no"]
        )
        offset_sql = "".join(
            f" - int(feature_no > {NUMERIC_FEATURES.index(name)})"
            for name in self.space.scaler.absent
        )
        return weights_df.selectExpr(
            f"feature_no{offset_sql} AS feature_no",
            "feature",
            "source_column",
            "value AS effect",
        )

    def coefficients(self) -> DataFrame:
        """Return one row per feature with its ``coefficient``, plus an ``intercept`` row."""
        coef_df = self.effects().selectExpr("feature", "effect AS coefficient")
        intercept = {"feature": "intercept", "coefficient": self.intercept}
        return coef_df.union(
            create_small_table(
                coef_df.sparkSession, [intercept], coef_df.schema.toDDL()
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and intercept to a new Parquet directory."""
        record = {"weights": self.weights, "intercept": self.intercept}
        create_small_table(spark, [record], _WEIGHTS_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, space: FeatureSpace) -> LinearModel:
        """Load a model written by ``save``."""
        weights, intercept = spark.read.schema(_WEIGHTS_SCHEMA).parquet(path).first()
        return cls(space, np.array(weights), intercept)


def _compute_gram_matrix(
    df: DataFrame, size: int, price_origin: int, keys: Sequence[str]
) -> DataFrame:
    """Compute the upper triangle of the Gram matrix of (features, price - origin, 1), grouped by ``keys``.

    Rows with the same one-hot features are pre-aggregated, so products involving those features
    are computed once per combination of categories rather than once per row.
    """
    dense = {index: f"scaled[{index}]" for index in range(len(NUMERIC_FEATURES))}
    dense |= {size: f"(double({PRICE_COLUMN}) - ({price_origin}D))", size + 1: "1D"}
    pairs = list(combinations_with_replacement(dense, 2))
    sums_sql = ", ".join(f"sum({dense[a]} * {dense[b]})" for a, b in pairs)
    partial_sums_df = df.groupBy(*keys, "slots").agg(expr(f"array({sums_sql}) AS sums"))

    # Each entry maps a pair of positions in (dense terms, slots) to the index of their summed product.
    terms = [*dense, *[size + 1] * len(CATEGORY_FEATURES)]
    entries_sql = ", ".join(
        f"({a}, {b}, {pairs.index((terms[a], terms[b]))})"
        for a, b in combinations_with_replacement(range(len(terms)), 2)
    )
    return (
        partial_sums_df.selectExpr(
            *keys, "sums", f"array({', '.join(map(str, dense))}) || slots AS terms"
        )
        .selectExpr("*", f"inline(array({entries_sql})) AS (a, b, sum_no)")
        .where("terms[a] IS NOT NULL AND terms[b] IS NOT NULL")
        .groupBy(
            *keys,
            expr("least(terms[a], terms[b]) AS row_no"),
            expr("greatest(terms[a], terms[b]) AS column_no"),
        )
        .agg(expr("sum(sums[sum_no]) AS total"))
    )


class LinearTrainer:
    """Fits linear models to one dataset, reusing the same aggregations across all of them."""

    def __init__(self, dataset: Dataset):
        self.data = dataset

    @locked_cached_property
    def moments(self) -> Moments:
        """The moments of the full training set."""
        self.data.require_train_rows()
        return Moments.from_sums(self._sums(self.data.training).toArrow(), *self._shape)

    def fit(self, objective: Objective) -> LinearModel:
        """Fit a model on the full training set."""
        [weights], [intercept] = solve(self.moments, [objective])
        return LinearModel(self.data.space, weights, float(intercept))

    def held_out(self, objective: Objective) -> DataFrame:
        """Return an out-of-fold prediction per training row and repeat; null if the other folds are empty."""
        df = self.data.training.withColumn("fold", explode("folds"))
        joined_df = LookupTable.of(self._fold_weights([objective])).join(
            df, ["fold"], "left"
        )
        return joined_df.select(self.data.key, PRICE_COLUMN, "fold", _predicted_price())

    def fold_metrics(
        self, objectives: Sequence[Objective]
    ) -> Iterator[tuple[int, Row]]:
        """Yield each objective's index and metrics for every ``fold`` that could be scored.

        Objectives are batched so that their weights fit within the broadcast threshold, and each batch
        takes one pass over the data. A fit that does not converge has NaN metrics.
        """
        bytes_per_objective = 8 * FOLD_COUNT * (self.data.space.size + 2)
        batch_size = max(
            get_broadcast_threshold(self.data.spark) // bytes_per_objective, 1
        )
        for offset in range(0, len(objectives), batch_size):
            batch = objectives[offset : offset + batch_size]
            fits = self._fold_weights(
                batch, tolerance=_FOLD_TOLERANCE, strict=False
            ).toArrow()
            models = {}
            for fold in fits["fold"].unique():
                group = fits.filter(pc.equal(fits["fold"], fold)).sort_by("candidate")
                models[fold.as_py()] = (
                    np.stack(group["weights"].to_numpy()),
                    group["intercept"].to_numpy(),
                )
            train_df = self.data.training_on_idle_cores(
                _PREDICTIONS_PER_CORE // len(batch)
            )
            for row in score_folds(train_df, models).collect():
                yield offset + row.candidate, row

    @property
    def _shape(self) -> tuple[int, int, range]:
        space = self.data.space
        return (
            space.size,
            self.data.price_origin,
            max(space.encoder.blocks.values(), key=len),
        )

    def _sums(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        return _compute_gram_matrix(
            df, self.data.space.size, self.data.price_origin, keys
        )

    @locked_cached_property
    def _stored_sums(self) -> tuple[DataFrame, dict[str, int]]:
        return measured(self._sums(self.data.training), sums="count(*)")

    @locked_cached_property
    def _fold_sums(self) -> DataFrame:
        """The training Gram matrix for each fold, summed over the other folds in the same repeat."""
        first_fold = f"own - own % {NUM_FOLDS}"
        other_folds = expr(
            f"explode(array_remove(sequence({first_fold}, {first_fold} + {NUM_FOLDS - 1}), own))"
        )
        return checkpointed(
            self._sums(self.data.training.withColumn("own", explode("folds")), ["own"])
            .withColumn("fold", other_folds)
            .groupBy("fold", "row_no", "column_no")
            .agg(F.sum("total").alias("total"))
        )

    def _fold_weights(
        self, objectives: Sequence[Objective], **solver_kwargs
    ) -> DataFrame:
        """Solve each objective for each fold, in one task per fold and batch of objectives."""
        shape = self._shape
        num_batches = math.ceil(len(objectives) / _OBJECTIVES_PER_TASK)

        def solve_fold(sums: pa.Table) -> pa.Table:
            indices = np.arange(
                sums["batch"][0].as_py(), len(objectives), num_batches, dtype=np.int32
            )
            moments = Moments.from_sums(sums, *shape)
            weights, intercepts = solve(
                moments, [objectives[index] for index in indices], **solver_kwargs
            )
            fold = pa.repeat(sums["fold"][0], len(indices))
            return pa.table(
                {
                    "fold": fold,
                    "candidate": indices,
                    "weights": list(weights),
                    "intercept": intercepts,
                }
            )

        distribute_package(self.data.spark)
        tasks_df = (
            self._fold_sums.withColumn(
                "batch", expr(f"explode(sequence(0, {num_batches - 1}))")
            )
            .withColumn("task", col("batch") * FOLD_COUNT + col("fold"))
            .repartitionById(num_batches * FOLD_COUNT, "task")
        )
        return tasks_df.groupBy("task").applyInArrow(
            solve_fold, f"fold int, candidate int, {_WEIGHTS_SCHEMA}"
        )
