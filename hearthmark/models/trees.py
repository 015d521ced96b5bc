"""Regression trees, random forests and gradient-boosted trees.

Hyperparameters are held in MLlib estimators, and MLlib fits one-off shallow models. Where it would
need too many or too large Spark jobs, ``growth`` grows trees by the same rules.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from hearthmark.models import growth, tree_grid
from hearthmark.models.cutbacks import predict_truncated
from hearthmark.models.dataset import (
    Dataset,
    get_fold_validation_rows,
    get_fold_train_rows,
)
from hearthmark.models.ensembles import Ensemble
from hearthmark.models.features import FeatureSpace
from hearthmark.models.fold_scores import aggregate_fold_metrics
from hearthmark.models.growth import BinnedRows
from hearthmark.models.price_levels import (
    TREE_INPUTS,
    PriceTargetEncoder,
    tree_inputs,
    with_tree_features,
)
from hearthmark.models.splits import TreeParams, Tree
from hearthmark.operators.joins import LookupTable
from hearthmark.schema import PRICE_COLUMN
from hearthmark.session import map_concurrently, locked_cached_property, task_rows
from hearthmark.sources import files
from hearthmark.sources.scratch import checkpointed
from hearthmark.sources.tables import create_small_table

DEFAULT_CUT_POINTS = 63

# Each tree level is a Spark job, so a core needs enough work to justify the task overhead.
_ROW_VISITS_PER_CORE = 15_000
# Deeper forests cache each row's node IDs to avoid shipping the trees with every task.
_SHALLOW_DEPTH = 12


def _shared_options(max_depth: int, min_leaf_rows: int, cut_points: int) -> dict:
    return {
        "labelCol": PRICE_COLUMN,
        "predictionCol": "predicted_price",
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf_rows,
        "maxBins": cut_points + 1,
    }


def forest(
    trees: int, max_depth: int, min_leaf_rows: int = 1, feature_draw: str = "onethird"
) -> Estimator:
    """Build a random forest estimator, which averages trees fitted on separate bootstrap samples."""
    options = _shared_options(max_depth, min_leaf_rows, DEFAULT_CUT_POINTS)
    options["cacheNodeIds"] = trees > 1 and max_depth > _SHALLOW_DEPTH
    return RandomForestRegressor(
        numTrees=trees, featureSubsetStrategy=feature_draw, **options
    )


def single_tree(
    max_depth: int, min_leaf_rows: int = 1, feature_draw: str = "all"
) -> Estimator:
    """Build a decision tree estimator that uses all rows, as a one-tree forest to allow feature subsampling."""
    return forest(1, max_depth, min_leaf_rows, feature_draw).setBootstrap(False)


def boosting(
    trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf_rows: int = 1,
    row_share: float = 1.0,
    feature_share: float = 1.0,
    min_gain: float = 0.0,
    cut_points: int = DEFAULT_CUT_POINTS,
    max_leaves: int | None = None,
) -> Estimator:
    """Build a gradient-boosted trees estimator with squared loss.

    ``max_leaves`` is enforced by requiring each leaf to hold at least ``1 / max_leaves`` of the rows.
    """
    return GBTRegressor(
        maxIter=trees,
        # MLlib fits each tree to twice the residual.
        stepSize=learning_rate / 2,
        subsamplingRate=row_share,
        featureSubsetStrategy=str(float(feature_share)),
        minInfoGain=min_gain,
        minWeightFractionPerNode=1 / max_leaves if max_leaves else 0.0,
        **_shared_options(max_depth, min_leaf_rows, cut_points),
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble with the feature space and target encoder that produce its input."""

    space: FeatureSpace
    levels: PriceTargetEncoder
    ensemble: Model | Ensemble

    def predict(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``predicted_price`` column."""
        features_df = with_tree_features(self.levels.attach(prepared_df))
        return self.ensemble.transform(features_df).select(
            *prepared_df.columns, "predicted_price"
        )

    def effects(self) -> DataFrame:
        """Return each input feature's importance: its share of the total reduction in squared error.

        Trees split on a categorical column as a whole, so there is no ``effect`` per category.
        """
        all_importances = zip(TREE_INPUTS, self.ensemble.featureImportances.toArray())
        importances = {
            name: importance
            for name, importance in all_importances
            if name not in self.space.scaler.absent
        }
        records = [
            {
                "feature_no": index,
                "feature": name,
                "source_column": name,
                "effect": importance,
            }
            for index, (name, importance) in enumerate(importances.items())
        ]
        schema = "feature_no int, feature string, source_column string, effect double"
        return create_small_table(
            self.levels.lookup.table.sparkSession, records, schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and the target encodings to a new directory."""
        if isinstance(self.ensemble, Ensemble):
            self.ensemble.save(spark, f"{path}/ensemble")
        else:
            PipelineModel([self.ensemble]).save(f"{path}/trees")
        self.levels.lookup.table.write.parquet(f"{path}/price_levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str, space: FeatureSpace) -> TreeModel:
        """Load a model written by ``save``."""
        encoder = PriceTargetEncoder(
            LookupTable.of(spark.read.parquet(f"{path}/price_levels"))
        )
        if files.exists(spark, f"{path}/ensemble"):
            return cls(space, encoder, Ensemble.load(spark, f"{path}/ensemble"))
        return cls(space, encoder, PipelineModel.load(f"{path}/trees").stages[0])


class TreeTrainer:
    """Fits tree models to one dataset, computing their input once for all fits and folds."""

    def __init__(self, data: Dataset):
        self.data = data
        self._binned: dict[tuple[int | None, int], BinnedRows] = {}
        self._grown_on_all: dict[TreeParams, list[Tree]] = {}
        self._held_out: dict[tuple[int, int], DataFrame] = {}
        self._binning: dict[tuple[int | None, int], threading.Lock] = {}

    def fit(self, estimator: Estimator) -> TreeModel:
        """Fit on the full training set with MLlib."""
        return TreeModel(
            self.data.space,
            self._levels,
            self._grow(estimator, with_tree_features(self._rows)),
        )

    def refit(self, estimator: Estimator) -> TreeModel:
        """Fit on the full training set with the algorithm used for the folds, which handles any depth."""
        return TreeModel(
            self.data.space, self._levels, self._fit_without(estimator, None)
        )

    def grow_folds(
        self, estimator: Estimator, folds: Sequence[int], with_refit: bool = False
    ) -> dict[int, list[Tree]]:
        """Grow trees on each fold's training split, sharing passes over the data between folds.

        If ``with_refit`` is set, the same passes also grow the trees for a later ``refit``.
        """
        params = growth.get_tree_params(estimator, self.data.seed)
        held_out_folds = [*folds, None] if with_refit else folds
        train_sets = map_concurrently(
            self.data.spark,
            lambda fold: self._binned_without(fold, params),
            held_out_folds,
        )
        trees_by_fold = dict(zip(held_out_folds, growth.grow(train_sets, params)))
        if with_refit:
            self._grown_on_all[params] = trees_by_fold.pop(None)
        return trees_by_fold

    def predict_fold(self, estimator: Estimator, fold: int) -> DataFrame:
        """Predict one fold's validation rows using trees and target encodings fitted without them."""
        held_out = get_fold_validation_rows(with_tree_features(self._rows, fold), fold)
        return self._fit_without(estimator, fold).transform(held_out)

    def predict_fold_at_sizes(
        self,
        largest_estimator: Estimator,
        fold: int,
        size_param: str,
        sizes: Sequence[int],
        fitted_trees: list[Tree] | None = None,
    ) -> DataFrame:
        """Return out-of-fold predictions for each ``size`` of one hyperparameter by truncating the largest model.

        Pass ``fitted_trees`` to reuse the fold's trees from an earlier ``grow_folds`` call.
        """
        params = growth.get_tree_params(largest_estimator, self.data.seed)
        fitted_trees = fitted_trees or self.grow_folds(largest_estimator, [fold])[fold]
        held_out = self._packed_inside(fold, params)
        return predict_truncated(
            self._binned_without(fold, params),
            fitted_trees,
            params,
            held_out,
            size_param,
            sizes,
        )

    def score_shapes(
        self,
        estimator: Estimator,
        configs: Mapping[int, Sequence[tree_grid.TreeConfig]],
    ) -> DataFrame:
        """Return validation metrics per ``fold`` and ``candidate`` for single trees without subsampling."""
        spark = self.data.spark
        params = growth.get_tree_params(estimator, self.data.seed)
        held_out = map_concurrently(
            spark,
            lambda fold: growth.deserialize_blocks(self._packed_inside(fold, params)),
            configs,
        )
        train_sets = [self._binned_without(fold, params) for fold in configs]
        error_sums = tree_grid.compute_held_out_errors(
            train_sets, spark.sparkContext.union(held_out), configs, params
        )
        return aggregate_fold_metrics(self._rows, error_sums)

    def _fit_without(self, estimator: Estimator, fold: int | None) -> Ensemble:
        params = growth.get_tree_params(estimator, self.data.seed)
        fitted_trees = self._grown_on_all.pop(params, None) if fold is None else None
        return Ensemble.fit(self._binned_without(fold, params), params, fitted_trees)

    def _binned_without(self, fold: int | None, params: TreeParams) -> BinnedRows:
        data = self.data
        cache_key = (fold, params.max_bins)
        with self._binning.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._binned:
                train_df = get_fold_train_rows(self._fold_rows(fold), fold)
                bins = growth.fit_bins(
                    train_df, data.key, data.train_count, len(TREE_INPUTS), params
                )
                self._binned[cache_key] = BinnedRows.of(
                    train_df, data.key, data.seed, bins, fold
                )
            return self._binned[cache_key]

    def _packed_inside(self, fold: int, params: TreeParams) -> DataFrame:
        data = self.data
        cache_key = (fold, params.max_bins)
        bins = self._binned_without(fold, params).bins
        with self._binning[cache_key]:
            if cache_key not in self._held_out:
                val_df = get_fold_validation_rows(self._fold_rows(fold), fold)
                self._held_out[cache_key] = checkpointed(
                    growth.serialize_blocks(val_df, data.key, data.seed, bins, fold)
                )
            return self._held_out[cache_key]

    def _fold_rows(self, fold: int | None) -> DataFrame:
        df = self._rows.withColumn("inputs", tree_inputs(fold))
        if fold is None:
            return df
        # Folds are fitted concurrently, so fewer, larger partitions per fold still keep the cores busy.
        return df.coalesce(
            max(math.ceil(self.data.train_count / task_rows(self.data.spark)), 2)
        )

    def _grow(self, estimator: Estimator, df: DataFrame) -> Model:
        visits_per_row = (
            estimator.getNumTrees()
            if isinstance(estimator, RandomForestRegressor)
            else 1
        )
        num_partitions = self.data.partitions(_ROW_VISITS_PER_CORE // visits_per_row)
        return estimator.setSeed(self.data.seed).fit(df.coalesce(num_partitions))

    @locked_cached_property
    def _levels(self) -> PriceTargetEncoder:
        self.data.require_train_rows()
        return PriceTargetEncoder.fit(self.data.training)

    @locked_cached_property
    def _rows(self) -> DataFrame:
        return self.data.laid_out(self._levels.attach(self.data.training).drop("slots"))


def compute_one_hot_importances(data: Dataset, estimator: Estimator) -> DataFrame:
    """Return each feature's ``importance`` from trees that split directly on the one-hot features.

    This gives an exact importance for every category. A row is only counted under its own categories,
    so the cost per row does not grow with cardinality.
    """
    data.require_train_rows()
    params = growth.get_tree_params(estimator, data.seed)
    blocks = list(data.space.encoder.blocks.values())
    slots_sql = ", ".join(
        f"coalesce(slots[{index}], -1D)" for index in range(len(blocks))
    )
    train_df = data.training_on_idle_cores(_ROW_VISITS_PER_CORE).selectExpr(
        data.key, PRICE_COLUMN, f"scaled || array({slots_sql}) AS inputs"
    )
    bins = growth.fit_bins(
        train_df, data.key, data.train_count, len(TREE_INPUTS), params, blocks
    )
    importances = Ensemble.fit(
        BinnedRows.of(train_df, data.key, data.seed, bins), params
    ).featureImportances
    importances_df = data.space.per_feature(importances.toArray()).join(
        data.space.features(), ["feature_no"]
    )
    return importances_df.withColumnRenamed("value", "importance")
