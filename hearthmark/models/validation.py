"""Fit and cross-validate candidates of any model family on one dataset."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean, pstdev

from pyspark.errors import IllegalArgumentException, PythonException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from hearthmark.functions.metrics import metrics
from hearthmark.models.dataset import FOLD_COUNT, Dataset
from hearthmark.models.families import Candidate
from hearthmark.models.growth import get_tree_params
from hearthmark.models.linear import LinearModel, LinearTrainer
from hearthmark.models.tree_grid import TreeConfig
from hearthmark.models.trees import TreeModel, TreeTrainer
from hearthmark.operators.evaluation import FAILED_FOLD_SCORE
from hearthmark.schema import PRICE_COLUMN
from hearthmark.session import map_concurrently, run_concurrently

log = logging.getLogger(__name__)

FittedModel = LinearModel | TreeModel

_FOLD_METRICS = ("tpr2_5", "mape", "rmsle")
# Errors caused by invalid hyperparameters or data. A cancelled job or a storage failure must abort the run.
_FIT_ERRORS = (
    ArithmeticError,
    TypeError,
    ValueError,
    IllegalArgumentException,
    PythonException,
)


@dataclass(frozen=True)
class FoldResult:
    """Validation metrics for one fold; ``None`` where the fit failed or a metric is undefined."""

    tpr2_5: float | None = None
    mape: float | None = None
    rmsle: float | None = None

    @classmethod
    def of(cls, row: Row) -> "FoldResult":
        """Build a result from a row of aggregated metrics."""
        values = (row[name] for name in _FOLD_METRICS)
        return cls(
            *(
                value if value is not None and math.isfinite(value) else None
                for value in values
            )
        )

    @property
    def score(self) -> float:
        """The objective that hyperparameter tuning maximises."""
        return FAILED_FOLD_SCORE if self.tpr2_5 is None else self.tpr2_5


FoldResults = dict[tuple[Candidate, int], FoldResult]


def summarize_folds(folds: Sequence[FoldResult]) -> dict:
    """Return the fold scores, their mean and standard deviation, and the mean errors ignoring nulls."""

    def mean(values: Iterable[float | None]) -> float | None:
        non_null = [value for value in values if value is not None]
        return fmean(non_null) if non_null else None

    return {
        "fold_scores": [fold.score for fold in folds],
        "cv_mean": fmean(fold.score for fold in folds),
        "cv_std": pstdev(fold.score for fold in folds),
        "cv_mape": mean(fold.mape for fold in folds),
        "cv_rmsle": mean(fold.rmsle for fold in folds),
    }


class Trainer:
    """Runs fits concurrently and caches their results so that no fit is repeated.

    All candidates use the same folds in the same order, and those that differ only in size share
    their fits. A fit that fails on its hyperparameters or data is logged and does not affect the others.
    """

    def __init__(self, data: Dataset):
        self.data = data
        self._linear = LinearTrainer(data)
        self._trees = TreeTrainer(data)
        self._folds: FoldResults = {}
        self._models: dict[Candidate, FittedModel | None] = {}

    def fit(self, candidate: Candidate) -> FittedModel:
        """Fit on the full training set."""
        return (self._linear if candidate.is_linear else self._trees).fit(
            candidate.build()
        )

    def fit_all(self, candidates: Sequence[Candidate]) -> dict[Candidate, FittedModel]:
        """Fit each candidate on the full training set with the algorithm used for the folds, omitting failures."""

        def try_fit(candidate: Candidate) -> FittedModel | None:
            try:
                return (
                    self.fit(candidate)
                    if candidate.is_linear
                    else self._trees.refit(candidate.build())
                )
            except _FIT_ERRORS:
                log.exception("Could not fit %s", candidate)
                return None

        uncached = [
            candidate
            for candidate in dict.fromkeys(candidates)
            if candidate not in self._models
        ]
        self._models.update(
            zip(uncached, map_concurrently(self.data.spark, try_fit, uncached))
        )
        return {
            candidate: model
            for candidate in candidates
            if (model := self._models[candidate])
        }

    def cross_validate(
        self,
        candidates: Sequence[Candidate],
        num_folds: int = FOLD_COUNT,
        with_refit: bool = False,
    ) -> list[tuple[FoldResult, ...]]:
        """Return each candidate's results on the first ``num_folds`` folds.

        If ``with_refit`` is set, the jobs that grow the folds' trees also grow those that ``fit_all`` needs.
        """
        requested = [
            (candidate, fold)
            for candidate in dict.fromkeys(candidates)
            for fold in range(num_folds)
        ]
        plain_tree_fits = [
            fit for fit in requested if fit not in self._folds and fit[0].is_plain_tree
        ]
        if len({candidate for candidate, _ in plain_tree_fits}) > 1:
            self._folds.update(self._score_plain_trees(plain_tree_fits))
        uncached = [fit for fit in requested if fit not in self._folds]
        linear = list(
            dict.fromkeys(candidate for candidate, _ in uncached if candidate.is_linear)
        )
        sizes_by_fit = defaultdict(list)
        for candidate, fold in uncached:
            if not candidate.is_linear:
                sizes_by_fit[candidate.resized(0), fold].append(candidate.size)
        folds_by_batch = defaultdict(list)
        for (base_candidate, fold), sizes in sizes_by_fit.items():
            folds_by_batch[base_candidate, tuple(sizes)].append(fold)
        steps = [partial(self._score_linear, linear)] if linear else []
        steps += [
            partial(self._score_trees, *batch, folds, with_refit)
            for batch, folds in folds_by_batch.items()
        ]
        for results in run_concurrently(self.data.spark, *steps):
            self._folds.update(results)
        return [
            tuple(self._folds[candidate, fold] for fold in range(num_folds))
            for candidate in candidates
        ]

    def predictions(self, models: dict[Candidate, FittedModel]) -> DataFrame:
        """Return each model's predictions for the whole dataset, with the family as ``model_name``."""
        prediction_dfs = [
            model.predict(self.data.rows).select(
                lit(candidate.family).alias("model_name"),
                self.data.key,
                PRICE_COLUMN,
                "split_name",
                "predicted_price",
            )
            for candidate, model in models.items()
        ]
        return reduce(DataFrame.unionByName, prediction_dfs)

    def _score_linear(self, candidates: Sequence[Candidate]) -> FoldResults:
        """Score all candidates in one batch; on error, retry each family separately to isolate the failure."""
        results = {
            (candidate, fold): FoldResult()
            for candidate in candidates
            for fold in range(FOLD_COUNT)
        }
        try:
            for index, row in self._linear.fold_metrics(
                [candidate.build() for candidate in candidates]
            ):
                results[candidates[index], row.fold] = FoldResult.of(row)
        except _FIT_ERRORS:
            families = dict.fromkeys(candidate.family for candidate in candidates)
            if len(families) == 1:
                log.exception("Could not cross-validate %s", *families)
            else:
                for family in families:
                    results |= self._score_linear(
                        [
                            candidate
                            for candidate in candidates
                            if candidate.family == family
                        ]
                    )
        return results

    def _score_plain_trees(self, fits: Sequence[tuple[Candidate, int]]) -> FoldResults:
        """Score single trees in one batch, reusing shared nodes.

        On failure, return no results so that the caller falls back to separate fits.
        """
        candidate_ids = {
            candidate: index
            for index, candidate in enumerate(
                dict.fromkeys(candidate for candidate, _ in fits)
            )
        }
        candidates = list(candidate_ids)
        configs = defaultdict(list)
        try:
            params = {
                candidate: get_tree_params(candidate.build(), self.data.seed)
                for candidate in candidates
            }
            for candidate, fold in fits:
                configs[fold].append(
                    TreeConfig(
                        candidate_ids[candidate],
                        params[candidate].max_depth,
                        params[candidate].min_leaf_rows,
                    )
                )
            metric_rows = self._trees.score_shapes(
                candidates[0].build(), configs
            ).collect()
        except _FIT_ERRORS:
            log.exception("Could not cross-validate %d trees together", len(candidates))
            return {}
        results = {
            (candidates[row.candidate], row.fold): FoldResult.of(row)
            for row in metric_rows
        }
        return dict.fromkeys(fits, FoldResult()) | results

    def _score_trees(
        self,
        base_candidate: Candidate,
        sizes: Sequence[int],
        folds: Sequence[int],
        with_refit: bool,
    ) -> FoldResults:
        """Grow the largest model for all folds in one batch, then score every size on each fold."""
        results = {
            (base_candidate.resized(size), fold): FoldResult()
            for size in sizes
            for fold in folds
        }
        largest = base_candidate.resized(max(sizes))
        size_param = base_candidate.size_setting

        def score_fold(fold: int) -> None:
            try:
                predictions_df = self._trees.predict_fold_at_sizes(
                    estimator, fold, size_param, sizes, trees_by_fold.pop(fold)
                )
                by_size = predictions_df.withColumnRenamed(
                    PRICE_COLUMN, "actual_price"
                ).groupBy("size")
                for row in by_size.agg(*metrics(*_FOLD_METRICS)).collect():
                    results[base_candidate.resized(row["size"]), fold] = FoldResult.of(
                        row
                    )
            except _FIT_ERRORS:
                log.exception("Could not fit %s without fold %d", largest, fold)

        try:
            estimator = largest.build()
            trees_by_fold = self._trees.grow_folds(
                estimator, folds, with_refit and largest not in self._models
            )
        except _FIT_ERRORS:
            log.exception("Could not fit %s without folds %s", largest, folds)
        else:
            map_concurrently(self.data.spark, score_fold, folds)
        return results
