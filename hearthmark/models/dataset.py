"""The dataset for one modelling run, prepared once and shared by every fit."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, count, lit

from hearthmark.functions.draws import DEFAULT_SEED
from hearthmark.models.features import FeatureSpace, model_rows
from hearthmark.operators.sampling import (
    NUM_FOLDS,
    NUM_REPEATS,
    build_fold_columns,
    with_train_test_split,
)
from hearthmark.schema import PRICE_COLUMN
from hearthmark.session import locked_cached_property, task_rows
from hearthmark.sources.scratch import checkpointed

# Folds are numbered consecutively across repeats: fold 7 is fold 2 of the second repeat.
FOLD_COUNT = NUM_FOLDS * NUM_REPEATS

_IS_TRAIN = "split_name = 'train'"


class NothingToLearnError(ValueError):
    """Raised when the training data is insufficient to fit a model."""


@dataclass(frozen=True)
class Dataset:
    """Model rows with their ``split_name``. The feature space is fitted on training rows only."""

    key: str
    seed: int
    space: FeatureSpace
    listings: DataFrame
    # The listings encoded as model input: key, price, split, ``scaled``, ``slots`` and ``active_features``.
    rows: DataFrame

    @classmethod
    def split(cls, listings: DataFrame, key: str, seed: int = DEFAULT_SEED) -> Dataset:
        """Create a dataset with an 80/20 train/test split of the model rows."""
        return cls._prepare(
            with_train_test_split(model_rows(listings), key, seed), key, seed
        )

    @classmethod
    def whole(cls, listings: DataFrame, key: str, seed: int = DEFAULT_SEED) -> Dataset:
        """Create a dataset that uses all model rows for training."""
        return cls._prepare(
            model_rows(listings).withColumn("split_name", lit("train")), key, seed
        )

    @classmethod
    def _prepare(cls, listings: DataFrame, key: str, seed: int) -> Dataset:
        space = FeatureSpace.fit(listings.where(_IS_TRAIN))
        rows = space.prepare(listings).select(
            key, PRICE_COLUMN, "split_name", "scaled", "slots", "active_features"
        )
        return cls(key, seed, space, listings, rows)

    def stored(self) -> Dataset:
        """Return a checkpointed copy, to avoid recomputing the rows in runs that fit many models."""
        rows = checkpointed(self.rows.drop("active_features"))
        return replace(self, listings=rows, rows=rows)

    @property
    def spark(self) -> SparkSession:
        """The dataset's Spark session."""
        return self.rows.sparkSession

    @property
    def train_count(self) -> int:
        """The number of training rows."""
        return self._train_prices.size

    @property
    def price_origin(self) -> int:
        """The rounded mean training price. Centring on it avoids precision loss in sums of squares."""
        return round(self._train_prices.mean or 0)

    @property
    def training(self) -> DataFrame:
        """The training rows, each with the ``folds`` in which it is held out for validation."""
        fold_columns = build_fold_columns(self.key, self.seed)
        folds = array(
            *(repeat * NUM_FOLDS + fold for repeat, fold in enumerate(fold_columns))
        )
        return self.rows.where(_IS_TRAIN).select(
            self.key, PRICE_COLUMN, "scaled", "slots", folds.alias("folds")
        )

    def require_train_rows(self) -> None:
        """Raise ``NothingToLearnError`` if there are no training rows."""
        if self.train_count == 0:
            raise NothingToLearnError(
                "No train row has a price and all numeric features"
            )

    def partitions(self, rows_per_core: int) -> int:
        """Return the partition count: one per core that can get ``rows_per_core`` rows, or more to cap their size."""
        cores = min(
            self.spark.sparkContext.defaultParallelism,
            self.train_count // max(rows_per_core, 1),
        )
        return max(cores, math.ceil(self.train_count / task_rows(self.spark)), 1)

    def training_on_idle_cores(self, rows_per_core: int) -> DataFrame:
        """Return the training rows, repartitioned only if there are so few that cores would otherwise be idle."""
        if self.train_count >= self.spark.sparkContext.defaultParallelism * task_rows(
            self.spark
        ):
            return self.training
        return self.training.repartition(self.partitions(rows_per_core))

    def laid_out(self, train_df: DataFrame) -> DataFrame:
        """Checkpoint the training rows partitioned and sorted by key, so that resampling is reproducible."""
        repartitioned = train_df.repartition(
            self.partitions(rows_per_core=1_000), self.key
        )
        return checkpointed(repartitioned.sortWithinPartitions(self.key))

    @locked_cached_property
    def _train_prices(self) -> Row:
        aggregates = count("*").alias("size"), avg(PRICE_COLUMN).alias("mean")
        return self.listings.where(_IS_TRAIN).agg(*aggregates).first()


def get_fold_train_rows(df: DataFrame, fold: int | None) -> DataFrame:
    """Return the training rows for a fold, or all rows if ``fold`` is None."""
    return df if fold is None else df.where(f"NOT array_contains(folds, {fold})")


def get_fold_validation_rows(df: DataFrame, fold: int) -> DataFrame:
    """Return the rows held out for validation in a fold."""
    return df.where(f"array_contains(folds, {fold})")
