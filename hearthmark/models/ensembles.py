"""Tree ensemble trained by ``growth``, with an MLlib-style model interface."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hearthmark.models import growth
from hearthmark.models.splits import Bins, TreeParams, Tree
from hearthmark.sources.shipping import distribute_package
from hearthmark.sources.tables import create_small_table

_CUTS_SCHEMA = "cuts array<array<double>>"
_TREE_ARRAY_FIELDS = ("value", "column", "cut", "left", "gains")
_TREES_SCHEMA = (
    "number int, levels int, weight double, value array<double>, column array<tinyint>, cut array<int>,"
    " left array<int>, gains array<double>"
)


@dataclass(frozen=True)
class Ensemble:
    """A model whose prediction is the weighted sum of its trees' predictions."""

    bins: Bins
    trees: list[Tree]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        rows: growth.BinnedRows,
        params: TreeParams,
        initial_trees: list[Tree] | None = None,
    ) -> Ensemble:
        """Train all trees to full depth, resuming from the output of ``growth.grow`` if provided."""
        trees = initial_trees or growth.grow([rows], params)[0]
        growth.complete(rows, trees, params)
        weights = [
            params.weight(tree.number) if params.step else 1 / len(trees)
            for tree in trees
        ]
        return cls(rows.bins, trees, weights)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of a tree's squared-error reduction, averaged over the trees."""
        importances = [
            tree.gains / tree.gains.sum() for tree in self.trees if tree.gains.any()
        ]
        total = sum(importances, np.zeros(self.bins.feature_count))
        return DenseVector(total / (total.sum() or 1))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_price`` column computed from the ``features`` vector column."""
        distribute_package(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.bins, self.trees, self.weights)
        )

        @arrow_udf("double")
        def predict(inputs: pa.Array) -> pa.Array:
            bins, trees, weights = broadcast_model.value
            codes = bins.codes(growth.matrix(inputs, len(bins.starts)))
            return pa.array(
                sum(
                    weight * tree.predict(codes) for tree, weight in zip(trees, weights)
                )
            )

        return df.withColumn("predicted_price", predict(vector_to_array("features")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees (one row each) and the cut points as Parquet to a new directory."""
        records = [
            vars(tree) | {"weight": weight}
            for tree, weight in zip(self.trees, self.weights)
        ]
        create_small_table(spark, records, _TREES_SCHEMA).write.parquet(f"{path}/trees")
        cuts = {"cuts": [column_cuts.tolist() for column_cuts in self.bins.cuts]}
        create_small_table(spark, [cuts], _CUTS_SCHEMA).write.parquet(f"{path}/cuts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load an ensemble written by ``save``."""
        [cuts] = spark.read.schema(_CUTS_SCHEMA).parquet(f"{path}/cuts").first()
        trees_table = (
            spark.read.schema(_TREES_SCHEMA)
            .parquet(f"{path}/trees")
            .toArrow()
            .sort_by("number")
        )
        bins = Bins([np.array(column_cuts) for column_cuts in cuts])
        trees = [Tree(bins, tree_index) for tree_index in range(len(trees_table))]
        for tree, levels in zip(trees, trees_table["levels"].to_pylist()):
            arrays = {
                name: trees_table[name][tree.number].values.to_numpy()
                for name in _TREE_ARRAY_FIELDS
            }
            vars(tree).update(arrays, levels=levels)
        return cls(bins, trees, trees_table["weight"].to_pylist())
