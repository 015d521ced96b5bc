"""Target encoding of the categorical columns for the tree models.

MLlib's trees store and scan every feature of every row, so with one-hot features their cost would grow
with the number of neighbourhoods. Encoding categories by price keeps each row at 13 features at any
scale, and lets a single split separate expensive locations from cheap ones.

Unlike MLlib's target encoder, this one stores the encodings in a table and fits them for all
cross-validation folds in one pass, excluding each fold's held-out rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, lit, log1p

from hearthmark.models.dataset import FOLD_COUNT
from hearthmark.operators.joins import LookupTable
from hearthmark.schema import CATEGORY_FEATURES, NUMERIC_FEATURES, PRICE_COLUMN
from hearthmark.sources.scratch import checkpointed

TREE_INPUTS = (*NUMERIC_FEATURES, *CATEGORY_FEATURES)

# Pseudo-count that smooths each encoding towards the global mean, to avoid overfitting rare categories.
_PRIOR_ROWS = 10
# Per-fit arrays have one entry per held-out fold, followed by the fit on all rows at this index.
_ALL_ROWS = FOLD_COUNT


@dataclass(frozen=True)
class PriceTargetEncoder:
    """Encodes each ``slot``, per fit, as its smoothed mean log price minus the global mean.

    A column with no active one-hot feature is treated as a separate category with a negative slot.
    """

    lookup: LookupTable

    @classmethod
    def fit(cls, train_df: DataFrame) -> PriceTargetEncoder:
        """Fit the encodings on prepared training rows that have a ``folds`` column."""
        log_price = log1p(greatest(PRICE_COLUMN, lit(0)))
        sums_df = checkpointed(
            train_df.select(
                "folds", PRICE_COLUMN, explode(array(*_slot_columns())).alias("slot")
            )
            .groupBy("slot", "folds")
            .agg(F.sum(log_price).alias("total"), count("*").alias("size"))
            .groupBy("slot")
            .agg(
                _sum_per_fit("total").alias("totals"),
                _sum_per_fit("size").alias("sizes"),
            )
        )
        fit_exprs = [
            (f"totals[{fit_index}]", f"sizes[{fit_index}]")
            for fit_index in range(_ALL_ROWS + 1)
        ]
        priors = sums_df.selectExpr(
            *(f"sum({total}) / greatest(sum({n}), 1)" for total, n in fit_exprs)
        ).first()
        encodings_sql = ", ".join(
            f"({total} - {n} * {prior!r}D) / ({n} + {_PRIOR_ROWS})"
            for (total, n), prior in zip(fit_exprs, priors)
        )
        # Casting to float masks summation-order differences, so the same rows always give the same trees.
        rounded_sql = f"CAST(array({encodings_sql}) AS array<float>) AS levels"
        return cls(LookupTable.of(sums_df.selectExpr("slot", rounded_sql)))

    def attach(self, prepared_df: DataFrame) -> DataFrame:
        """Join each categorical column's encodings for all fits; ``with_tree_features`` selects one fit."""
        for name, slot in zip(CATEGORY_FEATURES, _slot_columns()):
            encodings = self.lookup.select(
                "slot", col("levels").alias(f"_{name}_levels")
            )
            prepared_df = encodings.join(
                prepared_df.withColumn("slot", slot), ["slot"], "left"
            )
        return prepared_df.drop("slot")


def tree_inputs(held_out_fold: int | None = None) -> Column:
    """Build the ``TREE_INPUTS`` array from encodings fitted without ``held_out_fold``, or on all rows."""
    fit_index = _ALL_ROWS if held_out_fold is None else held_out_fold
    encodings_sql = ", ".join(
        f"coalesce(_{name}_levels[{fit_index}], 0D)" for name in CATEGORY_FEATURES
    )
    return expr(f"scaled || array({encodings_sql})")


def with_tree_features(df: DataFrame, held_out_fold: int | None = None) -> DataFrame:
    """Add a ``features`` column containing ``tree_inputs`` as an MLlib vector."""
    return df.withColumn("features", array_to_vector(tree_inputs(held_out_fold)))


def _slot_columns() -> list[Column]:
    return [
        expr(f"coalesce(slots[{index}], {-1 - index})")
        for index in range(len(CATEGORY_FEATURES))
    ]


def _sum_per_fit(column: str) -> Column:
    out_of_fold_sums = [
        f"sum(if(array_contains(folds, {fold}), 0, {column}))"
        for fold in range(FOLD_COUNT)
    ]
    return expr(f"array({', '.join(out_of_fold_sums)}, sum({column}))")
