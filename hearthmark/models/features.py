"""Feature engineering for listings: standardised numeric features, then one-hot encoded categories.

A prepared row holds ``scaled`` (its eight numeric features) and ``slots`` (the index of the active
one-hot feature for each categorical column, or null), so it has 13 values regardless of cardinality.
The category levels are stored in a table because their number grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from hearthmark.operators.joins import LookupTable
from hearthmark.operators.profiling import value_counts
from hearthmark.operators.ranking import with_row_number
from hearthmark.schema import CATEGORY_FEATURES, MEASURES, NUMERIC_FEATURES
from hearthmark.session import map_concurrently
from hearthmark.sources.tables import create_small_table


def model_rows(listings_df: DataFrame) -> DataFrame:
    """Select listings usable for training: those with no null in the price or any other measure present."""
    return listings_df.dropna(
        subset=[name for name in MEASURES if name in listings_df.columns]
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises numeric features by mean and population standard deviation (1 for constant features)."""

    centers: tuple[float, ...]
    spreads: tuple[float, ...]
    # Numeric columns missing from the training data. Zero-filled to keep positions, but not listed as features.
    absent: tuple[str, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler:
        """Compute the mean and standard deviation of each numeric feature in ``df``."""

        def agg_per_feature(template: str) -> Column:
            return expr(f"array({', '.join(map(template.format, NUMERIC_FEATURES))})")

        missing_columns = tuple(
            name for name in NUMERIC_FEATURES if name not in df.columns
        )
        means, stddevs = (
            df.withColumns(dict.fromkeys(missing_columns, lit(0)))
            .agg(
                agg_per_feature("coalesce(avg({0}), 0D)"),
                agg_per_feature("if(min({0}) < max({0}), stddev_pop({0}), 1D)"),
            )
            .first()
        )
        return cls(tuple(means), tuple(stddevs), missing_columns)

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        """Restore a scaler from the output of ``to_table``."""
        stats = {
            row.feature: (row.center, row.spread)
            for row in stats_df.take(len(NUMERIC_FEATURES))
        }
        means, stddevs = zip(
            *(stats.get(name, (0.0, 1.0)) for name in NUMERIC_FEATURES)
        )
        return cls(
            means,
            stddevs,
            tuple(name for name in NUMERIC_FEATURES if name not in stats),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaling statistics with one row per numeric feature."""
        records = [
            {"feature": name, "center": mean, "spread": stddev}
            for name, mean, stddev in zip(NUMERIC_FEATURES, self.centers, self.spreads)
            if name not in self.absent
        ]
        return create_small_table(
            spark, records, "feature string, center double, spread double"
        )

    def with_scaled(self, df: DataFrame) -> DataFrame:
        """Add the ``scaled`` column. Nulls and missing columns are treated as 0 before scaling."""
        available = set(df.columns) - set(self.absent)
        value_exprs = [
            f"coalesce({name}, 0)" if name in available else "0"
            for name in NUMERIC_FEATURES
        ]
        scaled_sql = ", ".join(
            f"({value_expr} - ({mean!r}D)) / {stddev!r}D"
            for value_expr, mean, stddev in zip(value_exprs, self.centers, self.spreads)
        )
        return df.withColumn("scaled", expr(f"array({scaled_sql})"))


@dataclass(frozen=True)
class Encoder:
    """One-hot encoder backed by a lookup table. Each column's first level is dropped as the reference."""

    dictionary: LookupTable
    # Feature index range of each categorical column.
    blocks: dict[str, range]

    @classmethod
    def fit(cls, df: DataFrame) -> Encoder:
        """Index the levels of each categorical column of ``df`` in code-point order."""
        counts_df = value_counts(df, CATEGORY_FEATURES)
        levels_df = with_row_number(
            counts_df, ["field_name"], ["value"], "level_no", start=0, kind="int"
        )
        return cls.from_table(
            levels_df.withColumnsRenamed({"value": "level", "count": "listing_count"})
        )

    @classmethod
    def from_table(cls, levels_df: DataFrame) -> Encoder:
        """Build an encoder from indexed levels, such as a saved dictionary."""
        named_levels_df = levels_df.selectExpr(
            "field_name",
            "level",
            "level_no",
            "listing_count",
            "if(level_no > 0, field_name || '_' || level, NULL) AS feature",
        )
        width_exprs = {
            name: f"count_if(field_name = '{name}' AND level_no > 0)"
            for name in CATEGORY_FEATURES
        }
        dictionary = LookupTable.of(named_levels_df, **width_exprs)

        blocks, start = {}, len(NUMERIC_FEATURES)
        for name in CATEGORY_FEATURES:
            blocks[name] = range(start, start + dictionary.figures[name])
            start = blocks[name].stop
        offset_cases = " ".join(
            f"WHEN '{name}' THEN {block.start - 1}" for name, block in blocks.items()
        )
        feature_no = expr(
            f"if(level_no > 0, level_no + CASE field_name {offset_cases} END, NULL)"
        )
        return cls(dictionary.select("*", feature_no.alias("feature_no")), blocks)

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``slots`` and ``active_features``. Null, reference and unseen levels activate no feature."""
        encoded_df = df
        for name in CATEGORY_FEATURES:
            join_key = f"_{name}_feature"
            slots = self.dictionary.select(
                expr(f"feature AS {join_key}"), expr(f"feature_no AS _{name}_slot")
            )
            keyed_df = encoded_df.withColumn(join_key, expr(f"'{name}_' || {name}"))
            encoded_df = slots.join(keyed_df, [join_key], "left")
        slots = ", ".join(f"_{name}_slot" for name in CATEGORY_FEATURES)
        names_sql = ", ".join(
            f"nvl2(_{name}_slot, _{name}_feature, NULL)" for name in CATEGORY_FEATURES
        )
        return encoded_df.selectExpr(
            *df.columns,
            f"array({slots}) AS slots",
            f"array_compact(array({names_sql})) AS active_features",
        )


@dataclass(frozen=True)
class FeatureSpace:
    """A scaler and an encoder fitted on the same training data, reusable on other datasets."""

    scaler: Scaler
    encoder: Encoder

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureSpace:
        """Fit the scaler and the encoder on ``df`` concurrently."""
        return cls(
            *map_concurrently(
                df.sparkSession, lambda stage_cls: stage_cls.fit(df), (Scaler, Encoder)
            )
        )

    @property
    def size(self) -> int:
        """The number of features."""
        return self.encoder.blocks[CATEGORY_FEATURES[-1]].stop

    def features(self) -> DataFrame:
        """Return one row per feature with its ``feature_no``, ``feature`` and ``source_column``."""
        dictionary_df = self.encoder.dictionary.table
        numeric_df = create_small_table(
            dictionary_df.sparkSession,
            [
                {"feature_no": index, "feature": name, "source_column": name}
                for index, name in enumerate(NUMERIC_FEATURES)
                if name not in self.scaler.absent
            ],
            "feature_no int, feature string, source_column string",
        )
        categorical_df = dictionary_df.where("feature IS NOT NULL").selectExpr(
            "feature_no", "feature", "field_name AS source_column"
        )
        return numeric_df.unionByName(categorical_df)

    def per_feature(self, values: np.ndarray) -> LookupTable:
        """Build a ``feature_no`` to ``value`` lookup table. Wide models have too many values for a literal."""
        table = pa.table(
            {"feature_no": np.arange(len(values), dtype=np.int32), "value": values}
        )
        spark = self.encoder.dictionary.table.sparkSession
        return LookupTable.of_size(
            spark.createDataFrame(table), len(values), row_bytes=16
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the ``scaled``, ``slots`` and ``active_features`` columns."""
        return self.encoder.with_slots(self.scaler.with_scaled(df))

    def with_vector(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``features``, a sparse MLlib vector column, to the output of ``prepare``."""
        code_columns = {}
        for index, (name, block) in enumerate(self.encoder.blocks.items()):
            if block:
                # The last code, which OneHotEncoder drops, means "no active feature". Declaring the
                # cardinality in the column metadata saves the encoder a pass over the data.
                code = expr(
                    f"double(coalesce(slots[{index}], {block.stop}) - {block.start})"
                )
                metadata = {"ml_attr": {"type": "nominal", "num_vals": len(block) + 1}}
                code_columns[f"_{name}"] = code.alias(f"_{name}", metadata=metadata)
        df = prepared_df.select("*", *code_columns.values())
        vector_columns = [f"{name}_vector" for name in code_columns]
        if code_columns:
            df = (
                OneHotEncoder(inputCols=list(code_columns), outputCols=vector_columns)
                .fit(df)
                .transform(df)
            )
        numeric_columns = {
            f"_{name}": get("scaled", index)
            for index, name in enumerate(NUMERIC_FEATURES)
        }
        assembler = VectorAssembler(
            inputCols=[*numeric_columns, *vector_columns], outputCol="features"
        )
        return assembler.transform(df.withColumns(numeric_columns)).select(
            *prepared_df.columns, "features"
        )
