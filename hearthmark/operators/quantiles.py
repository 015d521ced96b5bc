"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, percentile

from hearthmark.operators.joins import LookupTable, build_group_join_key
from hearthmark.session import task_rows
from hearthmark.sources.scratch import checkpoint_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_BINS_PER_PASS = 4096


@dataclass(frozen=True)
class ValueCounts:
    """A checkpointed frequency table (``value``, ``count``) that fully describes each group's distribution.

    The source table is scanned once, and frequent values cost no more than rare ones.
    """

    table: DataFrame
    keys: Sequence[str]
    row_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, value_col: str, keys: Sequence[str] = ()
    ) -> ValueCounts:
        """Count the values of one column, excluding rows with a null value or key."""
        counts_df = (
            rows.dropna(subset=[*keys, value_col])
            .groupBy(*keys, col(value_col).alias("value"))
            .count()
        )
        checkpointed_df, metrics = checkpoint_with_metrics(counts_df, rows="count(*)")
        return cls(checkpointed_df, keys, metrics["rows"])

    def quantiles(self, probabilities: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return the exact quantiles of each group; see ``compute_exact_quantiles``."""
        if self.row_count <= task_rows(self.table.sparkSession):
            return _compute_quantiles_in_memory(
                self.table, self.keys, "value", probabilities, "count"
            )
        return compute_exact_quantiles(
            self.table, self.keys, "value", probabilities, "count"
        )


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with a non-null value: its keys and a column per entry in ``probabilities``.

    Quantiles are interpolated linearly at position ``probability * (n - 1)`` of the finite values. For
    low-cardinality data, ``ValueCounts.quantiles`` is cheaper.

    Spark's ``percentile`` keeps a whole group in one task's memory, so it is used only when every
    group is known to fit. Otherwise the quantiles are found by iterative histogram refinement. The pass
    that computes group sizes also evaluates any ``aggregates``, whose columns precede the quantiles.
    """
    weighted_df = rows.selectExpr(
        "*", f"double({value_col}) AS _value", f"bigint({weight_col or 1}) AS _weight"
    )
    weighted_df = weighted_df.where("_value IS NOT NULL")
    values_df = weighted_df.select(*keys, "_value", "_weight")
    stats_df, metrics = checkpoint_with_metrics(
        weighted_df.groupBy(*keys).agg(
            count("*").alias("_rows"),
            F.sum("_weight").alias("_total"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            *aggregates,
        ),
        largest="coalesce(max(_rows), 0)",
    )
    if metrics["largest"] <= task_rows(rows.sparkSession):
        result_df = _compute_quantiles_in_memory(
            values_df, keys, "_value", probabilities, "_weight"
        )
    else:
        result_df = _compute_quantiles_by_binning(
            values_df, stats_df, keys, probabilities
        )
    return (
        stats_df.drop("_rows", "_total", "_low", "_high").join(result_df, list(keys))
        if aggregates
        else result_df
    )


def _compute_quantiles_in_memory(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str,
) -> DataFrame:
    percentiles = percentile(value_col, list(probabilities.values()), col(weight_col))
    return (
        rows.groupBy(*keys)
        .agg(percentiles.alias("_found"))
        .where("_found IS NOT NULL")
        .select(
            *keys,
            *(
                get("_found", index).alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )


def _compute_quantiles_by_binning(
    values_df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles by narrowing a range around each target rank until it converges to one value."""
    positions = {
        name: f"({probability}D * (_total - 1))"
        for name, probability in probabilities.items()
    }
    ranks = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )
    values_df = values_df.withColumn("_group", build_group_join_key(keys)).drop(*keys)
    initial_ranges_df = (
        stats_df.withColumn("_group", build_group_join_key(keys))
        .withColumn("_rank", expr(f"explode(array_distinct(array({ranks})))"))
        .selectExpr("_group", "_total", "_rank", "_low", "_high", "0L AS _below")
    )
    unresolved_count_expr = "count_if(_low < _high)"
    ranges = LookupTable.of(initial_ranges_df, open=unresolved_count_expr)
    while ranges.figures["open"]:
        ranges = LookupTable.of(
            _narrow_quantile_ranges(values_df, ranges), open=unresolved_count_expr
        )

    def build_interpolation_expr(position: str) -> str:
        lower = f"max(if(_rank = floor({position}), _low, NULL))"
        upper = f"max(if(_rank = ceil({position}), _low, NULL))"
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    return (
        ranges.table.groupBy("_group", "_total")
        .agg(
            *(
                expr(f"{build_interpolation_expr(position)} AS {name}")
                for name, position in positions.items()
            )
        )
        .select(*(f"_group.{key}" for key in keys), *probabilities)
    )


def _narrow_quantile_ranges(values_df: DataFrame, ranges: LookupTable) -> DataFrame:
    """Bin the values in each unresolved range and keep the bin that contains the target rank.

    ``_below`` is the total weight of the values below the range. Only bin totals are shuffled.
    """
    bins_df = (
        ranges.join(values_df, ["_group"])
        .where("_low < _high AND _value BETWEEN _low AND _high")
        .withColumn(
            "_bin", expr(f"floor((_value - _low) / (_high - _low) * {_BINS_PER_PASS})")
        )
        .groupBy("_group", "_total", "_rank", "_below", "_bin")
        .agg(
            expr("sum(_weight) AS _weight"),
            expr("min(_value) AS _low"),
            expr("max(_value) AS _high"),
        )
    )
    cumulative_weight = (
        "_below + sum(_weight) OVER (PARTITION BY _group, _rank ORDER BY _bin)"
    )
    return (
        bins_df.withColumn("_through", expr(cumulative_weight))
        .where("_through - _weight <= _rank AND _rank < _through")
        .selectExpr(
            "_group", "_total", "_rank", "_low", "_high", "_through - _weight AS _below"
        )
        .unionByName(ranges.table.where("_low = _high"))
    )
