"""Chart tables for relationships between columns: group means, linear regressions and correlations."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ranking import with_row_number
from hearthmark.sources.scratch import checkpointed

TREND_POINTS = 100
# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def compute_mean_confidence_intervals(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``mean`` and 95% normal confidence interval; single-row groups get null bounds."""
    return (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys)
        .agg(
            expr("count(*) AS listing_count"),
            expr(f"avg({value_col}) AS mean"),
            expr(f"{Z_95}D * stddev_samp({value_col}) / sqrt(count(*)) AS margin"),
        )
        .selectExpr(
            *keys,
            "listing_count",
            "mean",
            "mean - margin AS ci_low",
            "mean + margin AS ci_high",
        )
    )


def compute_mean_grid(
    df: DataFrame, row_key: str, column_key: str, value_col: str
) -> DataFrame:
    """Compute the count and ``mean`` for every combination of the two keys, filling empty cells with 0."""
    means_df = checkpointed(
        df.dropna(subset=[row_key, column_key, value_col])
        .groupBy(row_key, column_key)
        .agg(expr("count(*) AS listing_count"), expr(f"avg({value_col}) AS mean"))
    )
    row_key_lookup = LookupTable.of(
        with_row_number(means_df.select(row_key).distinct(), [], [row_key], "_line")
    )
    exploded_df = (
        means_df.select(column_key)
        .distinct()
        .withColumn(
            "_line", expr(f"explode(sequence(1L, {row_key_lookup.row_count}L))")
        )
    )
    grid_df = row_key_lookup.join(exploded_df, ["_line"]).select(row_key, column_key)
    return grid_df.join(means_df, [row_key, column_key], "left").fillna(
        0, ["listing_count", "mean"]
    )


def _build_regression_aggregates() -> list:
    """Build the aggregates for a linear regression of ``y`` on ``x``; a constant column gets a null variance."""
    return [
        expr("count(*) AS pair_count"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("if(min(x) < max(x), var_pop(x), NULL) AS variance_x"),
        expr("if(min(y) < max(y), var_pop(y), NULL) AS variance_y"),
        expr(
            "if(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y), 0D) AS covariance"
        ),
    ]


def fit_trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit ``y`` on ``x`` by least squares; return the line and its 95% confidence band at evenly spaced ``x``."""
    pairs_df = df.selectExpr(f"double({x}) AS x", f"double({y}) AS y").dropna()
    residual_variance = (
        "greatest(coalesce(variance_y, 0) - covariance * covariance / variance_x, 0)"
    )
    leverage = "(1 + pow(grid_x - mean_x, 2) / variance_x)"
    return (
        pairs_df.agg(
            *_build_regression_aggregates(),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
        )
        .where("pair_count >= 3 AND variance_x IS NOT NULL")
        .withColumn("point_no", expr(f"explode(sequence(0, {TREND_POINTS - 1}))"))
        .withColumn(
            "grid_x", expr(f"low + point_no * (high - low) / {TREND_POINTS - 1}")
        )
        .selectExpr(
            "point_no",
            "grid_x",
            "mean_y + covariance / variance_x * (grid_x - mean_x) AS fitted_y",
            f"{Z_95}D * sqrt({residual_variance} * {leverage} / (pair_count - 2)) AS margin",
        )
        .selectExpr(
            "* EXCEPT (margin)",
            "fitted_y - margin AS band_low",
            "fitted_y + margin AS band_high",
        )
    )


def _compute_pairwise_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute regression statistics for each pair in both directions, using rows where both are non-null."""
    stack_args = ", ".join(
        f"{pair_no}, double({x}), double({y})" for pair_no, (x, y) in enumerate(pairs)
    )
    moments_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, x, y)")
        .dropna()
        .groupBy("pair_no")
        .agg(*_build_regression_aggregates())
    )
    ordered_pairs = [
        f"({pair_no}, '{x}', '{y}', false)" for pair_no, (x, y) in enumerate(pairs)
    ]
    ordered_pairs += [
        f"({pair_no}, '{y}', '{x}', true)"
        for pair_no, (x, y) in enumerate(pairs)
        if x != y
    ]
    pair_names_df = df.sparkSession.sql(
        f"VALUES {', '.join(ordered_pairs)} AS directions (pair_no, x_name, y_name, swapped)"
    )
    return pair_names_df.join(broadcast(moments_df), "pair_no", "left").selectExpr(
        "x_name",
        "y_name",
        "coalesce(pair_count, 0) AS pair_count",
        "if(swapped, mean_y, mean_x) AS mean_x",
        "if(swapped, mean_x, mean_y) AS mean_y",
        "covariance / if(swapped, variance_y, variance_x) AS slope",
        "covariance / sqrt(variance_x * variance_y) AS correlation",
    )


def fit_pairwise_regressions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the least-squares slope, intercept and R2 for every ordered pair of columns."""
    return _compute_pairwise_moments(df, list(combinations(columns, 2))).selectExpr(
        "x_name",
        "y_name",
        "pair_count",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "correlation * correlation AS r2",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, including the diagonal."""
    return _compute_pairwise_moments(
        df, list(combinations_with_replacement(columns, 2))
    ).selectExpr(
        "x_name",
        "y_name",
        "pair_count",
        "if(x_name = y_name, sign(correlation), correlation) AS correlation",
    )
