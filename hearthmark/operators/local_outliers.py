"""Local outlier factor (LOF; Breunig, Kriegel, Ng and Sander, 2000) and threshold tuning reports.

An LOF near 1 means that a listing's local density is similar to that of its neighbours; a higher
value means that it is more isolated.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, try_divide, when

from hearthmark.operators.joins import LookupTable, sized
from hearthmark.operators.neighbors import (
    NeighborBatch,
    CellMetrics,
    NeighborGraph,
    build_neighbor_graph,
)
from hearthmark.operators.quantiles import compute_exact_quantiles
from hearthmark.operators.ranking import with_row_number
from hearthmark.schema import MEASURES, PRICE_COLUMN
from hearthmark.sources.scratch import checkpointed, checkpoint_with_metrics

NEIGHBOR_COUNT = 50
LOF_THRESHOLD = 1.15
# Maximum ratio of an approximate neighbour's distance to the true neighbour's distance.
APPROXIMATE_SLACK = 1.3

# Keeps the density finite when all neighbours are duplicates of the point.
_REACHABILITY_EPSILON = 1e-10
# Relative tolerance within which a score is treated as equal to a threshold.
_ROUNDING_MARGIN = 1e-9


def _compute_lof_within_cells(neighbor_counts: Sequence[int]) -> CellMetrics:
    """Define k-distance, local reachability density and LOF metrics for a cell's interior points.

    An unresolved k-distance is NaN, which propagates to every density and LOF that depends on it.
    """

    def compute_metrics(
        batches: Iterable[NeighborBatch], is_final: np.ndarray
    ) -> list[np.ndarray]:
        metrics = []
        for k in neighbor_counts:
            k_dist, density, lof = np.empty((3, len(is_final)))
            for idx, sq_dists, _ in batches:
                k_dist[idx] = np.where(
                    is_final[idx], np.sqrt(sq_dists[:, k - 1]), np.nan
                )
            for idx, sq_dists, neighbor_idx in batches:
                dists = np.where(is_final[idx, None], np.sqrt(sq_dists[:, :k]), np.nan)
                density[idx] = 1 / (
                    np.maximum(dists, k_dist[neighbor_idx[:, :k]]).mean(axis=1)
                    + _REACHABILITY_EPSILON
                )
            for idx, _, neighbor_idx in batches:
                lof[idx] = density[neighbor_idx[:, :k]].mean(axis=1) / density[idx]
            metrics += [k_dist, density, lof]
        return metrics

    metric_names = [
        f"{metric}_{k}"
        for k in neighbor_counts
        for metric in ("radius", "density", "lof")
    ]
    return CellMetrics(metric_names, compute_metrics)


def _compute_lof_across_cells(
    graph: NeighborGraph, neighbor_counts: Sequence[int]
) -> DataFrame:
    """Compute LOF for points unresolved within their own cell, using two joins on their edges."""
    max_k = max(neighbor_counts)
    # Position 0 is a self-edge, so the join also returns the point's own density.
    edges = (
        graph.searched.where(f"lof_{max_k} IS NULL")
        .selectExpr(
            "*", "posexplode(array_prepend(neighbor_ids, id)) AS (place, neighbor_id)"
        )
        .selectExpr(
            "id",
            "place",
            "neighbor_id",
            "sqrt(get(squared_distances, place - 1)) AS distance",
        )
    )

    def format_per_k(template: str) -> list[str]:
        return [
            template.format(k=k, floor=_REACHABILITY_EPSILON) for k in neighbor_counts
        ]

    def aggregate_neighbors(point_metrics: DataFrame, *aggregates: str) -> DataFrame:
        left = edges
        right = point_metrics.withColumnRenamed("id", "neighbor_id")
        edge_count = graph.listed_count * (max_k + 1)
        if edge_count < graph.searched_count:
            left = sized(left, edge_count, row_bytes=8 * len(left.columns))
        else:
            right = sized(right, graph.searched_count, row_bytes=8 * len(right.columns))
        return left.join(right, "neighbor_id").groupBy("id").agg(*map(expr, aggregates))

    k_distance_sql = (
        "coalesce(radius_{k}, sqrt(get(squared_distances, least({k}, size(squared_distances)) - 1)))"
        " AS radius_{k}"
    )
    density_sql = (
        "1 / (avg(greatest(distance, radius_{k})) FILTER (WHERE place BETWEEN 1 AND {k}) + {floor})"
        " AS density_{k}"
    )
    lof_sql = (
        "avg(density_{k}) FILTER (WHERE place BETWEEN 1 AND {k})"
        " / max(density_{k}) FILTER (WHERE place = 0) AS lof_{k}"
    )
    k_distances = graph.searched.selectExpr("id", *format_per_k(k_distance_sql))
    resolved_df = graph.searched.where(f"lof_{max_k} IS NOT NULL").select(
        "id", *format_per_k("density_{k}")
    )
    densities = resolved_df.unionByName(
        aggregate_neighbors(k_distances, *format_per_k(density_sql))
    )
    return aggregate_neighbors(
        densities, "max(place) AS neighbor_count", *format_per_k(lof_sql)
    )


def _compute_lof_columns(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    neighbor_counts: Sequence[int],
    within: str | None = None,
    slack: float = 1.0,
) -> DataFrame:
    """Return ``id``, ``neighbor_count`` and a ``lof_<k>`` column for each k, using one k-NN search."""
    max_k = max(neighbor_counts)
    lof_columns = [f"lof_{k}" for k in neighbor_counts]
    graph = build_neighbor_graph(
        df,
        key,
        columns,
        max_k,
        within,
        slack,
        _compute_lof_within_cells(neighbor_counts),
    )
    interior_df = graph.searched.where(f"lof_{max_k} IS NOT NULL").select(
        "id", *lof_columns
    )
    # An excess duplicate has the same density as its neighbours (earlier duplicates), so its LOF is 1.
    duplicates_df = graph.surplus.select(
        "id", *(lit(1.0).alias(name) for name in lof_columns)
    )
    scores = interior_df.unionByName(duplicates_df).select(
        "id", lit(max_k).alias("neighbor_count"), *lof_columns
    )
    if graph.listed_count:
        scores = scores.unionByName(_compute_lof_across_cells(graph, neighbor_counts))
    return scores


def compute_lof_scores(
    df: DataFrame,
    key: str,
    columns: Sequence[str] = MEASURES,
    k: int = NEIGHBOR_COUNT,
    within: str | None = None,
    slack: float = 1.0,
) -> DataFrame:
    """Return ``neighbor_count`` and ``lof`` for each row with no nulls in ``columns``.

    Rows without neighbours get a null score. See ``build_neighbor_graph`` for the other arguments.
    """
    scores = _compute_lof_columns(df, key, columns, [k], within, slack)
    return scores.withColumnsRenamed({"id": key, f"lof_{k}": "lof"})


def with_outlier_flag(scores: DataFrame, threshold: float = LOF_THRESHOLD) -> DataFrame:
    """Add ``is_outlier``, true where ``lof`` exceeds ``threshold``."""
    return scores.withColumn("is_outlier", coalesce(col("lof") > threshold, lit(False)))


class LofFilterResult(NamedTuple):
    """The rows remaining after LOF filtering and the number of outliers removed."""

    rows: DataFrame
    outlier_count: int


def remove_local_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str] = MEASURES,
    threshold: float = LOF_THRESHOLD,
) -> LofFilterResult:
    """Drop listings whose LOF exceeds ``threshold``. Unscored listings are kept."""
    outliers = (
        compute_lof_scores(df, key, columns).where(col("lof") > threshold).select(key)
    )
    outliers, metrics = checkpoint_with_metrics(outliers, rows="count(*)")
    filtered_df = df.join(
        sized(outliers, metrics["rows"], row_bytes=8), key, "left_anti"
    )
    return LofFilterResult(filtered_df, metrics["rows"])


def flag_outliers_by_contamination(
    df: DataFrame, key: str, contamination_pct: float = 5
) -> DataFrame:
    """Compute each listing's LOF and flag the top ``contamination_pct`` percent as outliers."""
    scores = checkpointed(
        compute_lof_scores(df, key).where("lof IS NOT NULL").select(key, "lof")
    )
    quantile_row = compute_exact_quantiles(
        scores, [], "lof", {"threshold": 1 - contamination_pct / 100}
    ).first()
    threshold = lit(quantile_row.threshold if quantile_row else None).cast("double")
    is_outlier = col("lof") > threshold * (1 + _ROUNDING_MARGIN)
    return scores.withColumns({"threshold": threshold, "is_outlier": is_outlier})


def compute_lof_by_neighbor_count(
    df: DataFrame, key: str, neighbor_counts: Sequence[int] = (20, 30, 40, 50, 60, 70)
) -> DataFrame:
    """Compute and checkpoint ``lof`` per listing and ``neighbor_count``, searching once at the largest k."""
    stack_args = ", ".join(f"{k}, lof_{k}" for k in neighbor_counts)
    return checkpointed(
        _compute_lof_columns(df, key, MEASURES, neighbor_counts)
        .selectExpr(
            f"id AS {key}",
            f"stack({len(neighbor_counts)}, {stack_args}) AS (neighbor_count, lof)",
        )
        .where("lof IS NOT NULL")
    )


def parameter_sweep(
    scores: DataFrame, contamination_pcts: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Return the threshold and outlier count for each neighbour count and contamination rate.

    ``scores`` is the output of ``compute_lof_by_neighbor_count``.
    """
    probabilities = {f"cut_{pct}": 1 - pct / 100 for pct in contamination_pcts}
    thresholds = LookupTable.of(
        compute_exact_quantiles(scores, ["neighbor_count"], "lof", probabilities)
    )
    outlier_counts = [
        count_if(col("lof") > col(column) * (1 + _ROUNDING_MARGIN)).alias(
            f"beyond_{column}"
        )
        for column in probabilities
    ]
    stack_args = ", ".join(
        f"{pct}, cut_{pct}, beyond_cut_{pct}" for pct in contamination_pcts
    )
    return (
        thresholds.join(scores, ["neighbor_count"])
        .groupBy("neighbor_count", *probabilities)
        .agg(*outlier_counts)
        .selectExpr(
            "neighbor_count",
            f"stack({len(probabilities)}, {stack_args}) AS (contamination_pct, threshold, outlier_count)",
        )
    )


def score_curve(lof_scores: DataFrame, key: str) -> DataFrame:
    """Rank negated LOF scores in ascending order and add a min-max normalised score."""
    scores, metrics = checkpoint_with_metrics(
        lof_scores.where("lof IS NOT NULL").selectExpr(key, "-lof AS score"),
        lowest="coalesce(min(score), 0D)",
        span="coalesce(max(score) - min(score), 0D)",
    )
    normalized = try_divide(col("score") - metrics["lowest"], lit(metrics["span"]))
    return with_row_number(scores, [], ["score", key], "rank_no").select(
        "rank_no",
        "score",
        when(normalized < 1e-9, 0.0).otherwise(normalized).alias("normalized_score"),
    )


def evaluate_lof_thresholds(
    df: DataFrame, key: str, thresholds: Sequence[float] = (1.1, 1.15, 1.22, 2.0)
) -> DataFrame:
    """Report the outlier count and the mean price of the remaining listings for each threshold."""
    df = checkpointed(df.select(key, *MEASURES))
    scores = compute_lof_scores(df, key).where("lof IS NOT NULL")
    stack_args = ", ".join(
        f"{index}, {threshold}D" for index, threshold in enumerate(thresholds, 1)
    )
    return (
        scores.join(df.select(key, PRICE_COLUMN).hint("merge"), key)
        .selectExpr(
            "lof",
            PRICE_COLUMN,
            f"stack({len(thresholds)}, {stack_args}) AS (threshold_no, threshold)",
        )
        .groupBy("threshold_no", "threshold")
        .agg(
            expr("count(*) AS point_count"),
            expr("count_if(lof > threshold) AS outlier_count"),
            expr("100D * count_if(lof > threshold) / count(*) AS outlier_pct"),
            expr(
                f"avg({PRICE_COLUMN}) FILTER (WHERE lof <= threshold) AS kept_mean_price"
            ),
        )
    )
