"""Test k-nearest-neighbor search and local outlier factor (LOF) against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.operators import neighbors
from hearthmark.operators.cells import CellSearch
from hearthmark.operators.local_outliers import compute_lof_scores
from hearthmark.operators.neighbors import find_nearest_neighbors, build_neighbor_graph
from hearthmark.session import task_rows

AXES = ["x", "y", "z"]


def brute_force_neighbors(
    ids: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and squared distances of each point's k nearest neighbors."""
    sq_distances = np.square(points[:, None].astype(float) - points).sum(axis=2)
    np.fill_diagonal(sq_distances, np.inf)
    indices = np.lexsort((np.broadcast_to(ids, sq_distances.shape), sq_distances))[
        :, : min(k, len(ids) - 1)
    ]
    return indices, np.take_along_axis(sq_distances, indices, axis=1)


def brute_force_outlier_factors(points_pdf: pd.DataFrame, k: int) -> dict:
    if len(points_pdf) == 1:
        return {points_pdf.id.item(): None}
    indices, sq_distances = brute_force_neighbors(
        points_pdf.id.to_numpy(), points_pdf[AXES].to_numpy(), k
    )
    distances = np.sqrt(sq_distances)
    density = 1 / (np.maximum(distances, distances[indices, -1]).mean(axis=1) + 1e-10)
    return dict(zip(points_pdf.id, density[indices].mean(axis=1) / density))


@pytest.fixture(scope="module")
def cloud() -> pd.DataFrame:
    """Generate a lattice with many ties, a wide cluster, outliers and one point repeated in a third of the rows."""
    rng = np.random.default_rng(11)
    points = np.vstack(
        [
            rng.integers(0, 5, (250, 3)),
            rng.integers(-500, 500, (140, 3)) * [1000, 1, 1],
            rng.integers(-(10**7), 10**7, (10, 3)),
            np.tile([2, 2, 3], (200, 1)),
        ]
    )
    groups = rng.choice(["large", "middle", "small"], len(points), p=[0.8, 0.19, 0.01])
    pdf = pd.DataFrame(points, columns=AXES).assign(
        id=rng.permutation(len(points)) - 300, group=groups
    )
    pdf.loc[0, "group"] = "alone"
    return pdf


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 600),
    st.integers(1, 12),
    st.sampled_from([1, 3, 50, 10**7, 10**12]),
    st.integers(0),
)
def test_cell_search_matches_brute_force(num_points, k, extent, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, extent, (num_points, 2)).astype(float)
    sq_distances, indices = CellSearch(points, k).for_members()

    expected_indices, expected_sq_distances = brute_force_neighbors(
        np.arange(num_points), points, k
    )
    num_neighbors = expected_indices.shape[1]
    assert (indices[:, :num_neighbors] == expected_indices).all()
    assert (
        sq_distances[:, :num_neighbors] == expected_sq_distances
    ).all() and np.isinf(sq_distances[:, num_neighbors:]).all()


def test_neighbors_are_exact_across_cells(spark, cloud, cramped):
    neighbors_df = find_nearest_neighbors(
        spark.createDataFrame(cloud), "id", AXES, 7
    ).select("id", "neighbor_ids")
    indices, _ = brute_force_neighbors(cloud.id.to_numpy(), cloud[AXES].to_numpy(), 7)
    assert sorted(map(tuple, neighbors_df.collect())) == sorted(
        zip(cloud.id, cloud.id.to_numpy()[indices].tolist())
    )


def test_search_excludes_excess_duplicates(spark, cloud):
    graph = build_neighbor_graph(spark.createDataFrame(cloud), "id", AXES, 7)
    assert graph.searched_count == cloud.groupby(AXES).size().clip(upper=8).sum()


def test_lof_matches_brute_force_when_k_exceeds_cell_size(spark, cloud, cramped):
    scores_df = compute_lof_scores(
        spark.createDataFrame(cloud), "id", AXES, k=40
    ).select("id", "lof")
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force_outlier_factors(cloud, 40), rel=1e-9
    )


def test_oversized_cells_are_resplit_even_with_small_sample(
    spark, cloud, cramped, monkeypatch
):
    def search_spy(points_df, tree, *args):
        cell_sizes.extend(
            size
            for _, size in neighbors._assign_cells(points_df, tree)
            .groupBy("cell")
            .count()
            .collect()
        )
        return original_search(points_df, tree, *args)

    cell_sizes = []
    original_search = neighbors._search_own_cells
    monkeypatch.setattr(neighbors, "_MAX_SAMPLE_ROWS", 64)
    monkeypatch.setattr(neighbors, "_search_own_cells", search_spy)
    scores_df = compute_lof_scores(
        spark.createDataFrame(cloud), "id", AXES, k=7
    ).select("id", "lof")
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force_outlier_factors(cloud, 7), rel=1e-9
    )
    assert max(cell_sizes) <= task_rows(spark)


def test_lof_is_computed_independently_per_group(spark, cloud, cramped):
    scores_df = compute_lof_scores(
        spark.createDataFrame(cloud), "id", AXES, k=10, within="group"
    )
    expected = {
        key: lof
        for _, group in cloud.groupby("group")
        for key, lof in brute_force_outlier_factors(group, 10).items()
    }
    actual = dict(scores_df.select("id", "lof").collect())
    singleton_id = cloud.id[cloud.group == "alone"].item()
    assert actual.pop(singleton_id) is expected.pop(singleton_id) is None
    assert actual == pytest.approx(expected, rel=1e-9)


def test_slack_bounds_distance_approximation_error(spark, cloud, cramped):
    neighbors_df = build_neighbor_graph(
        spark.createDataFrame(cloud), "id", AXES, 7, slack=2.0
    ).lists
    sq_distances_by_id = dict(neighbors_df.select("id", "squared_distances").collect())
    _, exact = brute_force_neighbors(cloud.id.to_numpy(), cloud[AXES].to_numpy(), 7)
    approximate = np.array([sq_distances_by_id[key] for key in cloud.id])
    assert (exact <= approximate).all() and (approximate <= 4 * exact).all()


@pytest.mark.parametrize("size", [0, 1])
def test_fewer_than_two_points_have_no_neighbors(spark, size):
    assert (
        find_nearest_neighbors(
            spark.range(size).selectExpr("id", "id AS x"), "id", ["x"], 5
        ).count()
        == 0
    )


def test_rejects_non_integer_coordinates(spark):
    with pytest.raises(TypeError, match="whole numbers"):
        build_neighbor_graph(
            spark.range(3).selectExpr("id", "id / 2 AS x"), "id", ["x"], 1
        )
