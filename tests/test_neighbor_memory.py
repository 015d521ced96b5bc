"""Peak memory usage of the nearest-neighbor search within one cell. All points are synthetic."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from hearthmark.operators import local_outliers, neighbors
from hearthmark.operators.cells import CellTree, _find_nearest, to_list_column

POINTS, K = 100_000, 50
NEIGHBOR_LISTS_BYTES = POINTS * K * 16


@pytest.fixture
def peak_bytes(spark, monkeypatch) -> Callable:
    """Return a function that runs the search UDF in-process on one large cell and measures peak memory."""

    def measure(cell_metrics: neighbors.CellMetrics | None) -> int:
        points = np.random.default_rng(2).integers(0, 3000, (POINTS, 3)) * [1, 1, 0]
        point_col = to_list_column(np.full(POINTS, 3), points.ravel())
        batch = pa.record_batch(
            {"id": np.arange(POINTS), "point": point_col, "cell": np.zeros(POINTS, int)}
        )
        monkeypatch.setattr(GroupedData, "applyInArrow", lambda _, func, schema: func)
        df = spark.range(0).selectExpr("id", "array(id) AS point")
        tree = CellTree.grow(points, POINTS, 1)
        search_udf = neighbors._search_own_cells(df, tree, K, 1.0, cell_metrics)
        tracemalloc.start()
        try:
            assert sum(map(len, search_udf(iter([batch])))) == POINTS
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return measure


def test_neighbor_lists_are_yielded_incrementally(peak_bytes):
    assert peak_bytes(None) < NEIGHBOR_LISTS_BYTES / 2


def test_lof_does_not_copy_neighbor_lists(peak_bytes):
    assert (
        peak_bytes(local_outliers._compute_lof_within_cells([K])) < NEIGHBOR_LISTS_BYTES
    )


def test_lof_keeps_at_most_one_batch_of_neighbor_lists_in_memory(peak_bytes):
    assert (
        peak_bytes(local_outliers._compute_lof_within_cells([K]))
        < NEIGHBOR_LISTS_BYTES / 4
    )


def test_distances_are_ranked_in_cache_sized_chunks():
    points = np.random.default_rng(3).integers(0, 30, (6000, 4)).astype(float)
    tracemalloc.start()
    try:
        _, neighbor_indices = _find_nearest(points[:200], points, K)
        assert tracemalloc.get_traced_memory()[1] < 2_500_000
    finally:
        tracemalloc.stop()
    squared_distances = np.square(points[:200, None] - points).sum(axis=2)
    assert (
        neighbor_indices == np.argsort(squared_distances, axis=1, kind="stable")[:, :K]
    ).all()
