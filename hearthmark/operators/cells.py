"""Spatial indexing for nearest-neighbour search: k-d tree partitioning and search within a cell."""

import pickle
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import IO, Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spacing between groups on a dedicated axis; exceeds the distance between any two 64-bit points.
_GROUP_OFFSET = 2.0**72
# A squared search radius that covers an entire group without reaching the next one.
MAX_GROUP_SQUARED_DISTANCE = (_GROUP_OFFSET / 4) ** 2

# Squared distances and row indices, with one row per query and the nearest neighbour first.
Neighbors = tuple[np.ndarray, np.ndarray]

_BLOCK_POINTS = 100
# The maximum number of blocks to scan grows by this factor with each search iteration.
_SEARCH_EXPANSION_FACTOR = 10
# Keeps the distance matrix small enough to fit in the CPU cache.
_MAX_MATRIX_CELLS = 60_000
_MAX_EXACT_FLOAT_INT = 2.0**53
_ROWS_PER_BAND = 2_048


def arrow_to_coordinates(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of points to a coordinate matrix. A point's last element is its group ID."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return matrix_to_coordinates(
        list_array.flatten().to_numpy().reshape(len(list_array), -1)
    )


def matrix_to_coordinates(matrix: np.ndarray) -> np.ndarray:
    """The ``coordinates`` of points that are given as a matrix of whole numbers."""
    points = matrix.astype(float)
    points[:, -1] *= _GROUP_OFFSET
    return points


def collect_point_arrays(
    batches: Iterable[pa.RecordBatch], *extra_columns: str
) -> list[np.ndarray]:
    """The ``id``, the ``point`` as a matrix of the narrowest whole numbers, and other columns, by id.

    Each batch is copied out and let go, as Arrow's allocator would keep what a whole cell took.
    """
    chunks = []
    for batch in filter(len, batches):
        matrix = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        downcast = matrix.astype(np.min_scalar_type(min(matrix.min(), ~matrix.max())))
        chunks.append(
            [
                batch["id"].to_numpy().copy(),
                downcast,
                *(np.array(batch[name]) for name in extra_columns),
            ]
        )
    order = np.argsort(np.concatenate([chunk[0] for chunk in chunks]), kind="stable")
    return [np.concatenate(column)[order] for column in zip(*chunks)]


class SpillFile:
    """Spills items to an open file and reads them back lazily. Can be iterated repeatedly."""

    def __init__(self, file: IO[bytes]):
        self._file, self._count = file, 0

    def append(self, item: Any) -> None:
        """Append an item. All items must be appended before any is read."""
        pickle.dump(item, self._file, pickle.HIGHEST_PROTOCOL)
        self._count += 1

    def __iter__(self) -> Iterator[Any]:
        self._file.seek(0)
        return (pickle.load(self._file) for _ in range(self._count))


def to_list_column(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_neighbor_columns(
    ids: np.ndarray, sq_dists: np.ndarray
) -> dict[str, pa.ListArray]:
    """Convert neighbour matrices to list columns, dropping entries with an infinite distance."""
    is_finite = np.isfinite(sq_dists)
    lengths = is_finite.sum(axis=1)
    return {
        "neighbor_ids": to_list_column(lengths, ids[is_finite]),
        "squared_distances": to_list_column(lengths, sq_dists[is_finite]),
    }


def _box_distances(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return squared distances between bounding boxes. Corner arrays are indexed by axis first."""
    gaps = np.maximum(other_low - high, low - other_high)
    np.square(np.maximum(gaps, 0, out=gaps), out=gaps)
    # Shrink by more than the rounding error, so a box containing a tied point is never pruned.
    return gaps.sum(axis=0) * (1 - 1e-12)


def _distances_to_boxes(
    coords: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return squared point-to-box distances, skipping axes on which every box spans all points."""
    total, sq_gaps = np.zeros((2, coords.shape[1], low.shape[1]))
    for axis in np.flatnonzero(
        ((low > coords.min(axis=1)) | (high < coords.max(axis=1))).any(axis=1)
    ):
        values, inverse = np.unique(coords[axis, :, 0], return_inverse=True)
        gaps = (
            np.minimum(np.maximum(values[:, None], low[axis]), high[axis])
            - values[:, None]
        )
        total += np.square(gaps).take(inverse, axis=0, out=sq_gaps, mode="wrap")
    return total * (1 - 1e-12)


@dataclass(frozen=True)
class CellTree:
    """A k-d tree. Its leaves are the cells; the children of a node are ``left`` and ``left + 1``."""

    axis: np.ndarray
    left: np.ndarray
    # Lower and upper bounds of each node's region.
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, cell_size: int, min_side: int) -> "CellTree":
        """Build a tree by splitting on the widest axis until cells hold about ``cell_size`` points.

        Equal values stay together and each split leaves at least ``min_side`` points on both sides.
        """
        axes = np.arange(points.shape[1])
        nodes = []
        queue = deque([(points, axes - np.inf, axes + np.inf)])
        while queue:
            node_points, low, high = queue.popleft()
            split = _find_best_split(
                node_points, round(len(node_points) / cell_size), min_side
            )
            if split is None:
                nodes.append((0, -1, low, high))
                continue
            axis, threshold = split
            nodes.append((axis, len(nodes) + len(queue) + 1, low, high))
            left_mask = node_points[:, axis] <= threshold
            queue.append(
                (node_points[left_mask], low, np.where(axes == axis, threshold, high))
            )
            queue.append(
                (node_points[~left_mask], np.where(axes == axis, threshold, low), high)
            )
        return cls(*map(np.array, zip(*nodes)))

    def grafted(self, subtrees: Mapping[int, "CellTree"]) -> "CellTree":
        """Return a copy of this tree with the given cells replaced by subtrees built from their points."""
        axis = self.axis.copy()
        left = self.left.copy()
        leaves = self.leaves
        parts = [(axis, left, self.low, self.high)]
        node_count = len(axis)
        for cell, subtree in sorted(subtrees.items()):
            node = leaves[cell]
            children = np.where(subtree.left < 0, -1, subtree.left + node_count - 1)
            axis[node], left[node] = subtree.axis[0], children[0]
            low = np.maximum(subtree.low, self.low[node])
            high = np.minimum(subtree.high, self.high[node])
            parts.append((subtree.axis[1:], children[1:], low[1:], high[1:]))
            node_count += len(children) - 1
        return CellTree(*map(np.concatenate, zip(*parts)))

    @property
    def leaves(self) -> np.ndarray:
        """The node index of each cell."""
        return np.flatnonzero(self.left < 0)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(active := np.flatnonzero(self.left[nodes] >= 0)):
            left = self.left[nodes[active]]
            axis = self.axis[nodes[active]]
            nodes[active] = left + (points[active, axis] > self.high[left, axis])
        return np.searchsorted(self.leaves, nodes).astype(np.int32)

    def other_cells_within(
        self, cell: int, points: np.ndarray, sq_radii: np.ndarray
    ) -> pa.ListArray:
        """For each point in ``cell``, return the other cells within its squared search radius."""
        cell_node = self.leaves[cell]
        border_dists = np.minimum(
            points - self.low[cell_node], self.high[cell_node] - points
        ).min(axis=1)
        rows = np.flatnonzero(np.square(border_dists) <= sq_radii)
        nodes = np.zeros_like(rows)
        pairs = [np.empty((2, 0), dtype=np.int64)]
        while len(rows):
            coords = points[rows].T
            sq_dists = _box_distances(
                coords, coords, self.low[nodes].T, self.high[nodes].T
            )
            is_candidate = (sq_dists <= sq_radii[rows]) & (nodes != cell_node)
            rows = rows[is_candidate]
            nodes = nodes[is_candidate]
            left = self.left[nodes]
            is_internal = left >= 0
            pairs.append(np.stack([rows[~is_internal], nodes[~is_internal]]))
            rows = np.tile(rows[is_internal], 2)
            nodes = np.concatenate([left[is_internal], left[is_internal] + 1])
        rows, nodes = np.concatenate(pairs, axis=1)
        cells = np.searchsorted(self.leaves, nodes[np.argsort(rows)]).astype(np.int32)
        return to_list_column(np.bincount(rows, minlength=len(points)), cells)


def _find_best_split(
    points: np.ndarray, cell_count: int, min_side: int
) -> tuple[int, float] | None:
    """Return the axis and threshold that leave about half of the target cells on each side, or ``None``."""
    if cell_count < 2 or len(points) < 2 * min_side:
        return None
    split_range = slice(min_side - 1, len(points) - min_side + 1)
    if len(points) > _ROWS_PER_BAND:
        spreads = [np.ptp(np.sort(values)[split_range]) for values in points.T]
    else:
        sorted_coords = np.sort(points.T.copy())[:, split_range]
        spreads = sorted_coords[:, -1] - sorted_coords[:, 0]
    axis = int(np.argmax(spreads))
    candidates = np.sort(points[:, axis])[split_range]
    gap_indices = np.flatnonzero(np.diff(candidates))
    if len(gap_indices) == 0:
        return None
    split_index = gap_indices[
        np.argmin(
            np.abs(
                gap_indices + min_side - len(points) * (cell_count // 2) / cell_count
            )
        )
    ]
    below, above = candidates[split_index : split_index + 2]
    return axis, min((below + above) / 2, np.nextafter(above, below))


def _group_indices_by_label(labels: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(labels, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)


def _chunk_rows(rows: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _find_nearest(queries: np.ndarray, points: np.ndarray, k: int) -> Neighbors:
    """Return squared distances and row indices of the ``k`` nearest points, breaking ties by lowest index."""
    size, k = len(points), min(k, len(points))
    rel_queries = queries - queries[0]
    rel_points = points - queries[0]
    query_sq = np.einsum("ij,ij->i", rel_queries, rel_queries)
    point_sq = np.einsum("ij,ij->i", rel_points, rel_points)
    key_bound = 4 * size * (max(query_sq.max(), point_sq.max()) + 1)
    chunk_size = _MAX_MATRIX_CELLS // size + 1
    if key_bound >= _MAX_EXACT_FLOAT_INT:
        results = [
            _find_nearest_by_sorting(chunk, points, k)
            for chunk in _chunk_rows(queries, chunk_size)
        ]
        return tuple(map(np.concatenate, zip(*results)))
    # For small integers, one matrix product gives the sort key ``sq_dists * size + row`` without rounding.
    left = np.ones((len(rel_queries), rel_queries.shape[1] + 1))
    right = np.empty((rel_points.shape[1] + 1, size))
    left[:, :-1], right[:-1], right[-1] = (
        -2 * size * rel_queries,
        rel_points.T,
        size * point_sq + np.arange(size),
    )
    top_keys = np.empty((len(queries), k), np.int32 if key_bound < 2**31 else np.int64)
    for chunk, out_chunk in zip(
        _chunk_rows(left, chunk_size), _chunk_rows(top_keys, chunk_size)
    ):
        keys = (chunk @ right).astype(top_keys.dtype)
        keys.partition(k - 1, axis=1)
        out_chunk[:] = keys[:, :k]
    top_keys.sort()
    sq_dists = top_keys // size
    return sq_dists + query_sq[:, None], top_keys - sq_dists * size


def _find_nearest_by_sorting(
    queries: np.ndarray, points: np.ndarray, k: int
) -> Neighbors:
    sq_dists = sum(np.square(a[:, None] - b) for a, b in zip(queries.T, points.T))
    rows = np.argsort(sq_dists, axis=1, kind="stable")[:, :k].copy()
    return np.take_along_axis(sq_dists, rows, axis=1), rows


class CellSearch:
    """k-nearest-neighbour search within one cell, pruning blocks by bounding-box distance.

    Results are row indices into ``points``, with ties broken by lowest index. A ``slack`` above 1 makes
    the search approximate: blocks are pruned unless they could hold a neighbour that many times closer.
    """

    def __init__(self, points: np.ndarray, k: int, slack: float = 1.0):
        self._points = points
        self._k = k
        self._slack = slack
        self._tree = CellTree.grow(
            points, cell_size=max(_BLOCK_POINTS, 2 * k), min_side=k + 1
        )
        self._blocks = _group_indices_by_label(self._tree.locate(points))
        self._low = np.column_stack(
            [points[block].min(axis=0) for block in self._blocks]
        )
        self._high = np.column_stack(
            [points[block].max(axis=0) for block in self._blocks]
        )

    def for_visitors(self, queries: np.ndarray, sq_radii: np.ndarray) -> Neighbors:
        """Return squared distances and rows of the ``k`` nearest points within each query's squared radius.

        Results with fewer than ``k`` neighbours are padded with infinite distances.
        """
        return self._nearest(queries, sq_radii, self._k)

    def for_members(self, indices: np.ndarray | None = None) -> Neighbors:
        """Return the ``k`` nearest neighbours of the cell's points, or those at ``indices``, excluding self-matches."""
        indices = np.arange(len(self._points)) if indices is None else indices
        sq_dists, rows = self._nearest(
            self._points[indices],
            np.full(len(indices), MAX_GROUP_SQUARED_DISTANCE),
            self._k + 1,
        )
        is_neighbor = (rows != indices[:, None]) | (sq_dists > 0)
        is_neighbor[is_neighbor.all(axis=1), -1] = False
        return sq_dists[is_neighbor].reshape(len(indices), -1), rows[
            is_neighbor
        ].reshape(len(indices), -1)

    def bands(self, queries: np.ndarray) -> list[np.ndarray]:
        """Split query indices into batches of a few thousand nearby queries to limit the result size."""
        return _chunk_rows(
            np.argsort(self._tree.locate(queries), kind="stable"), _ROWS_PER_BAND
        )

    def _nearest(self, queries: np.ndarray, sq_radii: np.ndarray, k: int) -> Neighbors:
        sq_dists = np.full((len(queries), k), np.inf)
        rows = np.zeros((len(queries), k), dtype=np.int32)
        k = min(k, len(self._points))
        for group in _group_indices_by_label(self._tree.locate(queries)):
            for chunk in _chunk_rows(group, 2 * _BLOCK_POINTS):
                sq_dists[chunk, :k], rows[chunk, :k] = self._widen(
                    queries[chunk], sq_radii[chunk], k
                )
        sq_dists[sq_dists > sq_radii[:, None]] = np.inf
        return sq_dists, rows

    def _widen(self, queries: np.ndarray, sq_radii: np.ndarray, k: int) -> Neighbors:
        """Expand the search for a batch of nearby queries until no unscanned block is within their radii."""
        coords = queries.T.copy()[:, :, None]
        batch_dists = _box_distances(
            coords.min(axis=1), coords.max(axis=1), self._low, self._high
        )
        scanned = np.argmin(batch_dists, keepdims=True)
        sq_dists, rows = self._closest_in(scanned, queries, k)

        candidates = np.flatnonzero(
            batch_dists <= np.minimum(sq_radii, sq_dists[:, -1]).max()
        )
        query_dists = _distances_to_boxes(
            coords,
            self._low.take(candidates, axis=1),
            self._high.take(candidates, axis=1),
        )
        query_dists *= self._slack**2
        pending, max_blocks = np.arange(len(queries)), 1
        while True:
            in_range = (
                query_dists[pending]
                <= np.minimum(sq_radii, sq_dists[:, -1])[pending, None]
            )
            unscanned = np.full(len(batch_dists), True)
            unscanned[scanned] = False
            incomplete = (in_range & unscanned[candidates]).any(axis=1)
            if not incomplete.any():
                return sq_dists, rows
            pending = pending[incomplete]
            needed = in_range[incomplete].any(axis=0)
            max_blocks = max_blocks * _SEARCH_EXPANSION_FACTOR
            scanned = candidates[needed][
                np.argsort(query_dists[pending].sum(axis=0)[needed])[:max_blocks]
            ]
            sq_radii = np.minimum(sq_radii, sq_dists[:, -1])
            sq_dists[pending], rows[pending] = self._closest_in(
                scanned, queries[pending], k
            )

    def _closest_in(self, blocks: np.ndarray, queries: np.ndarray, k: int) -> Neighbors:
        candidate_rows = np.sort(
            np.concatenate([self._blocks[block] for block in blocks])
        )
        sq_dists, local_indices = _find_nearest(
            queries, self._points.take(candidate_rows, axis=0), k
        )
        return sq_dists, candidate_rows.take(local_indices)
