"""Task-level tree training: bin rows, build histograms per node and bin, and find the best splits.

Each histogram *sum* is a complex number, the row count plus ``1j`` times the target total, so that
one addition updates both. Only non-empty bins are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NO_CUT = np.iinfo(np.int32).max
# Gains within this relative tolerance are tied, so summation order does not affect the chosen split.
TIE_TOLERANCE = 1e-9
# Maps a 16-bit random value to a row's bootstrap count, which is Poisson distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Minimum number of rows per cell for columns to be bundled into one joint histogram.
_ROWS_PER_JOINT_CELL = 3

# Sorted cell indices (``node * bins + bin``, with open nodes numbered from 0) and their sums.
Histogram = tuple[np.ndarray, np.ndarray]


class Bins:
    """Indexes the bins of all input columns: numeric ranges between ``cuts``, then one-hot ``blocks``.

    Each block is a single column regardless of width, with one bin per feature and bin 0 for none active.
    """

    def __init__(self, cuts: Sequence[np.ndarray], blocks: Sequence[range] = ()):
        self.cuts, self.blocks = cuts, blocks
        features = [
            np.full(len(column_cuts) + 1, index)
            for index, column_cuts in enumerate(cuts)
        ]
        features += [np.r_[-1, block.start : block.stop] for block in blocks]
        self.widths = widths = list(map(len, features))
        self.features = np.concatenate(features).astype(np.int32)
        self.columns = np.repeat(np.arange(len(widths), dtype=np.int8), widths)
        self.starts = np.cumsum([0, *widths[:-1]])
        self.size = sum(widths)
        self.feature_count = len(cuts) + sum(map(len, blocks))
        self._code_type = np.min_scalar_type(max(widths) - 1)

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_bins: int, blocks: Sequence[range] = ()
    ) -> Bins:
        """Fit up to ``max_bins`` quantile bins for each numeric column; these precede the blocks."""
        numeric_columns = sample.T[: sample.shape[1] - len(blocks)]
        return cls(
            [_find_cut_points(column, max_bins) for column in numeric_columns], blocks
        )

    def codes(self, inputs: np.ndarray) -> np.ndarray:
        """Return each value's bin index within its column, as an array of shape (columns, rows)."""
        numeric_codes = [
            np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, inputs.T)
        ]
        slots = zip(self.blocks, inputs.T[len(numeric_codes) :])
        category_codes = [
            np.maximum(slot - block.start + 1, 0) for block, slot in slots
        ]
        return np.array(numeric_codes + category_codes).astype(self._code_type)

    def bundles(self, columns: Sequence[int], max_cells: int) -> list[list[int]]:
        """Group columns into bundles of at most ``max_cells`` joint bins; a single column may exceed this."""
        bundles = []
        for column in sorted(columns, key=self.widths.__getitem__, reverse=True):
            for bundle in bundles:
                if (
                    math.prod(self.widths[index] for index in (*bundle, column))
                    <= max_cells
                ):
                    bundle.append(column)
                    break
            else:
                bundles.append([column])
        return bundles


def _find_cut_points(column: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cuts = []
    stride = len(column) / max_bins
    cumulative_counts = np.cumsum(counts).tolist()
    target_count = stride
    for cut, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count - target_count) < abs(next_count - target_count):
            cuts.append(cut)
            target_count += stride
    return np.array(cuts)


class Block(NamedTuple):
    """A batch of binned rows for one fit. ``lots`` holds a hash of each row's key, used for row sampling."""

    fit: int | None
    codes: np.ndarray
    target: np.ndarray
    lots: np.ndarray

    @classmethod
    def joined(cls, blocks: Sequence[Block]) -> Block:
        """Concatenate blocks that belong to the same fit."""
        fits, *columns = zip(*blocks)
        return cls(fits[0], *(np.concatenate(parts, axis=-1) for parts in columns))

    def take(self, indices: np.ndarray) -> Block:
        """Return the rows at the given indices."""
        return Block(
            self.fit,
            self.codes.take(indices, axis=1),
            self.target[indices],
            self.lots[indices],
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> 30)) * np.uint64(multiplier)
    return hashes


@dataclass(frozen=True)
class TreeParams:
    """Ensemble hyperparameters. Trees are boosted if ``step`` (the learning rate) is set, else averaged."""

    trees: int
    max_depth: int
    max_bins: int
    min_leaf_rows: int
    min_leaf_share: float
    min_gain: float
    feature_draw: str
    row_share: float
    resample: bool
    step: float | None
    seed: int

    def weight(self, tree_index: int) -> float:
        """Return the weight of the given tree in the ensemble's sum."""
        return self.step if self.step and tree_index else 1.0

    def repeats(self, block: Block, tree_index: int) -> np.ndarray:
        """Return each row's sample count for a tree. Sampling depends on row keys, not on partitioning."""
        if not self.resample and self.row_share == 1:
            return np.ones(len(block.lots), np.uint8)
        draws = (block.lots * np.uint32(self._salt(tree_index) >> 32 | 1)) >> 16
        if self.resample:
            return _POISSON_LOOKUP.take(draws, mode="wrap")
        return (draws < math.ceil(self.row_share * 2**16)).view(np.uint8)

    def features_per_node(self, total: int) -> int:
        """Return the feature subset size per node, out of ``total`` features."""
        sizes = {
            "all": total,
            "sqrt": total**0.5,
            "log2": max(math.log2(total), 1),
            "onethird": total / 3,
        }
        return min(
            math.ceil(sizes.get(self.feature_draw) or float(self.feature_draw) * total),
            total,
        )

    def drawn_features(self, tree: Tree, num_features: int) -> np.ndarray | None:
        """Return a mask of the features sampled for each open node, or ``None`` if all are used."""
        if (subset_size := self.features_per_node(num_features)) == num_features:
            return None
        node_seeds = _mix_hashes(tree.paths.astype(np.uint64) ^ self._salt(tree.number))
        draws = _mix_hashes(
            node_seeds[:, None] + np.arange(num_features, dtype=np.uint64)
        )
        return draws < np.partition(draws, subset_size, axis=1)[:, [subset_size]]

    def _salt(self, tree_index: int) -> np.uint64:
        return _mix_hashes(
            np.array([(self.seed * 1_000_003 + tree_index + 1) % 2**64], np.uint64)
        )[0]


class Splits(NamedTuple):
    """The histogram sum of a level's first node, and the best split of each open node that has one."""

    total: complex
    nodes: np.ndarray
    bins: np.ndarray
    gains: np.ndarray
    # Interleaved sums of the left and right children.
    children: np.ndarray


class Tree:
    """A decision tree over binned rows.

    A node's children are ``left`` and ``left + 1``; a leaf's ``left`` points to itself.
    The ``open`` nodes are the next to be split. Their ``paths`` from the root seed feature sampling,
    so a subtree is identical regardless of where it is trained.
    """

    def __init__(self, bins: Bins, tree_index: int, path: int = 1):
        self.number = tree_index
        self.ranged_columns = len(bins.cuts)
        self.depth = path.bit_length() - 1
        self.value = np.full(1, np.nan)
        self.column = np.zeros(1, np.int8)
        self.cut = np.full(1, _NO_CUT, np.int32)
        self.left = np.zeros(1, np.int32)
        self.open = np.zeros(1, int)
        self.paths = np.array([path])
        self.sizes = np.full(1, np.inf)
        self.gains = np.zeros(bins.feature_count)
        self.levels = 0
        self.fewest_rows = np.inf
        # Maps each node deferred for local subtree training to its path.
        self.buds: dict[int, int] = {}

    def descend(self, codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each row's node at the next level."""
        column, cut, left = (
            field.take(nodes, mode="wrap")
            for field in (self.column, self.cut, self.left)
        )
        code = codes.take(
            column * np.intp(len(nodes)) + np.arange(len(nodes)), mode="wrap"
        )
        goes_right = code > cut
        if len(codes) > self.ranged_columns:
            goes_right = np.where(column < self.ranged_columns, goes_right, code == cut)
        return np.add(left, goes_right, dtype=np.intp)

    def walk(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node at every level, starting from the root."""
        yield (nodes := np.zeros(codes.shape[1], np.intp))
        for _ in range(self.levels):
            yield (nodes := self.descend(codes, nodes))

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        # Near the root, scanning single-byte columns once per node is faster than a lookup per row.
        nodes, frontier = np.zeros(codes.shape[1], np.uint8), [0]
        columns, cuts, lefts = (
            field[: 2**8].tolist() for field in (self.column, self.cut, self.left)
        )
        for depth in range(self.levels):
            parents = [node for node in frontier if lefts[node] != node]
            frontier = [lefts[node] + side for node in parents for side in (0, 1)]
            if max(frontier, default=0) >= 2**8:
                for _ in range(depth, self.levels):
                    nodes = self.descend(codes, nodes)
                break
            for node in parents:
                column, cut = columns[node], cuts[node]
                goes_right = (
                    codes[column] > cut
                    if column < self.ranged_columns
                    else codes[column] == cut
                )
                nodes += (nodes == node).view(np.uint8) * (
                    goes_right.view(np.uint8) + (lefts[node] - node)
                )
        return nodes

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf value of each row."""
        return self.value.take(self.leaves(codes), mode="wrap")

    def open_numbers(self) -> np.ndarray:
        """Return each node's position in ``open``; all other nodes get the sentinel ``len(open)``."""
        positions = np.full(len(self.left), len(self.open))
        positions[self.open] = np.arange(len(self.open))
        return positions

    def split(self, splits: Splits, bins: Bins, params: TreeParams) -> None:
        """Apply the splits to add a level, and mark the children that can be split further as open."""
        if not self.levels and splits.total.real:
            self.value[0] = splits.total.imag / splits.total.real
        parents = self.open[splits.nodes]
        sizes = splits.children.real
        children = len(self.left) + np.arange(len(sizes), dtype=np.int32)
        self.column[parents], self.left[parents] = (
            bins.columns[splits.bins],
            children[::2],
        )
        self.cut[parents] = splits.bins - bins.starts[self.column[parents]]
        np.add.at(self.gains, bins.features[splits.bins], splits.gains)
        self._extend(
            [
                (
                    splits.children.imag / sizes,
                    0 * children,
                    np.full_like(children, _NO_CUT),
                    children,
                )
            ]
        )
        self.depth, self.levels = self.depth + 1, self.levels + bool(len(children))
        self.open, self.sizes, self.fewest_rows = (
            children,
            sizes,
            sizes.min(initial=self.fewest_rows),
        )
        self.paths = (2 * self.paths[splits.nodes, None] + [0, 1]).ravel()
        self._keep_open(
            (sizes >= 2 * params.min_leaf_rows) & (self.depth < params.max_depth)
        )

    def set_aside(self, max_rows: int) -> None:
        """Defer open nodes that are small enough to be trained as subtrees in a single task."""
        is_small = self.sizes <= max_rows
        self.buds |= dict(
            zip(self.open[is_small].tolist(), self.paths[is_small].tolist())
        )
        self._keep_open(~is_small)

    def graft(self, subtrees: dict[int, Tree]) -> None:
        """Replace deferred nodes with their trained subtrees."""
        parts, num_nodes = [], len(self.left)
        for node, subtree in sorted(subtrees.items()):
            self.levels = max(
                self.levels, self.buds.pop(node).bit_length() - 1 + subtree.levels
            )
            if subtree.levels:
                left = subtree.left + num_nodes - 1
                self.column[node], self.cut[node], self.left[node] = (
                    subtree.column[0],
                    subtree.cut[0],
                    left[0],
                )
                parts.append(
                    (subtree.value[1:], subtree.column[1:], subtree.cut[1:], left[1:])
                )
                self.gains, num_nodes = (
                    self.gains + subtree.gains,
                    num_nodes + len(left) - 1,
                )
        self._extend(parts)

    def _extend(self, parts: list[tuple[np.ndarray, ...]]) -> None:
        fields = zip((self.value, self.column, self.cut, self.left), *parts)
        self.value, self.column, self.cut, self.left = (
            np.concatenate(field, dtype=field[0].dtype) for field in fields
        )

    def _keep_open(self, mask: np.ndarray) -> None:
        self.open, self.paths, self.sizes = (
            self.open[mask],
            self.paths[mask],
            self.sizes[mask],
        )


def accumulate_histogram(
    hist: np.ndarray,
    block: Block,
    tree: Tree,
    mask: np.ndarray,
    bins: Bins,
    params: TreeParams,
):
    """Add a block to each open node's histogram, for the columns that ``mask`` selects for that node.

    Each pass over the rows builds a column bundle's joint histogram for all nodes. Its marginals are
    the per-column histograms.
    """
    active = np.flatnonzero(mask.any(axis=1))
    num_active = len(active)
    sample_counts = params.repeats(block, tree.number)
    positions = np.full(len(tree.left), num_active, np.min_scalar_type(num_active))
    positions[tree.open[active]] = np.arange(num_active)
    nodes = positions.take(tree.leaves(block.codes), mode="wrap")
    row_mask = (nodes < num_active) & (sample_counts > 0)
    rows = slice(None) if row_mask.all() else np.flatnonzero(row_mask)
    sums = sample_counts[rows].astype(complex)
    np.multiply(sums.real, block.target[rows], out=sums.imag)
    columns = np.flatnonzero(mask.any(axis=0)).tolist()
    for bundle in bins.bundles(
        columns, len(sums) // (_ROWS_PER_JOINT_CELL * num_active)
    ):
        joint_hist = np.zeros(
            num_active * math.prod(bins.widths[column] for column in bundle), complex
        )
        cells = nodes.astype(np.min_scalar_type(len(joint_hist)))
        for column in bundle:
            cells *= bins.widths[column]
            cells += block.codes[column]
        np.add.at(joint_hist, cells[rows].astype(np.intp), sums)
        for column in bundle:
            start = bins.starts[column]
            width = bins.widths[column]
            joint_hist = joint_hist.reshape(num_active, width, -1)
            hist[active, start : start + width] += (
                joint_hist.sum(axis=2) * mask[active, column, None]
            )
            joint_hist = joint_hist.sum(axis=1)


def sample_split_columns(tree: Tree, bins: Bins, params: TreeParams) -> np.ndarray:
    """Return a mask of the columns that contain a sampled feature, for each open node."""
    feature_mask = params.drawn_features(tree, bins.feature_count)
    if feature_mask is None:
        return np.full((len(tree.open), len(bins.starts)), True)
    return np.logical_or.reduceat(
        feature_mask[:, bins.features] & (bins.features >= 0), bins.starts, axis=1
    )


def to_sparse_histogram(dense_hist: np.ndarray) -> Histogram:
    """Return the non-empty cells of a dense node-by-bin histogram, with their sums."""
    cells = np.flatnonzero(dense_hist.real > 0)
    return cells, dense_hist.ravel()[cells]


def _sum_by_cell(cells: np.ndarray, sums: np.ndarray, num_cells: int) -> Histogram:
    """Aggregate the row sums by cell for each column, using a sort if most cells would be empty."""
    if num_cells <= 3 * cells.size:
        dense_hist = np.zeros(num_cells, complex)
        for column in cells:
            np.add.at(dense_hist, column, sums)
        return to_sparse_histogram(dense_hist)
    shift = len(sums).bit_length()
    sorted_keys = np.sort(cells << shift | np.arange(len(sums)), axis=None)
    cells = sorted_keys >> shift
    group_starts = np.flatnonzero(np.diff(cells, prepend=-1) > 0)
    return cells[group_starts], np.add.reduceat(
        sums[sorted_keys & ((1 << shift) - 1)], group_starts
    )


def find_best_splits(
    hist: Histogram, tree: Tree, bins: Bins, params: TreeParams
) -> Splits:
    """Find the split per node that reduces squared error most; ties go to the earlier feature and cut."""
    cells, sums = hist
    if not len(cells):
        return Splits(0j, cells, cells, sums.real, sums)
    node = cells // bins.size
    bin_index = cells - node * bins.size
    column = bins.columns[bin_index]
    feature = bins.features[bin_index]
    group_ends = np.flatnonzero(
        np.diff(node * len(bins.starts) + column, append=-1) != 0
    )
    group_sizes = np.diff(group_ends, prepend=-1)
    prefix_sums = np.cumsum(sums)
    left = prefix_sums - np.repeat(
        np.append(0, prefix_sums[group_ends[:-1]]), group_sizes
    )
    right = np.repeat(prefix_sums[group_ends], group_sizes) - prefix_sums
    if bins.blocks:
        is_one_hot = column >= len(bins.cuts)
        left = np.where(is_one_hot, left + right - sums, left)
        right = np.where(is_one_hot, sums, right)

    is_valid = (np.minimum(left.real, right.real) >= params.min_leaf_rows) & (
        feature >= 0
    )
    if (feature_mask := params.drawn_features(tree, bins.feature_count)) is not None:
        is_valid &= feature_mask[node, feature]
    indices = np.flatnonzero(is_valid)
    node = node[indices]
    bin_index = bin_index[indices]
    left = left[indices]
    right = right[indices]
    num_rows = left.real + right.real
    gain = (
        np.square(left.imag / left.real - right.imag / right.real)
        * left.real
        * right.real
        / num_rows
    )
    max_gain = np.zeros(len(tree.open))
    np.maximum.at(max_gain, node, gain)
    best = np.flatnonzero(
        (gain > max_gain[node] * (1 - TIE_TOLERANCE))
        & (gain >= params.min_gain * num_rows)
    )
    best = best[np.diff(node[best], prepend=-1) > 0]
    children = np.column_stack([left[best], right[best]]).ravel()
    return Splits(
        prefix_sums[group_ends[0]], node[best], bin_index[best], gain[best], children
    )


def grow_subtree(
    block: Block, tree_index: int, path: int, bins: Bins, params: TreeParams
) -> Tree:
    """Train the subtree rooted at a deferred node on the rows that reach that node."""
    tree = Tree(bins, tree_index, path)
    sums = params.repeats(block, tree_index) * (1 + 1j * block.target)
    codes = block.codes
    nodes = np.zeros(len(sums), np.intp)
    while len(tree.open):
        cells = nodes * bins.size + bins.starts[:, None] + codes
        hist = _sum_by_cell(cells, sums, len(tree.open) * bins.size)
        node_ids = tree.open[nodes]
        tree.split(find_best_splits(hist, tree, bins, params), bins, params)
        nodes = tree.open_numbers()[tree.descend(codes, node_ids)]
        active = np.flatnonzero(nodes < len(tree.open))
        codes = codes.take(active, axis=1, mode="wrap")
        nodes = nodes[active]
        sums = sums[active]
    return tree
