"""Validation errors for a grid of decision trees that differ only in max depth and min leaf size.

A lower max depth just truncates a tree, and a larger min leaf size gives the same split wherever
both children are already large enough. So the split search runs once per node for all trees sharing it:

1. Upper trees are grown from histograms, and regrown only for min leaf sizes that they violate.
2. One shuffle partitions the rows of all folds by subtree root (``bud``); shared roots get them once.
3. A task grows a subtree for all its configs, skipping nodes without validation rows, and emits error sums.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from hearthmark.models import growth
from hearthmark.models.fold_scores import (
    ERROR_SUMS_COLUMNS,
    ERROR_SUMS_SCHEMA,
    compute_error_terms,
)
from hearthmark.models.growth import BinnedRows
from hearthmark.models.splits import TIE_TOLERANCE, Block, TreeParams, Tree
from hearthmark.session import task_rows

# Row limit for a batched split search, small enough to fit in the CPU cache.
_BATCH_ROWS = 12_000
_ROWS_PER_CORE = 10_000


class TreeConfig(NamedTuple):
    """Hyperparameters of a tree to score, and the candidate ID its errors are reported under."""

    candidate: int
    max_depth: int
    min_leaf_rows: int


@dataclass(frozen=True)
class _UpperTree:
    """Upper tree levels shared by the configs in ``shapes``.

    ``buds`` maps each node that this tree routes rows to onto its subtree ID.
    """

    tree: Tree
    shapes: list[TreeConfig]
    buds: dict[int, int] = field(default_factory=dict)


def compute_held_out_errors(
    train_sets: Sequence[BinnedRows],
    held_out: RDD,
    configs: Mapping[int, Sequence[TreeConfig]],
    params: TreeParams,
) -> DataFrame:
    """Return partial error sums (``ERROR_SUMS_SCHEMA``) for each fold's ``configs`` on its ``held_out`` blocks."""
    spark = train_sets[0].spark
    upper_trees = _grow_upper_trees(train_sets, configs, params)
    subtree_roots = _index_subtree_roots(upper_trees)
    broadcast = spark.sparkContext.broadcast((upper_trees, subtree_roots))

    def route_to_subtrees(
        block: Block, is_held_out: bool
    ) -> Iterator[tuple[int, bool, bytes]]:
        for upper_tree in broadcast.value[0][block.fit]:
            for node, rows in growth.iter_leaf_row_indices(upper_tree.tree, block):
                if node in upper_tree.buds:
                    yield upper_tree.buds[node], is_held_out, pickle.dumps(
                        block.take(rows)
                    )

    def score_upper_trees(block: Block) -> Iterator[tuple]:
        for upper_tree in broadcast.value[0][block.fit]:
            sums = _compute_upper_tree_errors(upper_tree.tree, block)
            for config in upper_tree.shapes:
                yield block.fit, config.candidate, *sums[
                    min(config.max_depth, len(sums) - 1)
                ]

    def score_subtree(blocks: pa.Table) -> pa.Table:
        fold, depth, root_configs = broadcast.value[1][blocks["bud"][0].as_py()]
        sums = compute_subtree_errors(
            *(
                growth.load_leaf_block(blocks, is_held_out)
                for is_held_out in (False, True)
            ),
            depth,
            root_configs,
        )
        candidates = np.array([config.candidate for config in root_configs], np.int32)
        return pa.table(
            [np.full_like(candidates, fold), candidates, *sums.T], ERROR_SUMS_COLUMNS
        )

    row_count = sum(train.count for train in train_sets)
    train_blocks = spark.sparkContext.union([train.blocks for train in train_sets])
    routed_blocks = train_blocks.flatMap(lambda block: route_to_subtrees(block, False))
    routed_blocks += held_out.flatMap(lambda block: route_to_subtrees(block, True))
    parallelism = min(
        row_count // _ROWS_PER_CORE, 2 * spark.sparkContext.defaultParallelism
    )
    return (
        spark.createDataFrame(routed_blocks, "bud int, held_out boolean, block binary")
        .repartitionById(
            max(parallelism, math.ceil(row_count / task_rows(spark)), 2), "bud"
        )
        .groupBy("bud")
        .applyInArrow(score_subtree, ERROR_SUMS_SCHEMA)
        .union(
            spark.createDataFrame(
                held_out.flatMap(score_upper_trees), ERROR_SUMS_SCHEMA
            )
        )
    )


def _grow_upper_trees(
    train_sets: Sequence[BinnedRows],
    configs: Mapping[int, Sequence[TreeConfig]],
    params: TreeParams,
) -> dict[int, list[_UpperTree]]:
    upper_trees = defaultdict(list)
    pending = dict(configs)
    while train_sets := [train for train in train_sets if pending[train.fit]]:
        min_leaf_rows = {
            train.fit: min(config.min_leaf_rows for config in pending[train.fit])
            for train in train_sets
        }
        max_depth = max(
            config.max_depth
            for fold_configs in pending.values()
            for config in fold_configs
        )
        constrained_sets = [
            replace(train, min_leaf_rows=min_leaf_rows[train.fit])
            for train in train_sets
        ]
        fitted_trees = growth.grow(
            constrained_sets, replace(params, max_depth=max_depth, min_leaf_rows=1)
        )
        for train, [tree] in zip(train_sets, fitted_trees):
            satisfied = [
                config
                for config in pending[train.fit]
                if config.min_leaf_rows <= tree.fewest_rows
            ]
            pending[train.fit] = [
                config for config in pending[train.fit] if config not in satisfied
            ]
            upper_trees[train.fit].append(_UpperTree(tree, satisfied))
    return upper_trees


def _index_subtree_roots(
    upper_trees: Mapping[int, Sequence[_UpperTree]],
) -> list[tuple[int, int, list[TreeConfig]]]:
    """Assign subtree IDs in place and return the fold, depth and configs of each subtree root.

    Roots with the same fold and split path have the same rows, so they are deduplicated.
    """
    roots = {}
    for fold, fold_trees in upper_trees.items():
        for upper_tree in fold_trees:
            tree, paths = upper_tree.tree, {0: ()}
            for node, left in enumerate(tree.left.tolist()):
                for side in (0, 1) if left != node else ():
                    paths[left + side] = (
                        *paths[node],
                        (tree.column[node], tree.cut[node], side),
                    )
            for node in tree.buds:
                if (key := (fold, paths[node])) not in roots:
                    upper_tree.buds[node], roots[key] = len(roots), (
                        fold,
                        len(paths[node]),
                        [],
                    )
                roots[key][2].extend(upper_tree.shapes)
    return list(roots.values())


def _compute_upper_tree_errors(tree: Tree, block: Block) -> list[list[float]]:
    """Return the error sums per depth for rows that have not yet reached a subtree root."""
    is_upper_node = ~np.isin(np.arange(len(tree.left)), list(tree.buds))
    sums = []
    for node_ids in tree.walk(block.codes):
        mask = is_upper_node[node_ids]
        sums.append(
            compute_error_terms(block.target[mask], tree.value[node_ids[mask]])
            .sum(axis=1)
            .tolist()
        )
    return sums


class _NodeBatch(NamedTuple):
    """Nodes at one depth, with training (``rows``) and validation (``guests``) row indices grouped by node."""

    depth: int
    # Mask indexed by (node, min leaf size): whether that tree contains the node.
    trees: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    guest_counts: np.ndarray
    guests: np.ndarray

    def where(self, mask: np.ndarray) -> _NodeBatch:
        train_rows = self.rows[mask.repeat(self.sizes)]
        val_rows = self.guests[mask.repeat(self.guest_counts)]
        return _NodeBatch(
            self.depth,
            self.trees[mask],
            self.sizes[mask],
            train_rows,
            self.guest_counts[mask],
            val_rows,
        )


def compute_subtree_errors(
    train: Block, held_out: Block | None, depth: int, configs: Sequence[TreeConfig]
) -> np.ndarray:
    """Return each config's error sums for a subtree rooted at ``depth``; zero if its max depth is smaller."""
    _, depths, leaf_sizes = np.array(configs).T
    if held_out is None or depths.max() < depth:
        return np.zeros((len(configs), 3))
    min_leaf_rows, tree_indices = np.unique(leaf_sizes, return_inverse=True)
    max_depths = np.array([depths[leaf_sizes == size].max() for size in min_leaf_rows])
    # Error sums by depth and tree. Leaf errors are separate because they also count at all greater depths.
    internal_errors, leaf_errors = np.zeros(
        (2, max_depths.max() + 1, len(min_leaf_rows), 3)
    )
    train_rows = np.arange(len(train.target))
    val_rows = np.arange(len(held_out.target))
    all_trees = np.full((1, len(min_leaf_rows)), True)
    stack = [
        _NodeBatch(
            depth,
            all_trees,
            np.array([len(train_rows)]),
            train_rows,
            np.array([len(val_rows)]),
            val_rows,
        )
    ]
    while stack:
        nodes = stack.pop()
        if len(nodes.rows) > _BATCH_ROWS and len(nodes.sizes) > 1:
            first_half = np.arange(len(nodes.sizes)) < len(nodes.sizes) // 2
            stack += [nodes.where(first_half), nodes.where(~first_half)]
            continue
        means = (
            np.add.reduceat(train.target[nodes.rows], _start_offsets(nodes.sizes))
            / nodes.sizes
        )
        terms = compute_error_terms(
            held_out.target[nodes.guests], means.repeat(nodes.guest_counts)
        )
        errors = np.add.reduceat(terms, _start_offsets(nodes.guest_counts), axis=1).T
        split_mask = (
            nodes.trees
            & (nodes.sizes[:, None] >= 2 * min_leaf_rows)
            & (nodes.depth < max_depths)
        )
        if (splittable := split_mask.any(axis=1)).any():
            split_mask[splittable], children = _split(
                nodes._replace(trees=split_mask).where(splittable),
                min_leaf_rows,
                train,
                held_out,
            )
            stack += [children] if len(children.sizes) else []
        internal_errors[nodes.depth] += split_mask.T @ errors
        leaf_errors[nodes.depth] += (nodes.trees & ~split_mask).T @ errors
    return (internal_errors + leaf_errors.cumsum(axis=0))[depths, tree_indices]


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _entry_indices(sizes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the indices of the given nodes' entries in a flat array grouped by node."""
    selected_sizes = sizes[nodes]
    return np.arange(selected_sizes.sum()) + (
        _start_offsets(sizes)[nodes] - _start_offsets(selected_sizes)
    ).repeat(selected_sizes)


def _sort_and_score_splits(
    nodes: _NodeBatch, train: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per column, each node's row order, the sorted bin codes and the score of a split after each row.

    A score is the split's gain multiplied by the row counts of the node and of both children.
    """
    sizes = nodes.sizes
    starts = _start_offsets(nodes.sizes)
    codes = train.codes.take(nodes.rows, axis=1)
    # Pack node, bin code and position within the node into one small integer key, which sorts fastest.
    bits = np.frexp(sizes - 1)[1].astype(int)
    spans = (int(codes.max()) + 1) << bits
    dtype = np.uint32 if spans.sum() < 2**32 else np.uint64
    base, shift, offsets = (
        values.astype(dtype).repeat(sizes)
        for values in (_start_offsets(spans), bits, starts)
    )
    keys = codes << shift
    keys += base + (np.arange(len(offsets), dtype=dtype) - offsets)
    keys.sort(axis=1)
    keys -= base
    order = (keys & ((1 << shift) - 1)) + offsets
    keys >>= shift

    prices = train.target[nodes.rows]
    scaled_residuals = prices * sizes.repeat(sizes) - np.add.reduceat(
        prices, starts
    ).repeat(sizes)
    scores = scaled_residuals.take(order.astype(np.intp), mode="wrap").cumsum(axis=1)
    # A node's residuals sum to zero, so any carry-over into the next node is rounding error.
    if (rounding_error := scores[:, starts[1:] - 1]).any():
        scores[:, sizes[0] :] -= rounding_error.repeat(sizes[1:], axis=1)
    scores *= scores
    scores[:, :-1] *= keys[:, :-1] != keys[:, 1:]
    return order, keys, scores


def _split(
    nodes: _NodeBatch, min_leaf_rows: np.ndarray, train: Block, held_out: Block
) -> tuple[np.ndarray, _NodeBatch]:
    """Return a mask of the trees that split each node, and the children that have validation rows.

    Ties are broken as in ``find_best_splits``.
    """
    (order, codes, scores), row_count = _sort_and_score_splits(nodes, train), len(
        nodes.rows
    )
    node_ids = np.arange(len(nodes.sizes)).repeat(nodes.sizes)
    left_sizes = np.arange(1, row_count + 1) - _start_offsets(nodes.sizes)[node_ids]
    right_sizes = nodes.sizes[node_ids] - left_sizes
    min_child_sizes = np.minimum(left_sizes, right_sizes)
    size_products = np.maximum(left_sizes * right_sizes, 1)
    gains = scores.max(axis=0) / size_products

    # Each iteration finds a node's best split for its smallest pending min leaf size,
    # and reuses it for every other size that the split satisfies.
    pending = nodes.trees.copy()
    active_nodes = np.arange(len(nodes.sizes))
    splits = []
    while len(active_nodes):
        positions = _entry_indices(nodes.sizes, active_nodes)
        sizes = nodes.sizes[active_nodes]
        valid_gains = gains[positions] * (
            min_child_sizes[positions]
            >= min_leaf_rows[pending[active_nodes].argmax(axis=1)].repeat(sizes)
        )
        tie_threshold = (
            np.maximum.reduceat(valid_gains, _start_offsets(sizes))
            * (1 - TIE_TOLERANCE)
        ).repeat(sizes)
        tied = np.flatnonzero(valid_gains > tie_threshold)
        best = positions[tied]
        columns = (scores[:, best] / size_products[best] > tie_threshold[tied]).argmax(
            axis=0
        )
        node_starts = np.flatnonzero(np.diff(node_ids[best], prepend=-1))
        column, split_pos = np.divmod(
            np.minimum.reduceat(columns * row_count + best, node_starts), row_count
        )
        active_nodes = node_ids[split_pos]
        satisfied = pending[active_nodes] & (
            min_leaf_rows <= min_child_sizes[split_pos, None]
        )
        pending[active_nodes] &= ~satisfied
        splits.append((column, split_pos, satisfied))
        active_nodes = active_nodes[pending[active_nodes].any(axis=1)]

    column, split_pos, trees = map(np.concatenate, zip(*splits))
    parents = node_ids[split_pos]
    train_rows = nodes.rows[
        order[column.repeat(nodes.sizes[parents]), _entry_indices(nodes.sizes, parents)]
    ]
    sizes = np.column_stack([left_sizes[split_pos], right_sizes[split_pos]]).ravel()
    val_rows = nodes.guests[_entry_indices(nodes.guest_counts, parents)]
    split_ids = np.arange(len(split_pos)).repeat(nodes.guest_counts[parents])
    child_ids = 2 * split_ids + (
        held_out.codes[column[split_ids], val_rows]
        > codes[column, split_pos][split_ids]
    )
    val_counts = np.bincount(child_ids, minlength=len(sizes))
    val_rows = val_rows[child_ids.argsort(kind="stable")]
    children = _NodeBatch(
        nodes.depth + 1,
        trees.repeat(2, axis=0),
        sizes,
        train_rows,
        val_counts,
        val_rows,
    )
    return nodes.trees & ~pending, children.where(val_counts > 0)
