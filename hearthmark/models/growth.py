"""Train the trees of multiple model fits in shared Spark jobs.

MLlib runs a job for each level of each tree of each fit, and shuffles a full histogram for every node
from every partition. That suits one shallow model but scales poorly to ten folds or deep trees. Instead:

1. The rows of each fit are binned once and cached.
2. One job aggregates a level's histograms for all folds, and for many trees of a forest.
3. Below the upper levels, the rows are shuffled by node and each task grows entire subtrees.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from hearthmark.functions.draws import draw, seeded_randint
from hearthmark.models import splits
from hearthmark.models.splits import Bins, Block, Histogram, TreeParams, Splits, Tree
from hearthmark.schema import PRICE_COLUMN
from hearthmark.session import task_rows
from hearthmark.sources.scratch import get_shared_folder
from hearthmark.sources.shipping import distribute_package

_MAX_DEPTH = 30
# Cut points are computed from a sample of this many rows, or the bin count squared if that is larger.
_CUT_SAMPLE_ROWS = 10_000
_BATCHES_PER_BLOCK = 8
_ROW_VISITS_PER_TASK = 400_000
# Below this many rows, task startup takes longer than the histogram aggregation itself.
_SUMMED_ROWS_PER_TASK = 1_000_000
# Binned rows are about 25 bytes each and streamed, so a task can process more than it could hold in memory.
_STREAMING_LOAD_FACTOR = 8
# Levels always grown from distributed histograms. Deeper nodes use them only if too large for one task.
_UPPER_LEVELS = 6
# Growing a subtree needs a sum per row and column, so its row limit is a fraction of a task's usual limit.
_BRANCHES_PER_TASK = 8
# Histogram cell budget per fit and job; determines how many trees are grown in one batch.
_CELLS_PER_FIT = 2_000_000
# Up to this many histogram cells across all partitions, collecting to the driver is cheaper than a shuffle.
_COLLECTED_CELLS = 1_000_000
_TREES_PER_CHECKPOINT = 34
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

TreeKey = tuple[int | None, int]


def get_tree_params(estimator: Estimator, seed: int) -> TreeParams:
    """Extract and validate the hyperparameters of an MLlib random forest or GBT estimator."""
    is_boosted = isinstance(estimator, GBTRegressor)
    params = TreeParams(
        trees=estimator.getMaxIter() if is_boosted else estimator.getNumTrees(),
        max_depth=estimator.getMaxDepth(),
        max_bins=estimator.getMaxBins(),
        min_leaf_rows=estimator.getMinInstancesPerNode(),
        min_leaf_share=estimator.getMinWeightFractionPerNode(),
        min_gain=estimator.getMinInfoGain(),
        feature_draw=estimator.getFeatureSubsetStrategy(),
        row_share=estimator.getSubsamplingRate(),
        resample=not is_boosted and estimator.getBootstrap(),
        step=estimator.getStepSize() if is_boosted else None,
        seed=seed,
    )
    counts = (params.trees, params.min_leaf_rows, params.max_bins - 1)
    fractions = (
        params.row_share,
        params.step if is_boosted else 1,
        1 - 2 * params.min_leaf_share,
    )
    in_range = (
        0 <= params.max_depth <= _MAX_DEPTH
        and min(counts) >= 1
        and params.min_gain >= 0
    )
    if not (in_range and all(0 < fraction <= 1 for fraction in fractions)):
        raise ValueError(f"Settings out of range: {params}")
    return params


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a 2D NumPy array with one row per list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, width)


@dataclass(frozen=True)
class BinnedRows:
    """The training rows of one fit, stored as a cached RDD of ``Block``s."""

    spark: SparkSession
    fit: int | None
    bins: Bins
    blocks: RDD
    count: int
    # Allows fits that are trained together to use different minimum leaf sizes.
    min_leaf_rows: int = 1

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, seed: int, bins: Bins, fit_id: int | None = None
    ) -> BinnedRows:
        """Bin and cache rows that have a price and an ``inputs`` array."""
        blocks = deserialize_blocks(
            serialize_blocks(rows, key, seed, bins, fit_id)
        ).persist(_STORAGE_LEVEL)
        return cls(
            rows.sparkSession,
            fit_id,
            bins,
            blocks,
            blocks.map(lambda block: len(block.target)).sum(),
        )

    def own_rules(self, params: TreeParams) -> TreeParams:
        """Return ``params`` with this fit's effective minimum leaf size resolved to a row count."""
        min_rows = max(
            self.min_leaf_rows,
            params.min_leaf_rows,
            math.ceil(params.min_leaf_share * self.count),
        )
        return replace(params, min_leaf_rows=min_rows)


def fit_bins(
    rows: DataFrame,
    key: str,
    approx_count: int,
    width: int,
    params: TreeParams,
    category_ranges: Sequence[range] = (),
) -> Bins:
    """Fit bins to the ``inputs`` of about ``approx_count`` rows. Only the cut points depend on a sample."""
    sample_interval = max(approx_count // max(_CUT_SAMPLE_ROWS, params.max_bins**2), 1)
    sample = (
        rows.where(seeded_randint(sample_interval, "cuts", params.seed, key) == 0)
        .select("inputs")
        .toArrow()
    )
    return Bins.fit(matrix(sample["inputs"], width), params.max_bins, category_ranges)


def deserialize_blocks(blocks_df: DataFrame) -> RDD:
    """Deserialize the output of ``serialize_blocks`` into an RDD of ``Block``s."""
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def serialize_blocks(
    rows: DataFrame, key: str, seed: int, bins: Bins, fit_id: int | None = None
) -> DataFrame:
    """Bin rows that have a price and an ``inputs`` array into a DataFrame of pickled ``Block``s."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_batches in batched(filter(len, batches), _BATCHES_PER_BLOCK):
            inputs, prices, row_seeds = pa.Table.from_batches(block_batches).columns
            codes = bins.codes(matrix(inputs, len(bins.starts)))
            block = Block(
                fit_id, codes, prices.to_numpy(), row_seeds.to_numpy().astype(np.uint32)
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    distribute_package(rows.sparkSession)
    projected_df = rows.select(
        "inputs",
        col(PRICE_COLUMN).cast("double"),
        draw("trees", seed, key).alias("lot"),
    )
    return projected_df.mapInArrow(serialize_partition, "block binary")


def grow(fits: Sequence[BinnedRows], params: TreeParams) -> list[list[Tree]]:
    """Train the trees of each fit. Deep forests leave deferred nodes (``Tree.buds``) for ``complete``."""
    sc = fits[0].spark.sparkContext
    # Each task gets the same number of partitions, so partition sizes must be similar across fits.
    num_partitions = min(rows.blocks.getNumPartitions() for rows in fits)
    blocks = sc.union([rows.blocks.coalesce(num_partitions) for rows in fits])
    total_rows = sum(rows.count for rows in fits)
    row_visits = total_rows * (1 if params.step else params.trees)
    parallelism = min(row_visits // _SUMMED_ROWS_PER_TASK, sc.defaultParallelism)
    blocks = blocks.coalesce(
        max(
            parallelism,
            total_rows // (_STREAMING_LOAD_FACTOR * task_rows(fits[0].spark)),
            2,
        )
    )
    trees = [[Tree(rows.bins, index) for index in range(params.trees)] for rows in fits]

    def select_trees(indices: Iterable[int]) -> dict[TreeKey, Tree]:
        return {
            (rows.fit, index): fit_trees[index]
            for index in indices
            for rows, fit_trees in zip(fits, trees)
        }

    if params.step:
        _boost(
            blocks,
            [select_trees([index]) for index in range(params.trees)],
            fits,
            params,
        )
        return trees
    max_subtree_rows = max(task_rows(fits[0].spark) // _BRANCHES_PER_TASK, 1)
    tree_cells = max(
        rows.bins.size * max(2 ** (_UPPER_LEVELS - 1), rows.count // max_subtree_rows)
        for rows in fits
    )
    for indices in batched(range(params.trees), max(_CELLS_PER_FIT // tree_cells, 1)):
        for active_trees in _grow_levels(blocks, select_trees(indices), fits, params):
            for tree in active_trees:
                if tree.depth >= _UPPER_LEVELS:
                    tree.set_aside(max_subtree_rows)
    return trees


def _boost(
    blocks: RDD,
    stages: list[dict[TreeKey, Tree]],
    fits: Sequence[BinnedRows],
    params: TreeParams,
) -> None:
    """Fit each boosting stage to the residuals of the earlier ones, caching residuals between stages."""
    get_shared_folder(fits[0].spark)
    cached_rdds = []
    try:
        for index, stage_trees in enumerate(stages):
            if index:
                blocks = _compute_residuals(
                    blocks, stages[index - 1], index - 1, params
                ).persist(_STORAGE_LEVEL)
                cached_rdds.append(blocks)
                if index % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            for _ in _grow_levels(blocks, stage_trees, fits, params):
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _compute_residuals(
    blocks: RDD, trees: Mapping[TreeKey, Tree], tree_index: int, params: TreeParams
) -> RDD:
    """Compute the targets for the next boosting stage.

    As in MLlib, the first tree is fitted to the price and each later one to twice the residual.
    """

    def update_target(block: Block) -> Block:
        tree = trees[block.fit, tree_index]
        contribution = 2 * params.weight(tree_index) * tree.predict(block.codes)
        return block._replace(
            target=(block.target if tree_index else 2 * block.target) - contribution
        )

    return blocks.map(update_target)


def _grow_levels(
    blocks: RDD,
    trees: Mapping[TreeKey, Tree],
    fits: Sequence[BinnedRows],
    params: TreeParams,
) -> Iterator[Iterable[Tree]]:
    """Split the open nodes of all trees in one job per level, yielding the active trees after each level."""
    fit_configs = {rows.fit: (rows.bins, rows.own_rules(params)) for rows in fits}
    num_partitions = {rows.fit: rows.blocks.getNumPartitions() for rows in fits}
    siblings = {}
    while trees := {key: tree for key, tree in trees.items() if len(tree.open)}:
        level = _LevelState(trees, fit_configs)
        sizes = {key: math.prod(level.shape(key)) for key in trees}
        if (
            num_cells := sum(
                size * num_partitions[fit_id] for (fit_id, _), size in sizes.items()
            )
        ) <= _COLLECTED_CELLS:
            skipped_nodes = {key: larger for key, (larger, _, _) in siblings.items()}
            hists = level.tables(
                blocks.mapPartitions(
                    partial(level.histograms, spared=skipped_nodes)
                ).collect()
            )
            for key in hists.keys() & siblings.keys():
                larger, smaller, parent_hists = siblings[key]
                hists[key][larger] = parent_hists - hists[key][smaller]
            best_splits = dict(level.choose(hists))
        else:
            partition_ids = {key: index for index, key in enumerate(trees)}
            hists = {}
            parallelism = min(
                math.ceil(num_cells / _COLLECTED_CELLS),
                blocks.context.defaultParallelism,
            )
            num_tasks = min(
                max(parallelism, sum(sizes.values()) // _CELLS_PER_FIT), len(trees)
            )
            partial_hists = blocks.mapPartitions(partial(level.histograms, spared={}))
            hists_by_tree = partial_hists.partitionBy(num_tasks, partition_ids.get)
            best_splits = hists_by_tree.mapPartitions(
                level.merge_and_choose
            ).collectAsMap()
        best_splits |= level.choose(
            {key: np.zeros(0, complex) for key in trees.keys() - best_splits}
        )
        for key, tree in trees.items():
            tree.split(best_splits[key], *fit_configs[key[0]])
        yield trees.values()
        num_features = fits[0].bins.feature_count
        full_hists = (
            hists if params.features_per_node(num_features) == num_features else {}
        )
        siblings = {
            key: _pair_siblings(trees[key], hist[best_splits[key].nodes])
            for key, hist in full_hists.items()
        }


def _pair_siblings(
    tree: Tree, parent_hists: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the larger node, the smaller node and the parent histogram for each pair of open siblings.

    Histogram subtraction (parent minus smaller) gives the larger node's histogram without scanning its rows.
    """
    parent_indices = (tree.open - len(tree.left)) // 2
    left = np.flatnonzero(np.diff(parent_indices) == 0)
    right_is_larger = tree.sizes[left + 1] > tree.sizes[left]
    return (
        left + right_is_larger,
        left + ~right_is_larger,
        parent_hists[parent_indices[left]],
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from post-task garbage collection, which can take longer than a short task."""
    gc.collect()
    gc.freeze()


@dataclass(frozen=True)
class _LevelState:
    """The trees being split at the current level, with the bins and hyperparameters of each fit."""

    trees: Mapping[TreeKey, Tree]
    terms: Mapping[int | None, tuple[Bins, TreeParams]]

    def shape(self, key: TreeKey) -> tuple[int, int]:
        return len(self.trees[key].open), self.terms[key[0]][0].size

    def histograms(
        self, blocks: Iterator[Block], spared: Mapping[TreeKey, np.ndarray]
    ) -> Iterator[tuple[TreeKey, Histogram]]:
        _freeze_worker_gc()
        for fit_id, fit_blocks in groupby(blocks, lambda block: block.fit):
            fit_trees, config = {
                key: tree for key, tree in self.trees.items() if key[0] == fit_id
            }, self.terms[fit_id]
            hists = {key: np.zeros(self.shape(key), complex) for key in fit_trees}
            column_masks = {
                key: splits.sample_split_columns(tree, *config)
                for key, tree in fit_trees.items()
            }
            for key in fit_trees.keys() & spared.keys():
                column_masks[key][spared[key]] = False
            for block in fit_blocks:
                for key, tree in fit_trees.items():
                    splits.accumulate_histogram(
                        hists[key], block, tree, column_masks[key], *config
                    )
            yield from (
                (key, splits.to_sparse_histogram(hist)) for key, hist in hists.items()
            )

    def tables(
        self, partial_hists: Iterable[tuple[TreeKey, Histogram]]
    ) -> dict[TreeKey, np.ndarray]:
        hists = {}
        for key, (cells, sums) in partial_hists:
            if key not in hists:
                hists[key] = np.zeros(self.shape(key), complex)
            hists[key].ravel()[cells] += sums
        return hists

    def choose(
        self, hists: Mapping[TreeKey, np.ndarray]
    ) -> Iterator[tuple[TreeKey, Splits]]:
        for key, hist in hists.items():
            yield key, splits.find_best_splits(
                splits.to_sparse_histogram(hist), self.trees[key], *self.terms[key[0]]
            )

    def merge_and_choose(
        self, partial_hists: Iterable[tuple[TreeKey, Histogram]]
    ) -> Iterator:
        return self.choose(self.tables(partial_hists))


def iter_leaf_row_indices(tree: Tree, block: Block) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over ``(leaf, row indices)`` pairs for each leaf reached by the block's rows."""
    leaves = tree.leaves(block.codes)
    order = np.argsort(leaves, kind="stable")
    nodes, offsets = np.unique(leaves[order], return_index=True)
    return zip(nodes.tolist(), np.split(order, offsets[1:]))


def group_rows_by_leaf(
    rows: BinnedRows,
    trees: Sequence[Tree],
    params: TreeParams,
    held_out_blocks: RDD | None = None,
) -> GroupedData:
    """Group rows, as pickled blocks, by ``tree`` and ``node``.

    Includes the sampled training rows of deferred nodes and, if provided, the held-out rows of any leaf.
    """

    def split_by_leaf(
        block: Block, is_held_out: bool
    ) -> Iterator[tuple[int, int, bool, bytes]]:
        for tree in trees:
            sampled_block = block.take(
                np.flatnonzero(params.repeats(block, tree.number) | is_held_out)
            )
            for node, row_indices in iter_leaf_row_indices(tree, sampled_block):
                if is_held_out or node in tree.buds:
                    yield tree.number, node, is_held_out, pickle.dumps(
                        sampled_block.take(row_indices)
                    )

    leaf_blocks = rows.blocks.flatMap(lambda block: split_by_leaf(block, False))
    if held_out_blocks is not None:
        leaf_blocks += held_out_blocks.flatMap(lambda block: split_by_leaf(block, True))
    row_visits = rows.count * len(trees)
    parallelism = min(
        math.ceil(row_visits / _ROW_VISITS_PER_TASK),
        rows.spark.sparkContext.defaultParallelism,
    )
    num_tasks = max(parallelism, math.ceil(row_visits / task_rows(rows.spark)), 2)
    leaf_blocks_df = rows.spark.createDataFrame(
        leaf_blocks, "tree int, node int, held_out boolean, block binary"
    )
    return leaf_blocks_df.repartition(num_tasks, "tree", "node").groupBy("tree", "node")


def load_leaf_block(group: pa.Table, is_held_out: bool) -> Block | None:
    """Merge the held-out or training blocks of a ``group_rows_by_leaf`` group; return None if it has none."""
    payloads = (
        group["block"].filter(group["held_out"].to_numpy() == is_held_out).to_pylist()
    )
    return (
        Block.joined([pickle.loads(payload) for payload in payloads])
        if payloads
        else None
    )


def complete(rows: BinnedRows, trees: Sequence[Tree], params: TreeParams) -> None:
    """Expand deferred nodes into subtrees in place, growing each in the task that receives its rows."""
    bins, params, deferred = (
        rows.bins,
        rows.own_rules(params),
        [dict(tree.buds) for tree in trees],
    )

    def expand_node(group: pa.Table) -> pa.Table:
        tree_index = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        subtree = splits.grow_subtree(
            load_leaf_block(group, False),
            tree_index,
            deferred[tree_index][node],
            bins,
            params,
        )
        return pa.table(
            [group["tree"][:1], group["node"][:1], [pickle.dumps(subtree)]],
            column_names,
        )

    column_names = ["tree", "node", "branch"]
    max_leaves_per_batch = rows.spark.sparkContext.defaultParallelism * task_rows(
        rows.spark
    )
    trees_per_batch = max(
        max_leaves_per_batch * params.min_leaf_rows // max(rows.count, 1), 1
    )
    for batch in batched((tree for tree in trees if tree.buds), trees_per_batch):
        subtrees_df = group_rows_by_leaf(rows, batch, params).applyInArrow(
            expand_node, "tree int, node int, branch binary"
        )
        subtrees = defaultdict(dict)
        for tree_index, node, subtree in subtrees_df.collect():
            subtrees[tree_index][node] = pickle.loads(subtree)
        for tree in batch:
            tree.graft(subtrees.pop(tree.number))
