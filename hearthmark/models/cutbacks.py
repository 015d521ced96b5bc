"""Predictions from truncated versions of a fitted tree model.

The first trees of an ensemble form a smaller ensemble, and the upper levels of a tree equal the tree
fitted with a lower depth limit. One fit can therefore be reused for all trials that differ only in size.
"""

import pickle
from collections.abc import Iterator, Sequence
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmark.models import growth
from hearthmark.models.growth import BinnedRows
from hearthmark.models.splits import TreeParams, Tree, grow_subtree
from hearthmark.schema import PRICE_COLUMN

_PREDICTION_SCHEMA = f"size bigint, {PRICE_COLUMN} double, predicted_price double"


def predict_truncated(
    train_data: BinnedRows,
    trees: list[Tree],
    params: TreeParams,
    eval_df: DataFrame,
    size_param: str,
    sizes: Sequence[int],
) -> DataFrame:
    """Return each row's price and ``predicted_price`` with ``trees`` or ``max_depth`` set to each ``size``.

    A single deep tree can be as large as its training data, so it is never assembled. Instead, the rows
    of ``eval_df``, the output of ``serialize_blocks``, are shuffled to the tasks that grow its subtrees.
    """
    bins, params = train_data.bins, train_data.own_rules(params)

    def predict_by_size(
        fitted_trees: Sequence[Tree], codes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        if size_param == "max_depth":
            levels = list(fitted_trees[0].walk(codes))
            yield from (
                (size, fitted_trees[0].value[levels[min(size, len(levels) - 1)]])
                for size in sizes
            )
            return
        total = 0
        for size, tree in enumerate(fitted_trees, 1):
            total = total + params.weight(tree.number) * tree.predict(codes)
            if size in sizes:
                yield size, total if params.step else total / size

    def build_batches(
        fitted_trees: Sequence[Tree], codes: np.ndarray, prices: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for size, predictions in predict_by_size(fitted_trees, codes):
            yield pa.record_batch(
                {
                    "size": np.full(len(prices), size),
                    PRICE_COLUMN: prices,
                    "predicted_price": predictions,
                }
            )

    def predict_leaf(leaf_blocks: pa.Table) -> pa.Table:
        tree = deepcopy(trees[0])
        node = leaf_blocks["node"][0].as_py()
        train, held_out = (
            growth.load_leaf_block(leaf_blocks, is_held_out)
            for is_held_out in (False, True)
        )
        if train and held_out:
            tree.graft(
                {node: grow_subtree(train, tree.number, tree.buds[node], bins, params)}
            )
        held_out = held_out or train.take(np.arange(0))
        return pa.Table.from_batches(
            build_batches([tree], held_out.codes, held_out.target)
        )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(pickle.loads, batch["block"].to_pylist()):
                yield from build_batches(
                    broadcast_trees.value, block.codes, block.target
                )

    if len(trees) == 1 and trees[0].buds:
        eval_blocks = growth.deserialize_blocks(eval_df)
        return growth.group_rows_by_leaf(
            train_data, trees, params, eval_blocks
        ).applyInArrow(predict_leaf, _PREDICTION_SCHEMA)
    growth.complete(train_data, trees, params)
    broadcast_trees = eval_df.sparkSession.sparkContext.broadcast(trees)
    return eval_df.mapInArrow(predict_partition, _PREDICTION_SCHEMA)
