"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hearthmark.llm.frames import map_batches, stored
from hearthmark.operators.joins import LookupTable
from hearthmark.session import task_rows
from hearthmark.sources.scratch import stage_as_parquet


def label_components(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``[0, node_count)`` with the smallest node ID in its component."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with ``component``, its smallest reachable node ID.

    Each round contracts every node into its neighbour with the lowest random priority, which shrinks
    the graph by a constant factor regardless of its diameter. Contraction repeats until the remaining
    edges fit in a single task. There is no limit on node degree.
    """
    edges, edge_count = stored(edges.selectExpr("bigint(a)", "bigint(b)"))
    if edge_count <= task_rows(edges.sparkSession):
        return stage_as_parquet(
            map_batches(
                edges.coalesce(1), _label_partition, "node bigint, component bigint"
            )
        )

    adjacency_df = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    parents = LookupTable.of(
        adjacency_df.groupBy("node").agg(
            expr(f"min_by(other, xxhash64(other, {depth})) AS parent")
        )
    )
    for endpoint in ("a", "b"):
        joined_df = parents.select(col("node").alias(endpoint), "parent").join(
            edges, [endpoint]
        )
        edges = stage_as_parquet(
            joined_df.withColumn(endpoint, col("parent")).select("a", "b").distinct()
        )
    parent_components = connected_components(edges.where("a != b"), depth + 1)
    roots = LookupTable.of(parent_components.toDF("parent", "root")).join(
        parents.table, ["parent"], "left"
    )
    members = stage_as_parquet(
        roots.selectExpr("node", "coalesce(root, parent) AS root")
    )
    component_ids = LookupTable.of(
        members.groupBy("root").agg(F.min("node").alias("component"))
    )
    return component_ids.join(members, ["root"]).select("node", "component")


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], 1) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = label_components(len(nodes), *node_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
