"""k-nearest-neighbour (k-NN) self-join using Euclidean distance over integer columns.

1. Partition the space into cells with similar point counts, based on a bounded sample. Count the
   points per cell, then resample and split any oversized cells.
2. Search each cell locally. This gives an upper bound on each point's k-th neighbour distance.
3. For points near a boundary, query the other cells within that distance.
4. Merge the candidates from those cells with the local results.

Compute and shuffle costs scale with the number of points rather than pairs. Duplicates of a point
beyond the first k + 1 can never be selected as neighbours, so they are excluded from the search.
"""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hearthmark.functions.draws import DEFAULT_SEED, seeded_randint
from hearthmark.operators.cells import (
    MAX_GROUP_SQUARED_DISTANCE,
    CellSearch,
    CellTree,
    SpillFile,
    arrow_to_coordinates,
    collect_point_arrays,
    to_list_column,
    to_neighbor_columns,
    matrix_to_coordinates,
)
from hearthmark.operators.joins import LookupTable
from hearthmark.session import task_rows
from hearthmark.sources.scratch import checkpointed, checkpoint_with_metrics

_MIN_CELL_ROWS = 5_000
# Each point carries a neighbour list, so cells are sized below the per-task row limit.
_CELLS_PER_TASK = 4
_SAMPLE_PER_CELL = 256
# These two limits bound the sample size, and therefore the number of cells created per split round.
_MAX_SAMPLE_ROWS = 2_000_000
_MIN_SAMPLE_PER_CELL = 16

_LISTS = ("id", "neighbor_ids", "squared_distances")
_LIST_SCHEMA = "id bigint, neighbor_ids array<bigint>, squared_distances array<double>"
_SUBTREE_SCHEMA = "cell int, axis array<bigint>, left array<bigint>, low array<array<double>>, high array<array<double>>"

# (point row indices, squared neighbour distances, neighbour row indices) for a batch within a cell.
NeighborBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CellMetrics:
    """Per-point metrics computed while a cell is in memory, to avoid emitting its neighbour lists.

    ``compute`` takes the cell's neighbour batches and a mask of rows whose lists are complete and
    final. It returns one array per name, with NaN where the cell alone cannot determine the value.
    """

    names: Sequence[str]
    compute: Callable[[Iterable[NeighborBatch], np.ndarray], Sequence[np.ndarray]]


@dataclass(frozen=True)
class NeighborGraph:
    """Each point's ``id``, ``neighbor_ids`` and ``squared_distances``, sorted by distance, then id."""

    # Includes any ``CellMetrics`` columns, null if unresolved. Fully resolved rows have empty lists.
    searched: DataFrame
    searched_count: int
    # Number of searched points whose neighbour lists were retained.
    listed_count: int
    # Excess duplicates: their neighbours are all earlier duplicates, and they appear in no list.
    surplus: DataFrame

    @property
    def lists(self) -> DataFrame:
        """The neighbour lists of all points."""
        return self.searched.select(*_LISTS).unionByName(self.surplus)


def build_neighbor_graph(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int,
    within: str | None = None,
    slack: float = 1.0,
    figures: CellMetrics | None = None,
) -> NeighborGraph:
    """Find up to ``k`` nearest neighbours, excluding itself, for each row with no nulls in ``columns``.

    If ``within`` is set, neighbours must have the same value in that column. The search is exact
    unless ``slack`` exceeds 1, in which case fewer points are compared and each returned neighbour
    is at most ``slack`` times as far away as the true one.
    """
    points = _points(rows, key, columns, within)
    capped_points, point_stats = checkpoint_with_metrics(
        _limit_duplicate_points(points, k + 1), points="count(*)"
    )
    tree = _partition_space(capped_points, point_stats["points"], axes=len(columns) + 1)
    local_df, search_stats = checkpoint_with_metrics(
        _search_own_cells(capped_points, tree, k, slack, figures),
        visits="coalesce(sum(size(visits)), 0)",
        listed="count_if(listed)",
        crowds="count_if(ends_crowd)",
    )

    neighbors_df = local_df.where("size(visits) = 0").select(
        *_LISTS, *(figures.names if figures else ())
    )
    if search_stats["visits"]:
        boundary_df = local_df.where("size(visits) > 0")
        candidates = _search_candidate_cells(
            local_df, boundary_df, search_stats["visits"], k, len(tree.leaves)
        )
        merged_df = _merge_neighbor_candidates(
            boundary_df.select(*_LISTS).unionByName(candidates), k
        )
        neighbors_df = neighbors_df.unionByName(
            checkpointed(merged_df), allowMissingColumns=True
        )

    duplicates_df = neighbors_df.limit(0)
    if search_stats["crowds"]:
        duplicate_groups = local_df.where("ends_crowd").selectExpr(
            "point", "id AS last_early", *_LISTS[1:]
        )
        lookup = LookupTable.of_size(
            duplicate_groups,
            search_stats["crowds"],
            row_bytes=16 * (k + len(columns) + 8),
        )
        duplicates_df = lookup.join(points, ["point"]).where("id > last_early")
    return NeighborGraph(
        neighbors_df,
        point_stats["points"],
        search_stats["listed"],
        duplicates_df.select(*_LISTS),
    )


def find_nearest_neighbors(
    rows: DataFrame, key: str, columns: Sequence[str], k: int
) -> DataFrame:
    """Return each row's ``neighbor_ids``, the distance to the farthest of them and their mean distance."""
    total_distance = aggregate(
        "squared_distances", lit(0.0), lambda acc, sq_dist: acc + sqrt(sq_dist)
    )
    return (
        build_neighbor_graph(rows, key, columns, k)
        .lists.where("size(neighbor_ids) > 0")
        .select(
            col("id").alias(key),
            "neighbor_ids",
            sqrt(element_at("squared_distances", -1)).alias("k_distance"),
            (total_distance / size("neighbor_ids")).alias("mean_distance"),
        )
    )


def _points(
    rows: DataFrame, key: str, columns: Sequence[str], within: str | None
) -> DataFrame:
    for name in columns:
        if not isinstance(rows.schema[name].dataType, IntegralType):
            raise TypeError(
                f"The neighbour search needs whole numbers, but {name} holds others"
            )
    rows = rows.dropna(subset=list(columns))
    group_id = lit(0)
    if within:
        groups = (
            rows.select(within)
            .distinct()
            .withColumn("_group_no", monotonically_increasing_id())
        )
        rows = LookupTable.of(groups).join(rows, [within])
        group_id = col("_group_no")
    point = array(*columns, group_id.cast("bigint"))
    return rows.select(col(key).cast("bigint").alias("id"), point.alias("point"))


def _limit_duplicate_points(points: DataFrame, limit: int) -> DataFrame:
    # The hash is a cheap leading sort key, and the rank limit is applied before the shuffle.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("point"), "point").orderBy("id")
    )
    return (
        points.withColumn("copy_no", duplicate_rank)
        .where(f"copy_no <= {limit}")
        .drop("copy_no")
    )


def _partition_space(points: DataFrame, point_count: int, axes: int) -> CellTree:
    """Build a tree of cells that each fit in one task, unless dominated by duplicates of a single point."""
    spark = points.sparkSession
    points_per_core = math.ceil(point_count / spark.sparkContext.defaultParallelism)
    rows_per_cell = min(
        max(points_per_core, _MIN_CELL_ROWS), task_rows(spark) // _CELLS_PER_TASK
    )
    sample_interval, leaf_size = _compute_sampling_params(point_count, rows_per_cell)
    sample = (
        points.where(seeded_randint(sample_interval, "cells", DEFAULT_SEED, "id") == 0)
        .select("point")
        .toArrow()
    )
    sample_coords = (
        arrow_to_coordinates(sample["point"]) if len(sample) else np.empty((0, axes))
    )
    tree = CellTree.grow(sample_coords, leaf_size, min_side=leaf_size // 8)
    while point_count > task_rows(spark) and (
        subtrees := _split_oversized_cells(points, tree, rows_per_cell)
    ):
        tree = tree.grafted(subtrees)
    return tree


def _compute_sampling_params(point_count: int, rows_per_cell: int) -> tuple[int, int]:
    """Return the sampling interval (one in N points) and the number of sampled points per cell."""
    sample_interval = max(
        rows_per_cell // _SAMPLE_PER_CELL, math.ceil(point_count / _MAX_SAMPLE_ROWS), 1
    )
    return sample_interval, max(rows_per_cell // sample_interval, _MIN_SAMPLE_PER_CELL)


def _split_oversized_cells(
    points: DataFrame, tree: CellTree, rows_per_cell: int
) -> dict[int, CellTree]:
    """Build a subtree on the executors from a sample of each splittable cell over the task row limit."""
    assigned_df = _assign_cells(points, tree)
    cell_counts = (
        assigned_df.groupBy("cell")
        .count()
        .where(col("count") > task_rows(points.sparkSession))
    )
    oversized = LookupTable.of(cell_counts, largest="max(count)")
    if not oversized.row_count:
        return {}
    sample_interval, leaf_size = _compute_sampling_params(
        oversized.figures["largest"], rows_per_cell
    )

    def build_subtree(sample: pa.Table) -> pa.Table:
        subtree = CellTree.grow(
            arrow_to_coordinates(sample["point"]), leaf_size, min_side=leaf_size // 8
        )
        arrays = {name: [values.tolist()] for name, values in vars(subtree).items()}
        return pa.table({"cell": sample["cell"][:1]} | arrays)

    sample_df = assigned_df.where(
        seeded_randint(sample_interval, "cells", len(tree.left), "id") == 0
    )
    subtrees = (
        oversized.join(sample_df, ["cell"], "semi")
        .groupBy("cell")
        .applyInArrow(build_subtree, _SUBTREE_SCHEMA)
    )
    return {
        cell: CellTree(*map(np.array, nodes))
        for cell, *nodes in subtrees.where("size(left) > 1").collect()
    }


def _assign_cells(points: DataFrame, tree: CellTree) -> DataFrame:
    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(tree.locate(arrow_to_coordinates(batch["point"])))
            )

    return points.mapInArrow(add_cell_ids, "id bigint, point array<bigint>, cell int")


def _search_own_cells(
    points: DataFrame, tree: CellTree, k: int, slack: float, figures: CellMetrics | None
) -> DataFrame:
    """Find each point's neighbours within its cell, and list the other cells to query in ``visits``."""

    def search_cell(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, matrix, cells = collect_point_arrays(record_batches, "cell")
        coords = matrix_to_coordinates(matrix)
        cell = cells[0]
        searcher = CellSearch(coords, k, slack)
        sq_radii = np.empty(len(ids))
        is_final = np.empty(len(ids), bool)

        def search_batch(idx: np.ndarray) -> tuple[NeighborBatch, pa.ListArray]:
            sq_dists, neighbor_idx = searcher.for_members(idx)
            sq_radii[idx] = np.minimum(sq_dists[:, -1], MAX_GROUP_SQUARED_DISTANCE)
            probes = tree.other_cells_within(
                cell, coords[idx], sq_radii[idx] / slack**2
            )
            is_final[idx] = (probes.value_lengths().to_numpy() == 0) & (
                sq_radii[idx] < MAX_GROUP_SQUARED_DISTANCE
            )
            # Squared distances are integers, so downcasting small ones is lossless and halves their size.
            return (
                idx,
                sq_dists.astype(np.uint32) if sq_radii[idx].max() < 2**32 else sq_dists,
                neighbor_idx,
            ), probes

        def to_arrow(
            batch: NeighborBatch,
            probes: pa.ListArray,
            metrics: Sequence[np.ndarray] = (),
        ) -> pa.RecordBatch:
            idx, sq_dists, neighbor_idx = batch
            point = to_list_column(
                np.full(len(idx), matrix.shape[1]), matrix[idx].astype(np.int64).ravel()
            )
            # The last of k + 1 duplicates provides the neighbour list for all excess duplicates.
            is_last_duplicate = (sq_radii[idx] == 0) & (
                ids[neighbor_idx[:, -1]] < ids[idx]
            )
            values = [column[idx] for column in metrics]
            keep_list = (
                np.isnan(values).any(axis=0) | is_last_duplicate
                if compute_metrics
                else np.full(len(idx), True)
            )
            return pa.record_batch(
                {"id": ids[idx], "point": point, "cell": cells[idx]}
                | to_neighbor_columns(
                    ids[neighbor_idx], np.where(keep_list[:, None], sq_dists, np.inf)
                )
                | {
                    "reach": sq_radii[idx],
                    "visits": probes,
                    "ends_crowd": is_last_duplicate,
                    "listed": keep_list,
                }
                | {
                    name: pa.array(column, from_pandas=True)
                    for name, column in zip(metric_names, values)
                }
            )

        results = map(search_batch, searcher.bands(coords))
        if not compute_metrics:
            yield from (to_arrow(batch, probes) for batch, probes in results)
            return
        # Metrics need several passes over the cell's neighbour lists, so spill the lists to local disk.
        with tempfile.TemporaryFile() as file:
            spilled_batches, all_probes = SpillFile(file), []
            for batch, probes in results:
                spilled_batches.append(batch)
                all_probes.append(probes)
            metrics = compute_metrics(spilled_batches, is_final)
            yield from (
                to_arrow(batch, probes, metrics)
                for batch, probes in zip(spilled_batches, all_probes)
            )

    metric_names, compute_metrics = (
        (figures.names, figures.compute) if figures else ((), None)
    )
    schema = [
        _LIST_SCHEMA,
        "point array<bigint>, cell int, reach double, visits array<int>",
        "ends_crowd boolean, listed boolean",
        *(f"{name} double" for name in metric_names),
    ]
    return (
        _assign_cells(points, tree)
        .repartitionById(len(tree.leaves), "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, ", ".join(schema))
    )


def _search_candidate_cells(
    members: DataFrame,
    boundary_df: DataFrame,
    query_count: int,
    k: int,
    cell_count: int,
) -> DataFrame:
    """Run cross-cell queries. Cells with too many queries for one task are replicated across shards."""

    def search_cell(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, matrix, sq_radii = collect_point_arrays(record_batches, "reach")
        query_idx = np.flatnonzero(~np.isnan(sq_radii))
        is_member = np.isnan(sq_radii)
        if not (len(query_idx) and is_member.any()):
            return
        member_ids = ids[is_member]
        searcher = CellSearch(matrix_to_coordinates(matrix[is_member]), k)
        for batch in searcher.bands(matrix_to_coordinates(matrix[query_idx])):
            idx = query_idx[batch]
            sq_dists, neighbor_idx = searcher.for_visitors(
                matrix_to_coordinates(matrix[idx]), sq_radii[idx]
            )
            yield pa.record_batch(
                {
                    "id": ids[idx],
                    **to_neighbor_columns(member_ids[neighbor_idx], sq_dists),
                }
            )

    queries = boundary_df.select(
        "id", "point", "reach", explode("visits").alias("cell")
    )
    members = members.select("id", "point", "cell")
    keys = ["cell"]
    max_queries = task_rows(members.sparkSession) // _CELLS_PER_TASK
    if query_count > max_queries:
        shards = LookupTable.of(
            queries.groupBy("cell").agg(ceil(count("*") / max_queries).alias("shards"))
        )
        queries = shards.join(queries, keys).withColumn(
            "shard", expr("pmod(hash(id), shards)")
        )
        members = shards.join(members, keys).withColumn(
            "shard", expr("explode(sequence(0, shards - 1))")
        )
        keys = ["cell", "shard"]
    # A null ``reach`` distinguishes the cell's own points from query points.
    combined_df = queries.unionByName(members, allowMissingColumns=True)
    by_cell = combined_df.repartition(
        cell_count + query_count // max_queries, *keys
    ).groupBy(*keys)
    return by_cell.applyInArrow(search_cell, _LIST_SCHEMA).where(
        "size(neighbor_ids) > 0"
    )


def _merge_neighbor_candidates(candidates: DataFrame, k: int) -> DataFrame:
    pairs = flatten(collect_list(arrays_zip("squared_distances", "neighbor_ids")))
    top_k = (
        candidates.repartition("id")
        .groupBy("id")
        .agg(F.slice(sort_array(pairs), 1, k).alias("best"))
    )
    return top_k.select("id", "best.neighbor_ids", "best.squared_distances")
