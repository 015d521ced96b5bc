"""Recursive Voronoi partitioning around pivot documents for the Jaccard similarity join.

Jaccard distance is a metric. Each set is a *home* member of its nearest pivot's region, and is replicated
to every other region that, by the triangle inequality, may contain a set within the match radius. A region
thus contains all matches of its home sets, so regions are split and joined independently and every pair is
found exactly once in each direction (Jacox and Samet, "Metric space similarity joins", 2008).

Regions too large for one task are split by Spark jobs, and smaller ones within their task. In a cluster of
near duplicates, the sets within half a radius of a central pivot form a *core*: they all match each other
and are counted without pairwise comparison. Regions that pivots cannot shrink are compared in bounded tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.llm.components import label_components
from hearthmark.llm.frames import stored
from hearthmark.llm.words import find_sorted
from hearthmark.operators.joins import LookupTable, sized
from hearthmark.sources.scratch import stage_as_parquet
from hearthmark.sources.shipping import distribute_package

# Unrelated texts are all at distance 1. Sets further than this from every pivot go to one outlier region.
_OUTLIER_THRESHOLD = 0.5
# Widen the replication windows by this tolerance so that rounding errors cannot drop a match.
_EPSILON = 1e-9
# Accept a split only if the child regions' total cost is at most this fraction of the parent's.
_SHRINK_RATIO_THRESHOLD = 0.8
_MATRIX_CELLS = 1 << 22

ShingleSets = Sequence[np.ndarray]


def compute_pairwise_overlaps(
    left: ShingleSets, right: ShingleSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets."""
    sizes = [np.array([len(shingles) for shingles in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    shared_shingles = np.intersect1d(*values)
    columns = [find_sorted(shared_shingles, side_values) for side_values in values]
    rows = [np.repeat(np.arange(len(side_sizes)), side_sizes) for side_sizes in sizes]
    intersection = np.zeros((len(left), len(right)), np.int64)
    width = max(1, min(len(shared_shingles), _MATRIX_CELLS // max(intersection.shape)))
    for start in range(0, len(shared_shingles), width):
        blocks = [
            np.zeros((len(side_sizes), width), np.float32) for side_sizes in sizes
        ]
        for block, row, column in zip(blocks, rows, columns):
            in_block = (column >= start) & (column < start + width)
            block[row[in_block], column[in_block] - start] = 1
        intersection += (blocks[0] @ blocks[1].T).astype(np.int64)
    return intersection, sizes[0][:, None] + sizes[1] - intersection


def assign_regions(
    sets: ShingleSets, pivots: ShingleSets, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and a mask of all its regions. The last region holds the outliers.

    If x is nearest to pivot p and y lies within the radius of x, then y is at most two radii further
    from p than from its own nearest pivot.
    """
    intersection, union = compute_pairwise_overlaps(sets, pivots)
    distances = 1 - intersection / union
    min_distances = distances.min(1, keepdims=True)
    window_mask = (
        distances
        <= np.minimum(min_distances + 2 * radius, _OUTLIER_THRESHOLD + radius)
        + _EPSILON
    )
    outlier_mask = min_distances >= _OUTLIER_THRESHOLD - radius - _EPSILON
    home_regions = np.where(
        min_distances[:, 0] > _OUTLIER_THRESHOLD, len(pivots), distances.argmin(1)
    )
    return home_regions, np.hstack([window_mask, outlier_mask])


def _get_shingle_sets(table: pa.Table) -> np.ndarray:
    return table["shingles"].to_numpy()


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each member to its shingles, without shuffling them if ``members`` is small enough to broadcast."""
    members, count = stored(members)
    return sized(members, count, 16 * len(members.columns)).join(sets, "set_id")


@dataclass(frozen=True)
class RegionJoin:
    """A similarity join that matches sets whose intersection is at least ``percent`` of their union.

    A task holds about ``task_sets`` sets and ``task_shingles`` shingles per side of a comparison.
    Regions get up to ``pivots`` pivots, and those with at most ``leaf_sets`` home sets are compared directly.
    """

    percent: int = 75
    pivots: int = 16
    leaf_sets: int = 32
    task_sets: int = 1_000
    task_shingles: int = 500_000

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100

    def links(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Self-join the ``members`` (region, set_id, size, copies) of disjoint regions by their ``sets``.

        The output rows (set_id, peer, linked) have the same connected components as the full match graph.
        A set's ``linked`` values sum to the total ``copies`` of the other sets it matches.
        """
        distribute_package(sets.sparkSession)
        members = stage_as_parquet(
            members.selectExpr(
                "string(region)", "set_id", "size", "copies", "true AS home"
            )
        )
        region_stats = self._measure(members)
        members_with_stats = region_stats.join(members, ["region"])
        if not region_stats.figures["too_large"]:
            return self._join_tiles(
                _with_shingles(members_with_stats, sets).withColumn(
                    "in_core", lit(False)
                )
            )

        # Only oversized regions need cores and splits, so fetch their sets once and reuse them at every depth.
        oversized = stage_as_parquet(
            _with_shingles(members_with_stats.where("chunks > 1"), sets)
        )
        cores = stage_as_parquet(self._cores(oversized))
        core_flags = cores.select("set_id", lit(True).alias("in_core"))
        flagged_members = members.join(core_flags, "set_id", "left").withColumn(
            "home", isnull("in_core")
        )
        leaves = self._leaves(
            stage_as_parquet(flagged_members.drop("in_core")),
            oversized.select(*sets.columns),
        )
        flagged_leaves = _with_shingles(
            leaves.join(core_flags, "set_id", "left").fillna({"in_core": False}), sets
        )
        totals = cores.groupBy("region").agg(
            F.min("set_id").alias("peer"), F.sum("copies").alias("total")
        )
        cores_with_totals = LookupTable.of(totals).join(cores, ["region"])
        return self._join_tiles(flagged_leaves).union(
            cores_with_totals.selectExpr("set_id", "peer", "total - copies")
        )

    def _leaves(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Split oversized regions while the cost drops enough, and return leaf members with region statistics."""
        leaves = []
        while True:
            region_stats = self._measure(members)
            members_with_stats = region_stats.join(members, ["region"])
            if not region_stats.figures["too_large"]:
                return reduce(DataFrame.unionByName, leaves, members_with_stats)
            children = stage_as_parquet(
                self._split(
                    _with_shingles(members_with_stats.where("chunks > 1"), sets)
                )
            )
            costs = children.groupBy("parent", "parent_cost", "region").agg(
                self._cost()
            )
            totals = costs.groupBy("parent", "parent_cost").agg(
                F.sum("cost").alias("cost")
            )
            improved = LookupTable.of(
                totals.where(f"cost <= {_SHRINK_RATIO_THRESHOLD} * parent_cost").select(
                    "parent"
                )
            )
            leaves.append(
                improved.select(col("parent").alias("region")).join(
                    members_with_stats, ["region"], "anti"
                )
            )
            members = improved.join(children, ["parent"], "semi").select(
                *members.columns
            )

    def _cost(self) -> Column:
        """Estimate a region's cost as its comparison count plus a shuffle overhead of ``task_sets`` per member."""
        return expr(
            f"if(bool_or(home), double(count(*)) * (count_if(home) + {self.task_sets}), 0) AS cost"
        )

    def _measure(self, members: DataFrame) -> LookupTable:
        """Compute the cost and the task-sized member and home chunk counts of regions with candidate pairs."""
        load = f"greatest(size, {self.task_shingles // self.task_sets})"
        region_stats = members.groupBy("region").agg(
            expr(f"ceil(sum({load}) / {self.task_shingles}) AS chunks"),
            expr(
                f"ceil(sum({load}) FILTER (WHERE home) / {self.task_shingles}) AS home_chunks"
            ),
            expr("bool_or(home) AND count(*) > 1 AS has_pairs"),
            self._cost(),
        )
        return LookupTable.of(
            region_stats.where("has_pairs"), too_large="count_if(chunks > 1)"
        )

    def _against_pivots(
        self,
        members: DataFrame,
        func: Callable[[pa.Table, ShingleSets], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Sample pivots from each region's home sets, and call ``func`` on each chunk with its region's pivots."""
        bucket = expr(f"pmod(xxhash64(region, set_id), {self.pivots})")
        pivots = (
            members.where("home")
            .groupBy("region", "chunks", bucket)
            .agg(
                expr("min_by(shingles, (xxhash64(set_id, region), set_id)) AS shingles")
            )
            .selectExpr(
                "region AS of_region",
                "explode(sequence(0L, chunks - 1)) AS of_chunk",
                "shingles",
            )
        )
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_chunk(chunk: pa.Table, pivot_table: pa.Table) -> pa.Table:
            return (
                func(
                    chunk,
                    sorted(_get_shingle_sets(pivot_table), key=np.ndarray.tobytes),
                )
                if len(chunk)
                else empty_table
            )

        chunks = members.withColumn("chunk", expr("pmod(xxhash64(set_id), chunks)"))
        cogrouped = chunks.groupBy("region", "chunk").cogroup(
            pivots.groupBy("of_region", "of_chunk")
        )
        return cogrouped.applyInArrow(process_chunk, schema)

    def _cores(self, members: DataFrame) -> DataFrame:
        """Return the sets within half a radius of their region's most central pivot."""

        def select_core(chunk: pa.Table, pivots: ShingleSets) -> pa.Table:
            medoid_idx = np.argmax(
                np.divide(*compute_pairwise_overlaps(pivots, pivots)).sum(1)
            )
            intersection, union = compute_pairwise_overlaps(
                _get_shingle_sets(chunk), [pivots[medoid_idx]]
            )
            in_core = 200 * (union - intersection) <= (100 - self.percent) * union
            return chunk.select(["region", "set_id", "copies"]).filter(in_core[:, 0])

        return self._against_pivots(
            members, select_core, "region string, set_id bigint, copies bigint"
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Assign the members of each region to its subregions."""

        def assign_subregions(chunk: pa.Table, pivots: ShingleSets) -> pa.Table:
            home_regions, membership = assign_regions(
                _get_shingle_sets(chunk), pivots, self.radius
            )
            rows, subregions = np.nonzero(membership)
            assigned = chunk.select(
                ["region", "set_id", "size", "copies", "cost"]
            ).take(rows)
            is_home = chunk["home"].to_numpy()[rows] & (
                home_regions[rows] == subregions
            )
            return assigned.append_column("part", [subregions]).append_column(
                "home", [is_home]
            )

        base_schema = (
            "region string, set_id bigint, size bigint, copies bigint, cost double"
        )
        assigned = self._against_pivots(
            members, assign_subregions, f"{base_schema}, part bigint, home boolean"
        )
        children = assigned.withColumnsRenamed(
            {"region": "parent", "cost": "parent_cost"}
        )
        return children.withColumn("region", concat_ws(".", "parent", "part"))

    def _join_tiles(self, members: DataFrame) -> DataFrame:
        """Compare each chunk of a region's home sets with each chunk of its members."""
        chunked = members.selectExpr(
            "*",
            "if(home, pmod(xxhash64(set_id), home_chunks), -1) AS own_row",
            "pmod(xxhash64(set_id), chunks) AS own_column",
        )
        tiles_expr = """inline(array_union(
            transform(sequence(0L, home_chunks - 1), i -> named_struct('row', i, 'column', own_column)),
            filter(transform(sequence(0L, chunks - 1), j -> named_struct('row', own_row, 'column', j)),
                   tile -> home)))"""
        role_exprs = (
            "row = own_row AS home",
            "column = own_column AS member",
            "in_core",
        )
        tiled = chunked.selectExpr("*", tiles_expr).selectExpr(
            "region", "row", "column", "set_id", "copies", "shingles", *role_exprs
        )
        return tiled.groupBy("region", "row", "column").applyInArrow(
            lambda tile: self._join_tile(tile),
            "set_id bigint, peer bigint, linked bigint",
        )

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        home_idx, member_idx = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("home", "member")
        )
        pairs = np.hstack(
            [
                np.zeros((2, 0), int),
                *self._search(_get_shingle_sets(tile), home_idx, member_idx),
            ]
        )
        left, right = pairs[:, pairs[0] != pairs[1]]
        peers = ids[label_components(len(ids), left, right)]
        # Core sets have no home region, so their matches outside the core are counted from the other side.
        non_core_matches = (
            np.bincount(right, copies[left], len(ids)) * tile["in_core"].to_numpy()
        )
        match_counts = (
            np.bincount(left, copies[right], len(ids)) + non_core_matches
        ).astype(np.int64)
        result = pa.table({"set_id": ids, "peer": peers, "linked": match_counts})
        return result.filter((peers != ids) | (match_counts > 0))

    def _search(
        self, sets: np.ndarray, home_idx: np.ndarray, member_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matching (home, member) pairs as indices into ``sets``, splitting while the cost drops enough."""

        def estimate_cost(home_idx: np.ndarray, member_idx: np.ndarray) -> int:
            return len(home_idx) and len(member_idx) * (len(home_idx) + self.leaf_sets)

        if not estimate_cost(home_idx, member_idx):
            return
        if len(home_idx) > self.leaf_sets:
            pivots = sets[
                np.random.default_rng(len(home_idx)).permutation(home_idx)[
                    : self.pivots
                ]
            ]
            home_regions, _ = assign_regions(sets[home_idx], pivots, self.radius)
            _, membership = assign_regions(sets[member_idx], pivots, self.radius)
            regions = [
                (home_idx[home_regions == i], member_idx[mask])
                for i, mask in enumerate(membership.T)
            ]
            if sum(
                estimate_cost(*region) for region in regions
            ) <= _SHRINK_RATIO_THRESHOLD * estimate_cost(home_idx, member_idx):
                for region in regions:
                    yield from self._search(sets, *region)
                return
        intersection, union = compute_pairwise_overlaps(
            sets[home_idx], sets[member_idx]
        )
        rows, columns = np.nonzero(100 * intersection >= self.percent * union)
        yield np.stack([home_idx[rows], member_idx[columns]])
