"""Exact top-k inner product search using norm buckets (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).

Vectors are sorted by norm into shards, and within a task into buckets. The shard with the largest norms
gives each query a score threshold. Dividing it by the query's norm and a bucket's maximum norm gives a
local cosine threshold. Above 1, the bucket is skipped. If it is high, coordinate-based pruning applies;
otherwise only norm-based pruning does. Inner products of the remaining candidates are computed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from hearthmark.llm.frames import stored
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ranking import with_row_number
from hearthmark.sources.scratch import stage_as_parquet
from hearthmark.sources.shipping import distribute_package

# Bounds are relaxed by this tolerance so that rounding errors cannot prune a valid result or a tie.
_EPSILON = 1e-6
# Below this local threshold the coordinate ranges are too wide to be worth testing.
_COORDINATE_COSINE = 0.7
_FOCUS_COORDINATES = 3
# If more than this fraction of a bucket's pairs are candidates, a dense matmul is cheaper than gathering them.
_SPARSE_THRESHOLD = 0.02
_INT64 = np.iinfo(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    mask = np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), _EPSILON)


def build_candidate_mask(
    queries: np.ndarray, bucket: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the (query, bucket vector) pairs whose product may reach the query's threshold."""
    query_norms = _compute_norms(queries)
    norms = _compute_norms(bucket)
    min_norms = thresholds / query_norms * (1 - _EPSILON)
    mask = norms >= min_norms[:, None]
    min_cosines = min_norms / norms.max()
    prunable = np.flatnonzero((min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1))
    directions = queries[prunable] / query_norms[prunable, None]
    max_angles = np.arccos(min_cosines[prunable])
    coordinates = (bucket / norms[:, None]).T
    for focus_dims in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
        # Triangle inequality: two vectors' angles to an axis differ by at most the angle between them.
        angles = np.arccos(
            np.clip(directions[np.arange(len(prunable)), focus_dims], -1, 1)
        )
        low, high = (
            np.cos(np.clip(angles + delta, 0, np.pi))[:, None]
            for delta in (max_angles, -max_angles)
        )
        mask[prunable] &= (coordinates[focus_dims] >= low - _EPSILON) & (
            coordinates[focus_dims] <= high + _EPSILON
        )
    return mask


def _verify_candidates(
    queries: np.ndarray, bucket: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, bucket indices and exact products for pairs that may enter the top ``k``."""
    mask = build_candidate_mask(queries, bucket, thresholds)
    # Doubles represent integers exactly up to 2**53; fall back to Python integers for larger products.
    dtype = (
        float
        if _compute_norms(queries).max() * _compute_norms(bucket).max() < 2**52
        else object
    )
    queries = queries.astype(dtype)
    bucket = bucket.astype(dtype)
    if dtype is float and np.count_nonzero(mask) <= _SPARSE_THRESHOLD * mask.size:
        rows, columns = np.nonzero(mask)
        return (
            rows,
            columns,
            np.einsum("ij,ij->i", queries[rows], bucket[columns]).astype(np.int64),
        )
    active = np.flatnonzero(mask.any(1))
    products = queries[active] @ bucket.T
    min_scores = thresholds[active]
    if dtype is object:
        products = np.clip(products, _INT64.min, _INT64.max)
        min_scores = np.full(len(active), -np.inf)
    elif len(bucket) > k and np.isinf(min_scores).any():
        min_scores = np.maximum(
            min_scores, np.partition(products, -k - 1, axis=1)[:, -k - 1]
        )
    rows, columns = np.nonzero(mask[active] & (products >= min_scores[:, None]))
    return active[rows], columns, products[rows, columns].astype(np.int64)


@dataclass(frozen=True)
class TopKInnerProductSearch:
    """Finds each query's ``k`` largest inner products.

    A task holds ``shard_rows`` vectors and about ``block_rows`` queries, and processes both in batches of
    ``bucket_rows``. Each side is replicated per partition of the other, so square tiles minimise shuffle.
    """

    k: int = 20
    shard_rows: int = 16_384
    bucket_rows: int = 1_024
    block_rows: int = 16_384

    def search(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return (query_id, rank, vec_id, score) from two tables of ``vec_id`` and an integer ``vector``.

        Self-matches (equal IDs) are excluded. Ranks start at 1, ties go to the smaller ``vec_id``, and
        a query returns all vectors if there are fewer than ``k``. Rows with a null ID, vector or
        component are dropped, and rows are deduplicated by ID, keeping the greatest vector.
        Shorter vectors are zero-padded. Scores saturate at the 64-bit limits. Other columns are ignored.
        """
        distribute_package(vectors.sparkSession)
        ranked = with_row_number(
            _prepare_vectors(vectors), [], [desc("length"), "vec_id"], "place", start=0
        )
        shards, num_vectors = stored(
            ranked.selectExpr(
                "vec_id", "vector", "length", f"place DIV {self.shard_rows} AS shard"
            )
        )
        query_df, num_queries = stored(_prepare_vectors(queries))
        parallelism = query_df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            -(-num_queries // self.block_rows),
            min(num_queries // self.bucket_rows + 1, parallelism),
        )
        query_df = query_df.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(num_blocks))
        )

        first_tiles = query_df.select(
            "block", lit(0).cast("bigint").alias("shard")
        ).distinct()
        matches = self._search_tiles(
            query_df.withColumn("to_beat", lit(-np.inf)), shards, first_tiles
        )
        if num_vectors > self.shard_rows:
            matches = stage_as_parquet(matches)
            kth_score = expr(
                f"if(count(*) = {self.k}, double(min(score)), NULL) AS to_beat"
            )
            thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
            query_df = stage_as_parquet(
                query_df.join(thresholds, "vec_id", "left").fillna({"to_beat": -np.inf})
            )
            tiles = _find_candidate_tiles(
                query_df, shards, last_shard=(num_vectors - 1) // self.shard_rows
            )
            matches = matches.unionByName(self._search_tiles(query_df, shards, tiles))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            f"rank <= {self.k}"
        )

    def _search_tiles(
        self, queries: DataFrame, shards: DataFrame, tiles: DataFrame
    ) -> DataFrame:
        """Return each query's top matches within each tile, a (query block, shard) pair."""
        tile_lookup = LookupTable.of(tiles)
        blocks = tile_lookup.join(queries, ["block"]).groupBy("block", "shard")
        renamed_lookup = tile_lookup.select(
            col("block").alias("of_block"), col("shard").alias("of_shard")
        )
        replicated_shards = renamed_lookup.join(
            shards.withColumnRenamed("shard", "of_shard"), ["of_shard"]
        )
        return blocks.cogroup(
            replicated_shards.groupBy("of_block", "of_shard")
        ).applyInArrow(
            lambda block, shard: self._search_tile(block, shard),
            "query_id bigint, vec_id bigint, score bigint",
        )

    def _search_tile(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
        dimensions = max(
            pc.max(pc.list_value_length(side["vector"])).as_py() or 1
            for side in (block, shard)
        )
        vectors = _to_matrix(shard["vector"], dimensions)
        vector_ids = shard["vec_id"].to_numpy()
        offsets = range(0, max(len(block), 1), self.bucket_rows)
        batches = (block.slice(offset, self.bucket_rows) for offset in offsets)
        return pa.concat_tables(
            self._search_buckets(batch, vectors, vector_ids) for batch in batches
        )

    def _search_buckets(
        self, block: pa.Table, vectors: np.ndarray, vector_ids: np.ndarray
    ) -> pa.Table:
        """Scan buckets in descending norm order, raising each query's threshold to its k-th best score."""
        queries = _to_matrix(block["vector"], vectors.shape[1])
        query_ids = block["vec_id"].to_numpy()
        thresholds = block["to_beat"].to_numpy().copy()
        top_k = np.zeros((3, 0), np.int64)
        query_norms = _compute_norms(queries)
        norms = _compute_norms(vectors)
        for offset in range(0, len(vectors), self.bucket_rows):
            active = np.flatnonzero(
                query_norms * norms[offset] >= thresholds * (1 - _EPSILON)
            )
            if not len(active):
                break
            bucket = vectors[offset : offset + self.bucket_rows]
            rows, columns, scores = _verify_candidates(
                queries[active], bucket, thresholds[active], self.k
            )
            rows = active[rows]
            ids = vector_ids[offset + columns]
            top_k = np.hstack(
                [top_k, np.stack([rows, ids, scores])[:, ids != query_ids[rows]]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
            full_queries, _, kth_scores = top_k[:, ranks == self.k]
            thresholds[full_queries] = np.maximum(thresholds[full_queries], kth_scores)
            top_k = top_k[:, ranks <= self.k]
        return pa.table(
            {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.selectExpr(
        "bigint(vec_id)", "CAST(vector AS array<bigint>)"
    ).where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated = valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn(
        "length",
        expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
    )


def _find_candidate_tiles(
    queries: DataFrame, shards: DataFrame, last_shard: int
) -> DataFrame:
    """Return the tiles after the first shard whose maximum norm could meet at least one query's threshold."""
    min_norm = expr(
        f"min(coalesce(try_divide(to_beat, length), 0)) * {1 - _EPSILON}D AS needed"
    )
    tiles = (
        queries.groupBy("block")
        .agg(min_norm)
        .selectExpr("*", f"explode(sequence(1L, {last_shard})) AS shard")
    )
    max_norms = LookupTable.of(
        shards.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    return (
        max_norms.join(tiles, ["shard"])
        .where("longest >= needed")
        .select("block", "shard")
    )
