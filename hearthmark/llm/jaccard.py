"""Exact similarity self-join of documents by the Jaccard distance of their word shingles.

The join partitions the metric space into Voronoi regions, replicates documents near a boundary, and
recurses (see ``voronoi``). Documents are poor pivots at corpus level: nearly every text is at distance
1 from all of them, so it would be replicated to every region. The top level therefore uses individual
shingles as pivots, which amounts to prefix filtering. A document is nearest to its own shingles, with
ties broken by a fixed order. Documents assigned to the region of its r-th shingle lack the r - 1 earlier
ones, so they are at least (r - 1) / size away, and only the regions of its prefix need to be searched.
Regions that share a document are merged to avoid replicating a shingle set once per shingle. The merged
regions are then partitioned around pivot documents.

One document represents all its duplicates and its *template variants*: sets of the same size that
differ from it only in shingles that occur in no other set. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, struct

from hearthmark.llm.components import connected_components
from hearthmark.llm.frames import join_by_id, map_texts, deduplicate_by_id
from hearthmark.llm.voronoi import RegionJoin
from hearthmark.llm.words import TokenizedTexts, non_blanks
from hearthmark.operators.joins import LookupTable, salted_join
from hearthmark.sources.scratch import stage_as_parquet

# Prefixes are extended so that linked documents must co-occur in one region per this many shingles.
_SHINGLES_PER_COOCCURRENCE = 20


def jaccard_components(
    docs: DataFrame, width: int = 5, join: RegionJoin = RegionJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingles are its sequences
    of ``width`` words, or the whole text if it is shorter. Two documents are linked if their
    intersection is at least ``join.percent`` percent of their union (inclusive). ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts linked documents, including duplicates.

    Texts that are null or contain no words have no links. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the greatest text. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs, "text")
    fingerprints = stage_as_parquet(_fingerprint_sets(docs, width))
    distinct_sets = stage_as_parquet(
        fingerprints.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").cast("bigint").alias("set_id"), count("*").alias("copies"))
    )
    candidates = _find_candidate_sets(docs, distinct_sets, width, join.percent)
    texts = join_by_id(docs, candidates.withColumn("doc_id", col("set_id")))
    sets = stage_as_parquet(
        _compute_lowest_shingles(
            texts, ["set_id", "size", "copies"], width, lambda size: size
        )
    )
    clusters = distinct_sets.join(
        _cluster_sets(sets, join), "set_id", "left"
    ).selectExpr(
        "digest",
        "coalesce(component, set_id) AS component",
        "copies - 1 + coalesce(linked, 0) AS links",
    )
    return (
        LookupTable.of(clusters.where("links > 0"))
        .join(fingerprints, ["digest"], "left")
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
    )


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return TokenizedTexts.of(pc.ascii_lower(batch["text"]), non_blanks).shingle_sets(
        width
    )


def _fingerprint_sets(docs: DataFrame, width: int) -> DataFrame:
    """Compute the size and 128-bit digest of each document's shingle set, for deduplication."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict[str, list]:
        sets = _build_shingle_sets(batch, width)
        return {
            "size": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
        }

    return map_texts(docs, ["doc_id"], "size bigint, digest binary", fingerprint_batch)


def _compute_lowest_shingles(
    docs: DataFrame, keep_cols: list[str], width: int, limit: Callable[[int], int]
) -> DataFrame:
    """Return the ``limit(size)`` lowest shingle hashes of each document."""

    def shingle_batch(batch: pa.RecordBatch) -> dict[str, list]:
        return {
            "shingles": [
                hashes[: limit(len(hashes))]
                for hashes in _build_shingle_sets(batch, width)
            ]
        }

    return map_texts(docs, keep_cols, "shingles array<bigint>", shingle_batch)


def _count_sets_per_shingle(sets: DataFrame) -> DataFrame:
    """Return the ``count`` of sets containing each shingle and their smallest id as ``first``."""
    postings = sets.selectExpr("set_id", "explode(shingles) AS shingle")
    return postings.groupBy("shingle").agg(
        count("*").alias("count"), F.min("set_id").alias("first")
    )


def _find_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets that share enough prefix shingles to possibly have a link, with no false negatives.

    Pivots are ordered by hash here, so no frequency statistics are needed. Most documents in a corpus
    share almost none of their prefix shingles and are pruned at this step.
    """

    def get_prefix_length(size: int) -> int:
        max_match_size = size * 100 // percent
        return (
            size * (100 - percent) // 100
            + max_match_size // _SHINGLES_PER_COOCCURRENCE
            + 1
        )

    prefixes = _compute_lowest_shingles(
        docs, ["doc_id"], width, get_prefix_length
    ).withColumnRenamed("doc_id", "set_id")
    unshared_counts = (
        _count_sets_per_shingle(prefixes)
        .groupBy("first", "count")
        .count()
        .toDF("set_id", "copies", "alone")
    )
    max_missing = f"size * {100 - percent} DIV 100"
    prefix_length = f"least(size, {max_missing} + size * 100 DIV {percent} DIV {_SHINGLES_PER_COOCCURRENCE} + 1)"
    min_overlap = (
        f"least(size DIV {_SHINGLES_PER_COOCCURRENCE} + 1, size - {max_missing})"
    )
    set_stats = distinct_sets.join(unshared_counts, ["set_id", "copies"], "left")
    return set_stats.where(
        f"{prefix_length} - coalesce(alone, 0) >= {min_overlap}"
    ).select("set_id", "size", "copies")


def _windows(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared prefix pivots, the lowest as ``anchor``, and its template variant key ``profile``.

    Pivots are ordered by ascending frequency here, which keeps boilerplate out of the prefixes. Shingles
    with the same count and first set are collapsed into a single ``pivot``.
    """
    shared_shingles = stage_as_parquet(_count_sets_per_shingle(sets).where("count > 1"))
    postings = sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    shingle_groups = (
        salted_join(postings, shared_shingles, ["shingle"], "inner", shared_shingles)
        .groupBy("set_id", "size", "count", "first")
        .agg(expr("count(*) AS run"), expr("bit_xor(xxhash64(shingle)) AS mark"))
    )
    set_window = Window.partitionBy("set_id")
    suffix_length = F.sum("run").over(set_window.orderBy(desc("count"), desc("first")))
    profile = struct(
        "size",
        F.sum("run").over(set_window).alias("shared"),
        bit_xor("mark").over(set_window),
    )
    return (
        shingle_groups.withColumns({"onward": suffix_length, "profile": profile})
        .where(f"100 * onward >= {percent} * size")
        .selectExpr("set_id", "profile", "xxhash64(count, first) AS pivot")
        .withColumn("anchor", F.min("pivot").over(set_window))
    )


def _cluster_sets(sets: DataFrame, join: RegionJoin) -> DataFrame:
    """Return each linked set's ``component`` and its number of ``linked`` documents in other sets."""
    prefixes = stage_as_parquet(_windows(sets, join.percent))
    variants = prefixes.where("pivot = anchor").join(
        sets.select("set_id", "copies"), "set_id"
    )
    representatives = stage_as_parquet(
        variants.groupBy("profile", "anchor").agg(
            F.min("set_id").alias("peer"), F.sum("copies").alias("total")
        )
    )
    merged_regions = connected_components(
        prefixes.selectExpr("pivot AS a", "anchor AS b").where("a != b").distinct()
    )
    assignments = LookupTable.of(merged_regions.toDF("anchor", "region")).join(
        representatives, ["anchor"], "left"
    )
    members = assignments.selectExpr(
        "coalesce(region, anchor) AS region",
        "peer AS set_id",
        "profile.size",
        "total AS copies",
    )
    links = stage_as_parquet(join.links(sets.select("set_id", "shingles"), members))

    components = connected_components(
        links.selectExpr("set_id AS a", "peer AS b")
    ).toDF("peer", "component")
    link_counts = links.groupBy("set_id").sum("linked").toDF("peer", "to_others")
    cluster_lookup = LookupTable.of(
        representatives.join(components, "peer", "left").join(
            link_counts, "peer", "left"
        )
    )
    variants_match = (
        f"100 * profile.shared >= {join.percent} * (2 * profile.size - profile.shared)"
    )
    return (
        cluster_lookup.join(variants, ["profile", "anchor"])
        .selectExpr(
            "set_id",
            "coalesce(component, peer) AS component",
            f"coalesce(to_others, 0) + if({variants_match}, total - copies, 0) AS linked",
        )
        .where("linked > 0")
    )
