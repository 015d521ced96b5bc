"""Detect benchmark contamination in documents using word-level approximate matching.

An item that allows k edits is split into k + 1 pieces, at least one of which must match exactly
(pigeonhole principle). Only candidate windows around exact piece matches are verified, using Myers'
bit-parallel edit distance ("A fast bit-vector algorithm for approximate string matching", 1999).
Documents are scanned within their partitions and are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from hearthmark.llm.frames import map_texts, with_running_total
from hearthmark.llm.words import (
    TokenizedTexts,
    expand_ranges,
    extend_hashes,
    letters_and_digits,
    iter_text_slices,
)
from hearthmark.operators.joins import LookupTable
from hearthmark.sources.scratch import checkpoint_with_metrics, stage_as_parquet

# Maximum words per lookup key. Longer pieces are indexed by prefix, since any full match also matches it.
_KEY_WORDS = 6
# Slots per piece and minimum size (log2) of the hash prefilter that lets most n-grams skip the lookup.
_SIEVE_SLOTS, _MIN_SIEVE_BITS = 8, 22
_MATCHES_SCHEMA = "matches array<struct<item_id bigint, distance int, item_words int, start int, end int>>"


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best substring match for ``pattern``."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    # Delta bit vectors: vp/vn are vertical +1/-1, hp/hn are horizontal +1/-1, and d0 is diagonal zero.
    vp, vn, distance = mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = ((hn << 1) | ~(d0 | (hp << 1))) & mask
        vn = (hp << 1) & d0 & mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.utf8_lower(texts), letters_and_digits)


def _iter_ngram_hashes(
    hashes: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested n-gram length with the n-gram hashes at every start position."""
    ngram_hashes = hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            ngram_hashes = extend_hashes(ngram_hashes[:-1], hashes[length - 1 :])
        if length in lengths:
            yield length, ngram_hashes


@dataclass(frozen=True)
class PieceIndex:
    """Index of benchmark pieces, sorted by hash, that maps each piece to its item and word offset.

    The word hashes of item ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``.
    """

    item_ids: list[int]
    hashes: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    key_lengths: list[int]
    keys: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, error_percent: int, min_words: int) -> PieceIndex:
        """Index items of at least ``min_words`` words, using k + 1 pieces for an edit budget of k."""
        slices = [batch["text"] for batch in iter_text_slices(items.to_batches())] or [
            pa.array([], pa.string())
        ]
        tokenized = [(words.hashes(), words.counts) for words in map(_tokenize, slices)]
        hashes, word_counts = map(np.concatenate, zip(*tokenized))
        offsets = np.cumsum([0, *word_counts])
        max_edits = word_counts * error_percent // 100
        piece_counts = np.where(word_counts >= max(min_words, 1), max_edits + 1, 0)
        item_idx = np.repeat(np.arange(len(word_counts)), piece_counts)
        piece_idx = expand_ranges(0 * piece_counts, piece_counts)
        starts, ends = (
            idx * word_counts[item_idx] // piece_counts[item_idx]
            for idx in (piece_idx, piece_idx + 1)
        )
        lengths = np.minimum(ends - starts, _KEY_WORDS)
        key_lengths = np.unique(lengths).tolist()
        keys = np.zeros(len(item_idx), np.int64)
        for length, ngram_hashes in _iter_ngram_hashes(hashes, key_lengths):
            keys[lengths == length] = ngram_hashes[
                (offsets[item_idx] + starts)[lengths == length]
            ]
        prefilter = np.zeros(
            1 << max((_SIEVE_SLOTS * len(keys)).bit_length(), _MIN_SIEVE_BITS), bool
        )
        prefilter[keys & (len(prefilter) - 1)] = True
        order = np.argsort(keys)
        item_ids = items["item_id"].to_pylist()
        pieces = keys[order], item_idx[order], starts[order]
        return cls(
            item_ids, hashes, offsets, max_edits, key_lengths, *pieces, prefilter
        )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the best match of every item found within its edit budget."""
        words = _tokenize(texts)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start, end in self._windows(words, hashes):
            pattern = self._item(item).tolist()
            window = hashes[start:end].tolist()
            # Common phrases match pieces of many items, so prune candidates with too little word overlap.
            if (
                sum(map(set(window).__contains__, pattern))
                < len(pattern) - self.budgets[item]
            ):
                continue
            distance, match_end = find_closest_match(pattern, window)
            if distance < best_matches.get((row, item), (self.budgets[item] + 1,))[0]:
                _, length = find_closest_match(pattern[::-1], window[:match_end][::-1])
                best_matches[row, item] = (
                    distance,
                    start + match_end - length,
                    start + match_end - 1,
                )
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), (distance, start, end) in best_matches.items():
            span = int(words.starts[start]), int(words.ends[end])
            matches[row].append(
                (self.item_ids[item], distance, len(self._item(item)), *span)
            )
        return matches

    def _item(self, item: int) -> np.ndarray:
        return self.hashes[self.offsets[item] : self.offsets[item + 1]]

    def _windows(self, words: TokenizedTexts, hashes: np.ndarray) -> list[list[int]]:
        """Return candidate word windows (row, item, start, end) around piece matches, merging overlaps."""
        hits = set()
        for _, ngram_hashes in _iter_ngram_hashes(hashes, self.key_lengths):
            positions = np.flatnonzero(self.sieve[ngram_hashes & (len(self.sieve) - 1)])
            lower_bounds = np.searchsorted(self.keys, ngram_hashes[positions])
            counts = (
                np.searchsorted(self.keys, ngram_hashes[positions], "right")
                - lower_bounds
            )
            pieces = expand_ranges(lower_bounds, counts)
            positions = np.repeat(positions, counts)
            item_starts = positions - self.places[pieces]
            hits.update(
                zip(
                    words.rows[positions].tolist(),
                    self.owners[pieces].tolist(),
                    item_starts.tolist(),
                )
            )
        windows: list[list[int]] = []
        for row, item, item_start in sorted(hits):
            start = max(item_start - self.budgets[item], words.offsets[row])
            end = min(
                item_start + len(self._item(item)) + self.budgets[item],
                words.offsets[row + 1],
            )
            if windows and windows[-1][:2] == [row, item] and start <= windows[-1][3]:
                windows[-1][3] = end
            else:
                windows.append([row, item, start, end])
        return windows


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 25,
    min_words: int = 5,
    shard_bytes: int = 24 << 20,
) -> DataFrame:
    """Return one row per document row and matching item of ``benchmark`` (item_id, text).

    An item matches if inserting, deleting or substituting at most ``error_percent`` percent of its words
    yields a span of the text, ignoring case, punctuation and whitespace. The output columns are
    ``doc_id``, ``item_id``, the minimum edit ``distance``, ``item_words``, and the ``start`` and
    ``end`` (exclusive) character offsets of the first best match.

    Null and empty texts never match. Items shorter than ``min_words`` words are skipped because they
    could match by chance. Duplicate items count once, and other columns are ignored. The benchmark is
    broadcast in shards of about ``shard_bytes``. Each shard's index is roughly three times that size
    and requires one scan of the documents.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    items, stats = checkpoint_with_metrics(
        benchmark.where("text IS NOT NULL")
        .selectExpr("bigint(item_id)", "text", "octet_length(text) + 16 AS bytes")
        .distinct(),
        rows="count(*)",
        bytes="coalesce(sum(bytes), 0)",
    )
    shards = [items]
    if stats["bytes"] > shard_bytes:
        row_key = struct("item_id", "text")
        offsets_df = stage_as_parquet(
            with_running_total(
                items, [], row_key, "bytes", lit(stats["rows"]), "before"
            )
        )
        shard_ids = range(stats["bytes"] // shard_bytes + 1)
        shards = [
            offsets_df.where(f"before DIV {shard_bytes} = {shard_id}")
            for shard_id in shard_ids
        ]
    indexes = (
        PieceIndex.of(shard.toArrow(), error_percent, min_words) for shard in shards
    )
    return reduce(
        DataFrame.unionByName, [_scan_documents(docs, index) for index in indexes]
    )


def _scan_documents(docs: DataFrame, index: PieceIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    doc_matches = map_texts(
        docs.select("doc_id", "text"),
        ["doc_id"],
        _MATCHES_SCHEMA,
        lambda batch: {"matches": broadcast_index.value.search(batch["text"])},
    )
    matches = stage_as_parquet(doc_matches.selectExpr("doc_id", "inline(matches)"))
    broadcast_index.unpersist()
    return matches


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count and best match for each document row."""
    best_match = F.min(struct("distance", "item_id", "start", "end"))
    summary_df = (
        matches.distinct()
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), best_match.alias("closest"))
    )
    return (
        LookupTable.of(summary_df)
        .join(docs.select("doc_id"), ["doc_id"], "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.*",
        )
    )
