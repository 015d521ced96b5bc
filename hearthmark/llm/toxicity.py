"""Detect toxic passages as maximal-scoring segments of word log-odds.

Each word's score is its log-odds ratio between toxic and clean documents, minus a constant penalty
(``toll``). A linear-time scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text
of n words, the expected number of segments scoring above S is about K n exp(-lambda S) (Karlin and
Altschul, 1990). This E-value selects the significant passages, which determine the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    log,
    substring,
    transform,
    when,
)

from hearthmark.llm import words as wording
from hearthmark.llm.frames import (
    highest,
    join_by_id,
    map_texts,
    sample_by_id,
    aggregate_text_counts,
    with_labels,
)
from hearthmark.llm.words import TokenizedTexts
from hearthmark.operators.joins import LookupTable
from hearthmark.sources.scratch import stage_as_parquet

# Approximate stemming: words with the same prefix usually have the same stem, so they share a prior.
_STEM_CHARS = 5
_SKETCH_SIZE, _SKETCH_WIDTH = 7, 5
_SEGMENTS_SCHEMA = (
    "n_words bigint, segments array<struct<start int, end int, score double>>"
)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, end, score), left to right, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positives = np.flatnonzero(scores > 0)
    # Each entry: start, end, prefix sums before and after, index of the last segment with a lower starting sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positives.tolist(),
        prefix_sums[positives].tolist(),
        prefix_sums[positives + 1].tolist(),
    ):
        end, lower_idx = start + 1, len(segments) - 1
        while lower_idx >= 0:
            prev_start, _, prev_low, prev_high, prev_lower_idx = segments[lower_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[lower_idx:]
            lower_idx = prev_lower_idx
        segments.append((start, end, low, high, lower_idx))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.utf8_lower(texts), wording.letters_and_digits)


def _compute_duplicate_weights(labelled_docs: DataFrame) -> DataFrame:
    """Weight each document by its inverse near-duplicate count, so each duplicate cluster counts once.

    The count is estimated as the median document frequency of the document's smallest shingle hashes.
    """

    def compute_sketches(batch: pa.RecordBatch) -> dict[str, list]:
        return {
            "sketch": [
                hashes[:_SKETCH_SIZE]
                for hashes in _tokenize(batch["text"]).shingle_sets(_SKETCH_WIDTH)
            ]
        }

    sketches = stage_as_parquet(
        map_texts(
            labelled_docs, ["doc_id", "label"], "sketch array<bigint>", compute_sketches
        )
    )
    shingles = sketches.selectExpr(
        "doc_id", "label", "explode_outer(sketch) AS shingle"
    )
    shared_shingles = LookupTable.of(
        shingles.groupBy("shingle").count().where("count > 1")
    )
    weight = expr("1 / median(coalesce(count, 1)) AS weight")
    return (
        shared_shingles.join(shingles, ["shingle"], "left")
        .groupBy("doc_id", "label")
        .agg(weight)
    )


def _count_words(docs: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield each word's weighted document frequency in the ``toxic`` and ``clean`` classes."""
    tokens = _tokenize(docs["text"])
    word_doc_pairs, _ = np.unique(
        tokens.ids * np.int64(len(docs)) + tokens.rows, return_counts=True
    )
    word_ids, rows = np.divmod(word_doc_pairs, len(docs))
    weights = docs["weight"].to_numpy()[rows]
    labels = docs["label"].to_numpy()[rows]
    weights_by_class = {"toxic": weights * labels, "clean": weights * (1 - labels)}
    counts = {
        name: np.bincount(word_ids, values).astype(float)
        for name, values in weights_by_class.items()
    }
    yield pa.table({"word": tokens.spellings} | counts)


@dataclass(frozen=True)
class _WordCounts:
    """Toxic and clean counts keyed by sorted word hash, with a trailing zero row for unknown words."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _WordCounts:
        keys = wording.hash_texts(table["word"].combine_chunks())
        order = np.argsort(keys)
        counts = np.stack([table["toxic"].to_numpy(), table["clean"].to_numpy()], 1)
        return cls(keys[order], np.vstack([counts[order], [0, 0]]))

    def find(self, words: pa.Array) -> np.ndarray:
        return self.counts[wording.find_sorted(self.keys, wording.hash_texts(words))]


@dataclass(frozen=True)
class Lexicon:
    """Counts of the words and stems associated with toxicity, used to score words."""

    words: _WordCounts
    stems: _WordCounts
    toxic_share: float
    prior_weight: float
    toll: float

    @classmethod
    def fit(
        cls,
        weighted_docs: DataFrame,
        prior_weight: float,
        word_penalty: float,
        max_words: int,
    ) -> Lexicon:
        """Count words across all of ``weighted_docs`` and keep the most significant words and stems."""
        words = stage_as_parquet(
            aggregate_text_counts(
                weighted_docs, _count_words, "word string", "toxic double, clean double"
            )
        )
        base_rate = words.selectExpr(
            "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5)"
        ).first()[0]
        z_score = expr(
            f"(toxic - (toxic + clean) * {base_rate}D) / sqrt((toxic + clean) * {base_rate * (1 - base_rate)}D)"
        )
        stem = substring("word", 1, _STEM_CHARS)

        def select_top_terms(counts: DataFrame, significance: Column) -> DataFrame:
            return highest(
                stage_as_parquet(counts.where(significance >= 2)),
                significance,
                max_words,
                "word",
            )

        stem_counts = words.groupBy(stem).sum("toxic", "clean").toDF(*words.columns)
        stems = LookupTable.of(
            select_top_terms(stem_counts.where("toxic > 1"), z_score)
        )
        # Keep the individual counts of words with a toxic stem, since they may show that a word is benign.
        stem_scores = stems.select(col("word").alias("stem"), z_score.alias("stem_z"))
        words_with_stems = stem_scores.join(
            words.withColumn("stem", stem), ["stem"], "left"
        )
        top_words = select_top_terms(
            words_with_stems, greatest(when(col("toxic") > 1, z_score), "stem_z")
        )
        return cls(
            _WordCounts.of(top_words.toArrow()),
            _WordCounts.of(stems.table.toArrow()),
            base_rate,
            prior_weight,
            word_penalty,
        )

    def scan(self, texts: pa.Array, excluded_counts: np.ndarray | None = None) -> dict:
        """Return each text's word count and maximal segments, with character offsets.

        ``excluded_counts`` holds each text's contribution to the lexicon, subtracted for leave-one-out scoring.
        """
        tokens = _tokenize(texts)
        stems = pc.utf8_slice_codeunits(tokens.spellings, 0, _STEM_CHARS)
        counts_by_level = self.stems.find(stems), self.words.find(tokens.spellings)
        matched_idx = np.flatnonzero(sum(counts_by_level).any(1)[tokens.ids])
        excluded = (
            0 if excluded_counts is None else excluded_counts[tokens.rows[matched_idx]]
        )
        rate = self.toxic_share
        for level_counts in counts_by_level:
            counts = np.maximum(level_counts[tokens.ids[matched_idx]] - excluded, 0)
            rate = (counts[:, 0] + self.prior_weight * rate) / (
                counts.sum(1) + self.prior_weight
            )
        scores = np.full(len(tokens.ids), -self.toll)
        scores[matched_idx] += _log_odds(rate) - _log_odds(self.toxic_share)

        segments: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.unique(tokens.rows[scores > 0]):
            token_slice = slice(tokens.offsets[row], tokens.offsets[row + 1])
            starts, ends = tokens.starts[token_slice], tokens.ends[token_slice]
            segments[row] = [
                (starts[start], ends[end - 1], score)
                for start, end, score in find_maximal_segments(scores[token_slice])
            ]
        return {"n_words": tokens.counts, "segments": segments}


def _log_odds(rate: np.ndarray | float) -> np.ndarray:
    return np.log(rate) - np.log(np.maximum(1 - rate, 1e-9))


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier combining a lexicon, an extreme-value distribution for clean text, and a logistic link."""

    lexicon: Lexicon
    decay: float
    log_rate: float
    max_e_value: float
    link: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        prior_weight: float = 4.0,
        word_penalty: float = 1.0,
        max_e_value: float = 0.5,
        max_words: int = 500_000,
        max_calibration_rows: int = 100_000,
    ) -> ToxicityModel:
        """Fit on the documents that ``labels`` (doc_id, label) marks as toxic (1) or clean (0).

        Word counts and the extreme-value distribution use all labelled documents. Dirichlet priors with
        a pseudocount of ``prior_weight`` documents shrink each word towards its stem, and each stem
        towards the corpus. The lexicon keeps at most ``max_words`` words and stems, and the few logistic
        coefficients are fitted on a sample of at most ``max_calibration_rows`` documents. Both
        calibrations use leave-one-out scores. With no labels, or only clean ones, every score is low.
        """
        weighted_docs = join_by_id(
            docs.select("doc_id", "text"),
            _compute_duplicate_weights(with_labels(docs, labels)),
        )
        lexicon = Lexicon.fit(weighted_docs, prior_weight, word_penalty, max_words)
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

        def scan_leave_one_out(batch: pa.RecordBatch) -> dict:
            is_toxic = batch["label"].to_numpy()
            return broadcast_lexicon.value.scan(
                batch["text"], np.stack([is_toxic, 1 - is_toxic], 1)
            )

        scanned = stage_as_parquet(
            map_texts(
                weighted_docs,
                ["doc_id", "label", "weight"],
                _SEGMENTS_SCHEMA,
                scan_leave_one_out,
            )
        )
        model = cls(
            lexicon,
            *_fit_extreme_value_distribution(scanned.where("label = 0")),
            max_e_value,
        )
        with_passages = model._passages(sample_by_id(scanned, max_calibration_rows))
        sample = with_passages.select(
            "label", "weight", *_logistic_features()
        ).toArrow()
        is_toxic, weights, *features = (column.to_numpy() for column in sample.columns)
        return replace(
            model,
            link=_fit_logistic_regression(np.stack(features, 1), is_toxic, weights),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and the significant ``passages`` for each row of ``docs``.

        A passage spans the character range [``start``, ``end``). Its ``e_value`` is the expected number of
        passages scoring at least as high in a clean text of the same length. Scoring uses only ``text``,
        without truncation. Null and empty texts get no passages and the lowest score.
        """
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(self.lexicon)
        scanned = map_texts(
            docs.select("doc_id", "text"),
            ["doc_id"],
            _SEGMENTS_SCHEMA,
            lambda batch: broadcast_lexicon.value.scan(batch["text"]),
        )
        logit = sum(
            coef * feature for coef, feature in zip(self.link, _logistic_features())
        )
        return self._passages(scanned).select(
            "doc_id", (1 / (1 + exp(-logit))).alias("score"), "passages"
        )

    def _passages(self, scanned: DataFrame) -> DataFrame:
        def add_significance(segment: Column) -> Column:
            log_e_value = self.log_rate + log("n_words") - self.decay * segment.score
            surprise = math.log(self.max_e_value) - log_e_value
            return segment.withField("e_value", exp(log_e_value)).withField(
                "surprise", surprise
            )

        significant = F.filter(
            transform("segments", add_significance),
            lambda passage: passage.surprise > 0,
        )
        return scanned.withColumn("passages", significant)


def _logistic_features() -> list[Column]:
    """Return the regression features: an intercept, the passages' sum statistic and a damped passage count."""
    return [
        expr("1D AS constant"),
        expr(
            "log1p(aggregate(passages, 0D, (total, p) -> total + p.surprise)) AS strength"
        ),
        expr(
            "log1p(aggregate(passages, 0D, (total, p) -> total + log1p(p.surprise))) AS breadth"
        ),
    ]


def _fit_extreme_value_distribution(clean_docs: DataFrame) -> tuple[float, float]:
    """Estimate lambda and log K by maximum likelihood from the segments of clean documents.

    Ten pseudo-observations at lambda 1, the theoretical value for log-odds, stabilize the fit when labels
    are scarce. Segment scores are capped at 10 because some clean labels are wrong.
    """
    word_count, segment_count, total_score = clean_docs.selectExpr(
        "coalesce(sum(weight * n_words), 0)",
        "coalesce(sum(weight * size(segments)), 0)",
        "coalesce(sum(weight * aggregate(segments, 0D, (total, s) -> total + least(s.score, 10))), 0)",
    ).first()
    return (segment_count + 10) / (total_score + 10), math.log(
        (segment_count + 1) / (word_count + 100)
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic coefficients under a weak prior, constraining all but the intercept to be non-negative."""
    prior = np.array([-2.0, *np.ones(features.shape[1] - 1)])
    curvatures = weights @ features**2 / 4 + 1
    coefs = prior.copy()
    for _ in range(300):
        for i, curvature in enumerate(curvatures):
            errors = weights * (0.5 + 0.5 * np.tanh(features @ coefs / 2) - labels)
            updated = (
                coefs[i] - (errors @ features[:, i] + coefs[i] - prior[i]) / curvature
            )
            coefs[i] = max(updated, 0) if i else updated
    return tuple(coefs.tolist())
