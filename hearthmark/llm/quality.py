"""A quality classifier based on random-indexing word vectors.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus (Sahlgren, "An introduction to random indexing",
2005). Documents are embedded by mean-pooling their word vectors and classified with a small MLP.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from hearthmark.llm import words as wording
from hearthmark.llm.frames import (
    highest,
    join_by_id,
    map_batches,
    map_texts,
    sample_by_id,
    aggregate_text_counts,
    with_labels,
)
from hearthmark.llm.network import MLPClassifier
from hearthmark.llm.words import TokenizedTexts
from hearthmark.sources.scratch import stage_as_parquet

# Out-of-vocabulary words are bucketed by word shape: these predicates plus their length.
_SHAPE_PREDICATES = (
    pc.utf8_is_alnum,
    pc.utf8_is_alpha,
    pc.utf8_is_lower,
    pc.utf8_is_upper,
)
_LENGTH_BUCKET_BOUNDS = (3, 6, 12, 24)
_NUM_SHAPES = 2 ** len(_SHAPE_PREDICATES) * (len(_LENGTH_BUCKET_BOUNDS) + 1)
_INDEX_SIGNS = (1, -1, 1, -1)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts, wording.words_and_symbols)


def _count_words(docs: pa.RecordBatch) -> Iterator[pa.Table]:
    words = _tokenize(docs["text"])
    yield pa.table({"word": words.spellings, "n": np.bincount(words.ids)})


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to term IDs: the most frequent words, then word shapes, then one ID for repeats."""

    spellings: pa.Array

    @classmethod
    def fit(cls, texts: DataFrame, vocab_size: int) -> Vocabulary:
        """Build a vocabulary of the ``vocab_size`` most frequent words and symbol sequences."""
        counts = aggregate_text_counts(texts, _count_words, "word string", "n bigint")
        candidates = stage_as_parquet(
            counts.where(length("word") < _LENGTH_BUCKET_BOUNDS[-1])
        )
        top_words = highest(candidates, col("n"), vocab_size, "word")
        return cls(top_words.toArrow()["word"].combine_chunks())

    @property
    def term_count(self) -> int:
        """The number of distinct term IDs."""
        return len(self.spellings) + _NUM_SHAPES + 1

    def terms(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's term ID. A word equal to either of the previous two gets the repeat ID."""
        shape_ids = np.digitize(
            pc.utf8_length(words.spellings).to_numpy(), _LENGTH_BUCKET_BOUNDS
        )
        for predicate in _SHAPE_PREDICATES:
            shape_ids = 2 * shape_ids + predicate(words.spellings).to_numpy(
                zero_copy_only=False
            )
        vocab_ids = (
            pc.index_in(words.spellings, self.spellings).fill_null(-1).to_numpy()
        )
        term_ids = np.where(vocab_ids >= 0, vocab_ids, len(self.spellings) + shape_ids)[
            words.ids
        ]
        for lag in (1, 2):
            is_repeat = (words.ids[lag:] == words.ids[:-lag]) & (
                words.rows[lag:] == words.rows[:-lag]
            )
            term_ids[lag:][is_repeat] = self.term_count - 1
        return term_ids


@dataclass(frozen=True)
class WordVectors:
    """Term embeddings: the sum of each term's L2-normalised index and context vectors."""

    vocabulary: Vocabulary
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocab_size: int = 4096,
        dimensions: int = 128,
        seed: int = 42,
    ) -> WordVectors:
        """Fit embeddings by summing the index vectors of each term's two neighbours over every ``text``.

        ``vocab_size`` and ``dimensions`` bound the amount of data collected to the driver.
        """
        texts = docs.select("text")
        vocabulary = Vocabulary.fit(texts, vocab_size)
        shape = (vocabulary.term_count, dimensions)
        rng = np.random.default_rng(seed)
        nonzero_dims = rng.random(shape).argsort(1)[:, : len(_INDEX_SIGNS)].T.copy()

        def accumulate_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape[0] * shape[1], np.int64)
            for batch in wording.iter_text_slices(batches):
                words = _tokenize(batch["text"])
                term_ids = vocabulary.terms(words)
                same_doc = words.rows[1:] == words.rows[:-1]
                bigrams = np.stack([term_ids[:-1][same_doc], term_ids[1:][same_doc]])
                row_offsets = bigrams.ravel() * dimensions
                neighbours = bigrams[::-1].ravel()
                for sign, dims in zip(_INDEX_SIGNS, nonzero_dims):
                    np.add.at(sums, row_offsets + dims[neighbours], sign)
            cells = np.flatnonzero(sums)
            yield pa.record_batch({"cell": cells, "n": sums[cells]})

        cell_sums = (
            map_batches(texts, accumulate_contexts, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        context_vectors = np.zeros(shape)
        index_vectors = np.zeros(shape)
        context_vectors.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
        index_vectors[np.arange(shape[0]), nonzero_dims] = np.array(_INDEX_SIGNS)[
            :, None
        ]
        normalised = (
            x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
            for x in (index_vectors, context_vectors)
        )
        return cls(vocabulary, sum(normalised).astype(np.float32))

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, or a zero vector if it has no words."""
        words = _tokenize(texts)
        term_ids = self.vocabulary.terms(words)
        means = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        for row in np.flatnonzero(words.counts):
            counts = np.bincount(term_ids[words.offsets[row] : words.offsets[row + 1]])
            present_ids = np.flatnonzero(counts > 0)
            means[row] = (counts[present_ids] / counts.sum()).astype(
                np.float32
            ) @ self.vectors[present_ids]
        return means


@dataclass(frozen=True)
class QualityModel:
    """Scores document quality with an MLP over mean-pooled word vectors."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 30_000,
        units: int = 32,
        steps: int = 3_000,
        seed: int = 42,
    ) -> QualityModel:
        """Fit word vectors on all texts and train the classifier on ``labels`` (doc_id, label).

        The classifier is trained on a deterministic sample of at most ``sample_rows`` labelled documents.
        If there are no labels, every text that has words scores 0.5.
        """
        vectors = WordVectors.fit(docs, seed=seed)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
        labelled = stage_as_parquet(
            with_labels(docs, labels).select("doc_id", "label").distinct()
        )
        embeddings = map_texts(
            join_by_id(
                docs.select("doc_id", "text"), sample_by_id(labelled, sample_rows, seed)
            ),
            ["doc_id", "label"],
            "vector array<float>",
            lambda batch: {
                "vector": list(broadcast_vectors.value.pooled(batch["text"]))
            },
        )
        deduplicated = embeddings.groupBy("doc_id", "label").agg(
            F.max("vector").alias("vector")
        )
        sample = (
            deduplicated.withColumn("draw", xxhash64("doc_id"))
            .toArrow()
            .sort_by("draw")
        )
        features = (
            pc.list_flatten(sample["vector"])
            .to_numpy()
            .reshape(-1, vectors.vectors.shape[1])
        )
        return cls(
            vectors,
            MLPClassifier.fit(features, sample["label"].to_numpy(), units, steps, seed),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Null, empty and blank texts score 0."""
        embeddings = self.vectors.pooled(texts)
        return np.where(embeddings.any(1), self.network.probabilities(embeddings), 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the quality ``score`` of the full ``text`` for each row of ``docs``."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs.select("doc_id", "text"),
            ["doc_id"],
            "score double",
            lambda batch: {"score": broadcast_model.value.probabilities(batch["text"])},
        )

    def accepted(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, with all columns unchanged."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in wording.iter_text_slices(batches):
                yield batch.filter(
                    broadcast_model.value.probabilities(batch["text"]) >= min_score
                )

        # Spark parses dots in column names as nested fields, so alias all columns but text by position.
        renamed = docs.toDF(
            *(name if name == "text" else str(i) for i, name in enumerate(docs.columns))
        )
        return map_batches(renamed, filter_batches, renamed.schema).toDF(*docs.columns)
