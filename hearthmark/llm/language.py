"""Language identification using word frequencies, with backoff to shorter and shorter character n-grams.

An in-vocabulary word's cost in each language is its negative log frequency. An out-of-vocabulary word
uses the mean cost of its longest known n-grams. The predicted language is the one with the lowest
total cost (Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from hearthmark.llm import words as wording
from hearthmark.llm.frames import map_texts, aggregate_text_counts
from hearthmark.llm.words import TokenizedTexts
from hearthmark.operators.joins import LookupTable
from hearthmark.sources.scratch import stage_as_parquet

UNDETERMINED = "und"
# Features are grouped by n-gram length; this sentinel length marks whole-word features.
_WHOLE_WORD = 0
# A feature missing from a language costs this much more than the highest known cost for its length.
_MISSING_FEATURE_PENALTY = 2.0


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.utf8_lower(texts), wording.letters)


def _iter_char_ngrams(
    words: pa.Array, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, word indices, hashes) per n-gram length. Words are padded with a space on each side."""
    codes = wording.code_points(
        "".join(f" {word} " for word in words.to_pylist())
    ).astype(np.int64)
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    hashes = np.ones(len(codes) + 1, np.int64)
    for length in range(1, max_length + 1):
        hashes = wording.extend_hashes(hashes[:-1], codes[length - 1 :])
        within_word = (
            word_ids[: len(hashes)] == word_ids[length - 1 :]
            if length > 1
            else codes != ord(" ")
        )
        yield length, word_ids[length - 1 :][within_word], hashes[within_word]


def _count_words(docs: pa.RecordBatch) -> Iterator[pa.Table]:
    words = _tokenize(docs["text"])
    languages = docs["lang"].dictionary_encode()
    pair_keys = (
        words.ids * np.int64(len(docs)) + languages.indices.to_numpy()[words.rows]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    text = words.spellings.take(pair_keys // len(docs))
    lang = languages.dictionary.take(pair_keys % len(docs))
    yield pa.table({"lang": lang, "text": text, "n": counts})


def _count_features(docs: DataFrame, max_length: int) -> DataFrame:
    """Count word and n-gram occurrences per language. N-grams are extracted once per distinct word."""

    def count_features(words: pa.RecordBatch) -> Iterator[pa.Table]:
        word_features = (
            _WHOLE_WORD,
            np.arange(len(words)),
            wording.hash_texts(words["text"]),
        )
        for length, word_ids, keys in (
            word_features,
            *_iter_char_ngrams(words["text"], max_length),
        ):
            lengths = np.full(len(keys), length, np.int32)
            lang = words["lang"].take(word_ids)
            counts = words["n"].take(word_ids)
            yield pa.table({"lang": lang, "length": lengths, "key": keys, "n": counts})

    word_counts = aggregate_text_counts(
        docs, _count_words, "lang string, text string", "n bigint"
    )
    return aggregate_text_counts(
        word_counts, count_features, "lang string, length int, key bigint", "n bigint"
    )


def _select_top_features(features: DataFrame, max_per_group: int) -> DataFrame:
    """Return up to ``max_per_group`` of the most frequent features per language and length, with their cost.

    The cutoff falls between frequency buckets, so it can be read from a histogram without sorting features.
    """
    bucketed = features.withColumn("band", expr("floor(8 * log2(n))"))
    histogram = bucketed.groupBy("lang", "length", "band").agg(
        count("*").alias("size"), F.sum("n").alias("n")
    )
    top_buckets = histogram.selectExpr(
        "lang",
        "length",
        "band",
        "sum(n) OVER (PARTITION BY lang, length) AS total",
        "sum(size) OVER (PARTITION BY lang, length ORDER BY band DESC) AS reached",
    ).where(f"reached <= {max_per_group}")
    top_features = LookupTable.of(top_buckets).join(
        bucketed, ["lang", "length", "band"]
    )
    return top_features.selectExpr("key", "lang", "length", "-ln(n / total) AS cost")


@dataclass(frozen=True)
class LanguageModel:
    """Sorted feature hashes, each with a language and its cost saving relative to a missing feature."""

    languages: list[str]
    longest_ngram: int
    keys: np.ndarray
    language_nos: np.ndarray
    savings: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, longest_ngram: int = 5, max_features: int = 1_000_000
    ) -> LanguageModel:
        """Fit the model on word and n-gram counts, ignoring rows with a null ``text`` or ``lang``.

        Keeps at most ``max_features`` of the most frequent features, split evenly across languages and
        lengths, to bound the data collected and broadcast. Input rows are not deduplicated.
        """
        labelled = docs.select("lang", "text").dropna()
        language_counts = (
            labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
        )
        languages = [row.lang for row in language_counts.limit(max_features).collect()]
        max_per_group = max_features // max(len(languages), 1) // (longest_ngram + 1)
        if not max_per_group:
            raise ValueError(
                f"{max_features} features are too few for {len(languages)} languages"
            )
        counts = stage_as_parquet(_count_features(labelled, longest_ngram))
        table = (
            _select_top_features(counts, max_per_group)
            .toArrow()
            .sort_by([("key", "ascending"), ("lang", "ascending")])
        )
        lengths = table["length"].to_numpy()
        costs = table["cost"].to_numpy()
        max_costs = np.zeros(longest_ngram + 1)
        np.maximum.at(max_costs, lengths, costs)
        language_ids = pc.index_in(
            table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        savings = max_costs[lengths] + _MISSING_FEATURE_PENALTY - costs
        return cls(
            languages, longest_ngram, table["key"].to_numpy(), language_ids, savings
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` in [0, 1] for each row of ``docs``.

        Predictions use only ``text``, untruncated. The result is ``und`` with score 0 if the text is null
        or has no letters, or if the model has no languages. Ties go to the language with most documents.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs.select("doc_id", "text"),
            ["doc_id"],
            "lang_pred string, score double",
            lambda batch: broadcast_model.value.identify(batch["text"]),
        )

    def identify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the predicted language and confidence for each text in a batch."""
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        words = _tokenize(texts)
        word_savings = self._word_savings(words.spellings)
        totals = np.stack(
            [
                np.bincount(words.rows, savings[words.ids], len(texts))
                for savings in word_savings.T
            ],
            1,
        )
        # Words in a text are not independent, so scale the totals by the square root of the word count.
        logits = totals / np.sqrt(np.maximum(words.counts, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(1, keepdims=True)).sum(1)
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return {
            "lang_pred": np.where(
                has_letters,
                np.array(self.languages, object)[totals.argmax(1)],
                UNDETERMINED,
            ),
            "score": np.where(has_letters, confidence, 0),
        }

    def _word_savings(self, words: pa.Array) -> np.ndarray:
        """Return savings per word and language. Out-of-vocabulary words use their longest known n-grams."""
        num_words = len(words)
        savings, is_scored = self._mean_savings(
            np.arange(num_words), wording.hash_texts(words), num_words
        )
        oov_ids = np.flatnonzero(~is_scored)
        for _, oov_positions, keys in reversed(
            list(_iter_char_ngrams(words.take(oov_ids), self.longest_ngram))
        ):
            pending = ~is_scored[oov_ids[oov_positions]]
            ngram_savings, has_match = self._mean_savings(
                oov_ids[oov_positions[pending]], keys[pending], num_words
            )
            savings += ngram_savings
            is_scored |= has_match
        return savings

    def _mean_savings(
        self, word_ids: np.ndarray, keys: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean savings of each word's known features, and a mask of the words that have any."""
        unique_keys, positions = np.unique(keys, return_inverse=True)
        starts = np.searchsorted(self.keys, unique_keys)
        entry_counts = (np.searchsorted(self.keys, unique_keys, "right") - starts)[
            positions
        ]
        entries = wording.expand_ranges(starts[positions], entry_counts)
        num_langs = len(self.languages)
        flat_indices = (
            np.repeat(word_ids, entry_counts) * num_langs + self.language_nos[entries]
        )
        sums = np.bincount(
            flat_indices, self.savings[entries], num_words * num_langs
        ).reshape(num_words, num_langs)
        match_counts = np.bincount(word_ids[entry_counts > 0], minlength=num_words)
        return sums / np.maximum(match_counts, 1)[:, None], match_counts > 0
