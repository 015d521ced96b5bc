"""Predefined queries that apply each corpus operator to a full table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, size

from hearthmark.llm import decontamination, jaccard
from hearthmark.llm.language import LanguageModel
from hearthmark.llm.mixing import Mixture, assign_cyclic_weights
from hearthmark.llm.quality import QualityModel
from hearthmark.llm.stages import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    create_pseudonymiser,
    table,
)
from hearthmark.llm.token_counts import TokenCounter
from hearthmark.llm.top_products import TopKInnerProductSearch
from hearthmark.llm.toxicity import ToxicityModel


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return (
        table(spark, folder, "labels")
        .where(~_in_fold(5, 0))
        .selectExpr("doc_id", f"{label_col} AS label")
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", predicted, *extra_cols
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = table(spark, folder, "documents")
    held_out = _in_fold(4, 2)
    predictions = LanguageModel.fit(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens before and after pseudonymisation, and report the re-encoding cost."""
    edits = create_pseudonymiser(spark).outcome(col("text"))["spans"]
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", edits.alias("edits")
    )
    return (
        TokenCounter.load(spark)
        .apply_edits(docs)
        .selectExpr(
            "doc_id",
            "tokens_before AS n_tokens",
            "n_edits",
            "n_tokens AS edited_tokens",
            "reencoded_chars",
        )
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages; ``held_out`` labels (20%) are not used."""
    docs = table(spark, folder, "documents")
    model = ToxicityModel.fit(docs, _load_training_labels(spark, folder, "toxic"))
    return _select_predictions(model.score(docs), 0.5, "passages")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th ID, quantising components to 1/64."""
    vectors = (
        table(spark, folder, "embeddings")
        .where("forall(embedding, x -> abs(x) < double('inf'))")
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS vector"
        )
    )
    return TopKInnerProductSearch(k=20).search(
        vectors.where("vec_id % 20 = 0"), vectors
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree at 75% Jaccard similarity of 5-word shingles."""
    return jaccard.jaccard_components(table(spark, folder, "documents"))


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with the replaced spans."""
    result = create_pseudonymiser(spark).outcome(col("text"))
    pseudonymised = table(spark, folder, "documents").select(
        "doc_id", inline(array(result))
    )
    return pseudonymised.withColumn("n_replaced", size("spans"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality; ``held_out`` labels (20%) are not used."""
    docs = table(spark, folder, "documents")
    model = QualityModel.fit(docs, _load_training_labels(spark, folder, "quality"))
    return _select_predictions(model.score(docs), MIN_QUALITY)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a mixture of 150% of the corpus, capped at two epochs."""
    docs = table(spark, folder, "documents")
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item with at most 25% of its words edited."""
    docs = table(spark, folder, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, table(spark, folder, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)
