"""Corpus preparation stages. Each takes the documents and the folder containing the other tables.

Every stage processes full texts and returns empty output for empty input. All but the last pass
every column through, regardless of its name, and depend only on ``doc_id`` and ``text``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm.decontamination import find_benchmark_matches
from hearthmark.llm.frames import join_by_id, quote_columns, deduplicate_by_id
from hearthmark.llm.jaccard import jaccard_components
from hearthmark.llm.mixing import Mixture, assign_cyclic_weights
from hearthmark.llm.pseudonyms import Pseudonymiser
from hearthmark.llm.quality import QualityModel
from hearthmark.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.hearthmark.pseudonymSecret"
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
_DEMO_SECRET = "for trial runs only"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from ``folder``."""
    return read_table(spark, table_path(folder, name))


def create_pseudonymiser(spark: SparkSession) -> Pseudonymiser:
    """Create a pseudonymiser from the session's secret. If unset, warn and use the public demo secret."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", SECRET_CONF_KEY
        )
    return Pseudonymiser(secret or _DEMO_SECRET)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter rows with a classifier trained on ``labels.quality``; null and blank texts are dropped."""
    labels = table(spark, folder, "labels").selectExpr("doc_id", "quality AS label")
    return QualityModel.fit(docs, labels).accepted(docs, MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster.

    Texts without words are kept. Rows with a null ID are dropped and the rest are deduplicated by ID.
    """
    other_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    unique_docs = deduplicate_by_id(docs, "text", *other_cols)
    duplicate_ids = (
        jaccard_components(unique_docs).where("doc_id != component_id").select("doc_id")
    )
    return join_by_id(unique_docs, duplicate_ids, "anti").select(
        *quote_columns(*docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or has any text that matches a ``benchmark`` item."""
    leaked_ids = (
        find_benchmark_matches(docs, table(spark, folder, "benchmark"))
        .select("doc_id")
        .distinct()
    )
    return join_by_id(docs.where("doc_id IS NOT NULL"), leaked_ids, "anti").select(
        *quote_columns(*docs.columns)
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII in every text with pseudonyms, preserving all rows and text lengths."""
    return create_pseudonymiser(spark).rewrite(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Build the training stream of text segments, to be read in ``slot`` and ``position`` order.

    Null is treated as a separate source. Rows with a null ID or no words produce no segments, rows are
    deduplicated by ID, and extra columns other than ``source`` are dropped.
    """
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).texts()
