"""Prepare a training corpus: filter by quality, deduplicate, decontaminate, pseudonymise and mix.

Usage: spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT [--work FOLDER]
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm import stages
from hearthmark.session import build_session
from hearthmark.sources.scratch import stage_as_parquet
from hearthmark.sources.tables import get_latest_version, publish, read_table

log = logging.getLogger(__name__)

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("pseudonyms", stages.pseudonymise),
    ("mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = stages.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs


def resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work`` and skip completed stages.

    The first stage without a complete checkpoint is run, along with every stage after it. Use a new
    ``work`` directory if the input changes.
    """
    docs = stages.table(spark, sf_dir, "documents")
    is_complete = True
    for name, stage in STAGES:
        path = f"{work}/{name}"
        is_complete = is_complete and get_latest_version(spark, path) is not None
        docs = (
            read_table(spark, path)
            if is_complete
            else publish(stage(spark, docs, sf_dir), path)
        )
        log.info("Stage %s leaves %d rows", name, docs.count())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="where the mixed stream is published")
    parser.add_argument(
        "--work", help="keep the stages' results here, and resume from those it holds"
    )
    arguments = parser.parse_args()
    logging.basicConfig(level=logging.INFO)
    session = build_session("corpus")
    tables = arguments.tables
    mix = (
        resume(session, tables, arguments.work)
        if arguments.work
        else run(session, tables)
    )
    publish(mix, arguments.output)
