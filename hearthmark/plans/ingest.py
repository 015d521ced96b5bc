"""Ingestion job that loads scraped CSV files into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthmark.sources import csv_exports
from hearthmark.sources.scratch import stage_as_parquet
from hearthmark.sources.tables import publish_all

_RECORDS_PER_FILE = 2**32


def _publish_ingest_tables(
    records: DataFrame, raw_df: DataFrame, output: str
) -> DataFrame:
    tables = {
        "raw_listings": raw_df,
        "broken_records": csv_exports.broken_records(records),
    }
    return publish_all(tables, output)["raw_listings"]


def ingest_exports(exports: DataFrame, output: str) -> DataFrame:
    """Publish ``raw_listings`` and ``broken_records`` from a table of CSV contents; return ``raw_listings``."""
    records = stage_as_parquet(csv_exports.split_records(exports))
    return _publish_ingest_tables(
        records, csv_exports.filter_valid_records(records), output
    )


def run_ingest(
    spark: SparkSession, csv_files: str, output: str, large_files: bool = False
) -> DataFrame:
    """Load a CSV file, or a folder of them, into a raw table that is ready for cleaning.

    ``row_id`` follows file and record order. Each file is loaded fully into memory unless
    ``large_files`` is set, which produces the same rows at the cost of shuffling the text.
    """
    if large_files:
        records = csv_exports.read_large_csv(spark, csv_files)
    else:
        records = stage_as_parquet(
            csv_exports.split_records(csv_exports.read_csv_files(spark, csv_files))
        )
    row_id = (col("file_id") * _RECORDS_PER_FILE + col("record_no")).alias("row_id")
    return _publish_ingest_tables(
        records, csv_exports.filter_valid_records(records).select(row_id, "*"), output
    )
