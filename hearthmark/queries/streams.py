"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.sources.scratch import create_working_folder
from hearthmark.sources.tables import table_path
from hearthmark.streaming import jobs


def stream_convert_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Convert a stream of raw listings to the typed schema."""
    raw_path = table_path(folder, "raw_listings")
    rules_path = table_path(folder, "value_rules")
    return jobs.convert_arrivals(
        spark, raw_path, create_working_folder(spark, "stream"), rules_path
    )


def stream_screen_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers in a stream of raw listings using per-district IQR bounds from the typed listings."""
    raw_path = table_path(folder, "raw_listings")
    rules_path = table_path(folder, "value_rules")
    listings_path = table_path(folder, "listings")
    return jobs.screen_arrivals(
        spark,
        raw_path,
        listings_path,
        create_working_folder(spark, "stream"),
        rules_path,
    )


def stream_daily_scrape_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the streamed listings rejected by the cleaning rules per scrape date."""
    raw_path = table_path(folder, "raw_listings")
    rules_path = table_path(folder, "value_rules")
    return jobs.track_scrape_quality(
        spark, raw_path, create_working_folder(spark, "stream"), rules_path
    )


def stream_merge_first_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed listings, keeping the lowest listing ID per home regardless of arrival order."""
    listings_path = table_path(folder, "listings")
    return jobs.merge_first_listings(
        spark, listings_path, create_working_folder(spark, "stream")
    )


def stream_place_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the running mean price per location from a stream of listings."""
    listings_path = table_path(folder, "listings")
    return jobs.track_place_prices(
        spark, listings_path, create_working_folder(spark, "stream")
    )


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed requests and score them with the latest saved model."""
    requests_path = table_path(folder, "price_requests")
    return jobs.quote_arrivals(
        spark, folder, requests_path, create_working_folder(spark, "stream")
    )
