"""Data profiling queries for the raw and typed listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthmark.operators import profiling
from hearthmark.operators.charts import Charts
from hearthmark.operators.fences import DistrictFences
from hearthmark.operators.sampling import sample_rows
from hearthmark.schema import (
    CATEGORY_COLUMNS,
    CHOICE_COLUMNS,
    CODED_COLUMNS,
    MEASURES,
    PRICE_COLUMN,
    RAW_TEXT_COLUMNS,
)
from hearthmark.sources.tables import load


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-null, missing and distinct values in each raw text column."""
    return profiling.profile_text_columns(
        load(spark, folder, "raw_listings"), RAW_TEXT_COLUMNS
    )


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of each raw text column."""
    return profiling.estimate_distinct_counts(
        load(spark, folder, "raw_listings"), RAW_TEXT_COLUMNS
    )


def raw_spelling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each raw value in the coded columns and report whether a cleaning rule covers it."""
    raw_df = load(spark, folder, "raw_listings")
    rules_df = load(spark, folder, "value_rules")
    return profiling.compute_rule_coverage(raw_df, rules_df, CODED_COLUMNS)


def distinct_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows and distinct rows without nulls for each value of the choice columns."""
    raw_df = load(spark, folder, "raw_listings").select(*RAW_TEXT_COLUMNS)
    return profiling.count_complete_rows(raw_df, CHOICE_COLUMNS)


def listing_column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and non-null count of each column in the typed listings."""
    return profiling.summarize_columns(load(spark, folder, "listings"))


def prune_category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the category levels left unused by the IQR filter and reindex the remaining levels."""
    listings_df = load(spark, folder, "listings")
    is_inlier = expr("district IS NOT NULL AND failed_column IS NULL")
    flagged_df = (
        DistrictFences.fit(listings_df).judge(listings_df).withColumn("kept", is_inlier)
    )
    return profiling.compare_category_level_counts(flagged_df, CATEGORY_COLUMNS, "kept")


def inspect_suspect_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings to review manually for a suspect price or area, or a missing building age."""
    return profiling.find_suspect_listings(load(spark, folder, "listings")).select(
        "listing_id",
        "probes",
        PRICE_COLUMN,
        "gross_area",
        "net_area",
        "building_age",
        "district",
        "house_url",
    )


def sample_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of ten listings."""
    return sample_rows(load(spark, folder, "listings"), 10, ["listing_id"])


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return profiling.describe(load(spark, folder, "listings"), MEASURES)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each measure in a single pass, using approximate quartiles."""
    return profiling.describe_approx(load(spark, folder, "listings"), MEASURES)


def listing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked value counts for each categorical and low-cardinality numeric column."""
    return Charts(load(spark, folder, "listings")).value_counts()
