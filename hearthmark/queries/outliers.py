"""Queries that detect outliers using the interquartile range (IQR) and local outlier factor (LOF)."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.operators import distributions, local_outliers
from hearthmark.operators.dedup import deduplicate_homes
from hearthmark.operators.fences import (
    DistrictFences,
    removal_summary,
    compute_value_distribution,
    filter_within_fences,
)
from hearthmark.operators.local_outliers import compute_lof_scores, with_outlier_flag
from hearthmark.operators.neighbors import find_nearest_neighbors
from hearthmark.operators.quantiles import ValueCounts
from hearthmark.plans import cleaning, exploration
from hearthmark.schema import LISTING_KEY, MEASURES
from hearthmark.sources.scratch import create_working_folder
from hearthmark.sources.tables import load

_STEP = ("district", "field_name", "step_no")


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep listings within their district's IQR fences."""
    return filter_within_fences(load(spark, folder, "listings")).select(
        LISTING_KEY, "district", *MEASURES
    )


def iqr_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report IQR fences and removed row counts per district and column."""
    audit = exploration.publish_fence_report(
        load(spark, folder, "listings"), create_working_folder(spark, "fences")
    )
    return audit.select(
        *_STEP,
        "rows_before",
        "lower_bound",
        "upper_bound",
        "rows_removed",
        "removed_pct"
    )


def iqr_audit_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Report IQR fences and removed row counts using approximate quartiles from quantile sketches."""
    listings = load(spark, folder, "listings")
    published_tables = cleaning.publish_fenced(
        listings, create_working_folder(spark, "fences"), approximate=True
    )
    return published_tables["fence_audit"].select(
        *_STEP, "q1", "q3", "lower_bound", "upper_bound", "rows_before", "rows_removed"
    )


def iqr_removal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the rows removed by the IQR filter per district, per column and overall."""
    listings = load(spark, folder, "listings")
    return removal_summary(
        DistrictFences.fit(listings).audit(listings), listings.count()
    )


def living_room_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings by number of living rooms in each district large enough for IQR filtering."""
    return compute_value_distribution(
        load(spark, folder, "listings"), "living_room_count"
    )


def nearest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listing's 50 nearest neighbours by price, size, floor and age."""
    listings = load(spark, folder, "listings")
    return find_nearest_neighbors(
        listings, LISTING_KEY, MEASURES, local_outliers.NEIGHBOR_COUNT
    )


def _flag_lof_outliers(lof_df: DataFrame) -> DataFrame:
    return with_outlier_flag(lof_df.where("lof IS NOT NULL").select(LISTING_KEY, "lof"))


def lof_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact LOF scores and flag listings above the cleaning threshold."""
    return _flag_lof_outliers(
        compute_lof_scores(load(spark, folder, "listings"), LISTING_KEY)
    )


def lof_scores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute LOF scores with an approximate search that prunes regions unlikely to contain neighbours."""
    listings = load(spark, folder, "listings")
    return _flag_lof_outliers(
        compute_lof_scores(
            listings, LISTING_KEY, slack=local_outliers.APPROXIMATE_SLACK
        )
    )


def lof_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Compute LOF scores per district so that listings are compared within their local market."""
    listings = load(spark, folder, "listings")
    lof_df = compute_lof_scores(listings, LISTING_KEY, within="district").hint("merge")
    return with_outlier_flag(
        listings.select(LISTING_KEY, "district").join(lof_df, LISTING_KEY)
    )


def lof_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the LOF threshold and outlier count for each neighbour count and contamination rate."""
    deduplicated_df = deduplicate_homes(load(spark, folder, "listings"), LISTING_KEY)
    return local_outliers.parameter_sweep(
        local_outliers.compute_lof_by_neighbor_count(deduplicated_df, LISTING_KEY)
    )


def lof_score_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted outlier score curve used to choose a threshold."""
    deduplicated_df = deduplicate_homes(load(spark, folder, "listings"), LISTING_KEY)
    lof_df = local_outliers.compute_lof_scores(deduplicated_df, LISTING_KEY)
    return exploration.publish_outlier_score_report(
        lof_df, LISTING_KEY, create_working_folder(spark, "scores")
    )


def lof_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of negated LOF scores for the deduplicated listings."""
    deduplicated_df = deduplicate_homes(load(spark, folder, "listings"), LISTING_KEY)
    scores = compute_lof_scores(deduplicated_df, LISTING_KEY).selectExpr(
        "-lof AS score"
    )
    return distributions.compute_histogram(
        ValueCounts.of(scores, "score"), exploration.SCORE_BINS
    )


def lof_contamination_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute LOF scores for the deduplicated listings and flag the top 5% as outliers."""
    deduplicated_df = deduplicate_homes(load(spark, folder, "listings"), LISTING_KEY)
    return local_outliers.flag_outliers_by_contamination(deduplicated_df, LISTING_KEY)


def lof_threshold_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Report the outlier count, outlier percentage and mean inlier price for each candidate threshold."""
    deduplicated_df = deduplicate_homes(load(spark, folder, "listings"), LISTING_KEY)
    return local_outliers.evaluate_lof_thresholds(deduplicated_df, LISTING_KEY)
