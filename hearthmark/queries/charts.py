"""Queries that return chart data."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.operators.charts import Charts, compare_districts
from hearthmark.operators.dedup import deduplicate_homes
from hearthmark.operators.fences import filter_within_fences
from hearthmark.plans.exploration import run_exploration
from hearthmark.schema import LISTING_KEY, MEASURES
from hearthmark.sources.scratch import stage_as_parquet, create_working_folder
from hearthmark.sources.tables import load, publish_all, table_path


def _load_charts(spark: SparkSession, folder: str) -> Charts:
    return Charts(load(spark, folder, "listings"))


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the scraped listings, publish all chart tables and return the district overview."""
    return run_exploration(
        spark,
        table_path(folder, "raw_listings"),
        create_working_folder(spark, "exploration"),
        table_path(folder, "value_rules"),
    )


def district_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return listing count and mean price per district, before and after deduplication and outlier removal."""
    listings = load(spark, folder, "listings")
    deduplicated_df = stage_as_parquet(
        deduplicate_homes(listings, LISTING_KEY).select("district", *MEASURES)
    )
    return compare_districts(listings, filter_within_fences(deduplicated_df))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the histogram of asking prices."""
    return _load_charts(spark, folder).price_histogram()


def price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return the density curve of all asking prices."""
    return _load_charts(spark, folder).price_density()


def price_density_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return one price density curve per district."""
    return _load_charts(spark, folder).price_density_by_district()


def box_stats_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Publish box plot statistics and outliers for every measure, and return the statistics."""
    charts = _load_charts(spark, folder)
    tables = {"boxes": charts.measure_boxes(), "outliers": charts.measure_outliers()}
    return publish_all(tables, create_working_folder(spark, "boxes"))["boxes"]


def box_outlier_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outliers beyond the whiskers of each measure's box plot."""
    return _load_charts(spark, folder).measure_outliers()


def price_box_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics of asking prices per district."""
    return _load_charts(spark, folder).price_box_by_district()


def price_interval_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean price with a 95% confidence interval per district and net area."""
    return _load_charts(spark, folder).price_interval_by_area()


def price_bootstrap_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean price with a 95% bootstrap confidence interval per district and building age."""
    return _load_charts(spark, folder).price_bootstrap_by_age()


def price_line_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return line chart data: mean building age by price, and mean net area by price and age."""
    return _load_charts(spark, folder).price_line_means()


def price_area_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return scatter plot points of price against net area, by neighborhood."""
    return _load_charts(spark, folder).price_area_scatter()


def area_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regression line of net area on price with its 95% confidence band."""
    return _load_charts(spark, folder).area_price_trend()


def pairwise_line_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression for every ordered pair of measures."""
    return _load_charts(spark, folder).pairwise_line_fits()


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation matrix of the measures, for a heat map."""
    return _load_charts(spark, folder).correlation_matrix()


def age_district_price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean price for every combination of building age and district, for a heat map."""
    return _load_charts(spark, folder).age_district_price_grid()
