"""Exploration jobs that build the chart tables and the reports used to tune outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthmark.operators import distributions, local_outliers, profiling
from hearthmark.operators.charts import Charts
from hearthmark.operators.dedup import deduplicate_homes
from hearthmark.operators.fences import (
    DistrictFences,
    removal_summary,
    compute_value_distribution,
)
from hearthmark.operators.quantiles import ValueCounts
from hearthmark.plans.cleaning import clean_scrape
from hearthmark.schema import (
    CHOICE_COLUMNS,
    CODED_COLUMNS,
    RAW_TEXT_COLUMNS,
    TABLE_SCHEMAS,
)
from hearthmark.session import map_concurrently, run_concurrently
from hearthmark.sources.rules import ValueRules
from hearthmark.sources.scratch import stage_as_parquet
from hearthmark.sources.tables import publish, publish_all, read_table

SCORE_BINS = 50

CHART_TABLES = {
    "district_overview": Charts.district_overview,
    "price_bootstrap_by_age": Charts.price_bootstrap_by_age,
    "describe_numeric": Charts.numeric_summary,
    "listing_value_counts": Charts.value_counts,
    "price_histogram": Charts.price_histogram,
    "price_density": Charts.price_density,
    "price_density_by_district": Charts.price_density_by_district,
    "box_stats_by_column": Charts.measure_boxes,
    "box_outlier_values": Charts.measure_outliers,
    "price_box_by_district": Charts.price_box_by_district,
    "price_interval_by_area": Charts.price_interval_by_area,
    "price_line_means": Charts.price_line_means,
    "price_area_scatter": Charts.price_area_scatter,
    "area_price_trend": Charts.area_price_trend,
    "pairwise_line_fits": Charts.pairwise_line_fits,
    "correlation_matrix": Charts.correlation_matrix,
    "age_district_price_pivot": Charts.age_district_price_grid,
}


def run_profiling(
    spark: SparkSession, scrape: str, output: str, rules: str | None = None
) -> None:
    """Publish column profiles of a raw table, including the raw values that no cleaning rule covers."""
    raw_df = read_table(spark, scrape, TABLE_SCHEMAS["raw_listings"]).select(
        *RAW_TEXT_COLUMNS
    )
    rule_table = ValueRules.read(spark, rules).to_table(spark)
    tables = {
        "column_profile": profiling.profile_text_columns(raw_df, RAW_TEXT_COLUMNS),
        "spelling_counts": profiling.compute_rule_coverage(
            raw_df, rule_table, CODED_COLUMNS
        ),
        "complete_rows": profiling.count_complete_rows(raw_df, CHOICE_COLUMNS),
    }
    publish_all(tables, output)


def publish_charts(listings: DataFrame, output: str) -> dict[str, DataFrame]:
    """Build every chart table from typed listings and publish each under its name in ``output``."""
    charts = Charts(listings)

    def publish_chart(name: str) -> DataFrame:
        return publish(CHART_TABLES[name](charts), f"{output}/{name}")

    return dict(
        zip(
            CHART_TABLES,
            map_concurrently(listings.sparkSession, publish_chart, CHART_TABLES),
        )
    )


def run_exploration(
    spark: SparkSession, scrape: str, output: str, rules: str | None = None
) -> DataFrame:
    """Clean the scraped listings once, publish all chart tables and return the district overview."""
    cleaned_df = stage_as_parquet(clean_scrape(spark, scrape, rules).homes())
    return publish_charts(cleaned_df, output)["district_overview"]


def publish_fence_report(listings: DataFrame, output: str) -> DataFrame:
    """Publish reports on how the IQR outlier filter affects the listings, and return the audit table."""
    audit_df = publish(
        DistrictFences.fit(listings).audit(listings), f"{output}/fence_audit"
    )
    tables = {
        "removal_summary": removal_summary(audit_df, listings.count()),
        "living_room_distribution": compute_value_distribution(
            listings, "living_room_count"
        ),
    }
    publish_all(tables, output)
    return audit_df


def publish_outlier_score_report(lof_df: DataFrame, key: str, output: str) -> DataFrame:
    """Publish the sorted curve, histogram and box plot of local outlier factor scores; return the curve."""
    curve_df = publish(local_outliers.score_curve(lof_df, key), f"{output}/score_curve")
    counts = ValueCounts.of(
        curve_df.withColumn("field_name", lit("score")), "score", ["field_name"]
    )
    tables = {
        "score_histogram": distributions.compute_histogram(counts, SCORE_BINS),
        "score_box": distributions.compute_box_plot_stats(counts).boxes,
    }
    publish_all(tables, output)
    return curve_df


def run_outlier_reports(spark: SparkSession, listing_table: str, output: str) -> None:
    """Publish the reports used to tune outlier detection. The table's first column must be its key."""
    listings = read_table(spark, listing_table)
    key = listings.columns[0]
    lof_df = local_outliers.compute_lof_by_neighbor_count(
        deduplicate_homes(listings, key), key
    )
    default_lof_df = lof_df.where(f"neighbor_count = {local_outliers.NEIGHBOR_COUNT}")
    run_concurrently(
        spark,
        lambda: publish_fence_report(listings, output),
        lambda: publish_outlier_score_report(default_lof_df, key, output),
        lambda: publish(
            local_outliers.parameter_sweep(lof_df), f"{output}/parameter_sweep"
        ),
    )
