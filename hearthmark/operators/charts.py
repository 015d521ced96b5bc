"""Chart tables for exploratory analysis, computed from any DataFrame of typed listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sort_array,
)

from hearthmark.operators import distributions, profiling, relations
from hearthmark.operators.bootstrap import bootstrap_mean_intervals
from hearthmark.operators.distributions import BoxPlotStats
from hearthmark.operators.quantiles import ValueCounts
from hearthmark.operators.ranking import with_row_number
from hearthmark.schema import CATEGORY_COLUMNS, MEASURES, NUMERIC_FEATURES, PRICE_COLUMN
from hearthmark.session import locked_cached_property

_AREAS = ("gross_area", "net_area")
COUNTED_COLUMNS = (
    *CATEGORY_COLUMNS,
    *(name for name in NUMERIC_FEATURES if name not in _AREAS),
)
# Gross area is largely redundant with net area, so it is excluded from the heat map.
CORRELATED_COLUMNS = tuple(name for name in MEASURES if name != "gross_area")


class Charts:
    """Builds chart tables from listings. Charts that use the same value counts share one scan."""

    def __init__(self, listings: DataFrame):
        self._listings = listings

    @locked_cached_property
    def _prices(self) -> ValueCounts:
        return ValueCounts.of(self._listings, PRICE_COLUMN)

    @locked_cached_property
    def _district_prices(self) -> ValueCounts:
        return ValueCounts.of(self._listings, PRICE_COLUMN, ["district"])

    @locked_cached_property
    def _measure_plots(self) -> BoxPlotStats:
        return distributions.compute_box_plot_stats(
            profiling.count_numeric_values(self._listings, MEASURES)
        )

    def numeric_summary(self) -> DataFrame:
        """Return the count, mean, standard deviation, min, max and quartiles of each measure."""
        return profiling.describe(self._listings, MEASURES)

    def value_counts(self) -> DataFrame:
        """Return ranked listing counts per value of each categorical or low-cardinality numeric column."""
        counts = profiling.rank_value_counts(self._listings, COUNTED_COLUMNS)
        return counts.withColumnsRenamed(
            {"value": "value_text", "count": "listing_count"}
        )

    def neighborhood_ranking(self) -> DataFrame:
        """Rank neighbourhood names by listing count."""
        counts = profiling.rank_value_counts(self._listings, ["neighborhood"])
        return counts.selectExpr(
            "value AS neighborhood", "count AS listing_count", "rank_no"
        )

    def price_histogram(self) -> DataFrame:
        """Return a price histogram with an automatically chosen number of bins."""
        return distributions.compute_histogram(self._prices)

    def price_density(self) -> DataFrame:
        """Return the exact kernel density curve of all prices, from the minimum to the maximum."""
        curve = distributions.compute_density_curves(self._prices)
        return curve.selectExpr("point_no", "grid_value AS grid_price", "density")

    def price_density_by_district(self) -> DataFrame:
        """Return a price density curve per district, extended by three bandwidths on each side."""
        curves = distributions.compute_density_curves(
            self._district_prices, margin=3, bins_per_bandwidth=64
        )
        return curves.withColumnRenamed("grid_value", "grid_price")

    def measure_boxes(self) -> DataFrame:
        """Return box plot statistics for each measure."""
        return self._measure_plots.boxes

    def measure_outliers(self) -> DataFrame:
        """Return the values outside the ``measure_boxes`` whiskers, with their listing counts."""
        return self._measure_plots.outliers.withColumnRenamed("count", "listing_count")

    def price_box_by_district(self) -> DataFrame:
        """Return price box plot statistics and distinct outlier prices per district."""
        stats = distributions.compute_box_plot_stats(self._district_prices)
        outlier_prices = sort_array(collect_list("value")).alias("outlier_prices")
        boxes = stats.boxes.join(
            stats.outliers.groupBy("district").agg(outlier_prices), "district", "left"
        )
        return boxes.withColumn("outlier_prices", coalesce("outlier_prices", array()))

    def price_interval_by_area(self) -> DataFrame:
        """Return the mean price with a 95% normal confidence interval per district and net area."""
        intervals = relations.compute_mean_confidence_intervals(
            self._listings, ["district", "net_area"], PRICE_COLUMN
        )
        return intervals.withColumnRenamed("mean", "mean_price")

    def price_bootstrap_by_age(self) -> DataFrame:
        """Return the mean price with a 95% bootstrap confidence interval per district and building age."""
        intervals = bootstrap_mean_intervals(
            self._listings, ["district", "building_age"], PRICE_COLUMN
        )
        return intervals.withColumnRenamed("mean", "mean_price")

    def price_line_means(self) -> DataFrame:
        """Return the mean net area per price and building age, and the mean building age per price."""
        price_window = Window.partitionBy(PRICE_COLUMN)
        weighted_age_sum = F.sum(
            col("building_age").cast("double") * col("listing_count")
        ).over(price_window)
        return (
            self._listings.dropna(subset=[PRICE_COLUMN, "building_age"])
            .groupBy(PRICE_COLUMN, "building_age")
            .agg(
                count("*").alias("listing_count"),
                avg("net_area").alias("mean_net_area"),
            )
            .withColumn(
                "mean_age_at_price",
                weighted_age_sum / F.sum("listing_count").over(price_window),
            )
        )

    def price_area_scatter(self) -> DataFrame:
        """Return the listing count for each scatter point of neighbourhood, price and net area."""
        keys = ["neighborhood", PRICE_COLUMN, "net_area"]
        return (
            self._listings.dropna(subset=keys)
            .groupBy(*keys)
            .agg(count("*").alias("listing_count"))
        )

    def area_price_trend(self) -> DataFrame:
        """Fit a linear regression of net area on price, with a 95% confidence band."""
        trend = relations.fit_trend_line(self._listings, PRICE_COLUMN, "net_area")
        return trend.withColumnsRenamed(
            {"grid_x": "grid_price", "fitted_y": "fitted_area"}
        )

    def pairwise_line_fits(self) -> DataFrame:
        """Fit a linear regression for every ordered pair of measures."""
        return relations.fit_pairwise_regressions(self._listings, MEASURES)

    def correlation_matrix(self) -> DataFrame:
        """Return pairwise correlations for the heat map."""
        return relations.compute_correlations(self._listings, CORRELATED_COLUMNS)

    def age_district_price_grid(self) -> DataFrame:
        """Return the mean price by building age and district for the heat map."""
        grid = relations.compute_mean_grid(
            self._listings, "building_age", "district", PRICE_COLUMN
        )
        return grid.withColumnRenamed("mean", "mean_price")

    def district_overview(self) -> DataFrame:
        """Return the listing count, neighbourhood count and price statistics per district."""
        quantiles = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}
        stats = self._listings.groupBy("district").agg(
            count("*").alias("listing_count"),
            count_distinct("neighborhood").alias("neighborhood_count"),
            avg(PRICE_COLUMN).alias("mean_price"),
            F.min(PRICE_COLUMN).alias("min_price"),
            F.max(PRICE_COLUMN).alias("max_price"),
        )
        overview = stats.join(
            self._district_prices.quantiles(quantiles), "district", "left"
        )
        return overview.select(*stats.columns[:-1], *quantiles, "max_price")


def compare_districts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare district listing counts and mean prices before and after cleaning, ranked by rows retained."""

    def tag_listings(listings: DataFrame, is_cleaned: bool) -> DataFrame:
        return listings.select("district", PRICE_COLUMN, lit(is_cleaned).alias("kept"))

    districts = (
        tag_listings(before, False)
        .unionByName(tag_listings(after, True))
        .where("district IS NOT NULL")
        .groupBy("district")
        .agg(
            expr("count_if(NOT kept) AS listing_count"),
            expr(f"avg({PRICE_COLUMN}) FILTER (WHERE NOT kept) AS mean_price"),
            expr("count_if(kept) AS kept_count"),
            expr(f"avg({PRICE_COLUMN}) FILTER (WHERE kept) AS kept_mean_price"),
        )
    )
    return with_row_number(districts, [], [desc("kept_count"), "district"], "rank_no")
