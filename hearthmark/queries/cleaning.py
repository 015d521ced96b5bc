"""Queries that load, parse and clean the scraped listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when, zeroifnull

from hearthmark.functions import parsing
from hearthmark.operators import conversion
from hearthmark.operators.dedup import keep_first
from hearthmark.operators.locations import LocationLookup
from hearthmark.plans import cleaning, ingest
from hearthmark.schema import HOME_KEY_COLUMNS, LISTING_KEY, PLACE_COLUMNS, PRICE_COLUMN
from hearthmark.sources import csv_exports
from hearthmark.sources.default_rules import NO_INFORMATION
from hearthmark.sources.rules import ValueRules
from hearthmark.sources.scratch import stage_as_parquet, create_working_folder
from hearthmark.sources.tables import load, publish, table_path


def _load_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "raw_listings")


def _rules(spark: SparkSession, folder: str) -> ValueRules:
    return ValueRules.from_table(load(spark, folder, "value_rules"))


def ingest_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV exports as raw listings, quarantining malformed records."""
    exports = load(spark, folder, "listing_exports")
    return ingest.ingest_exports(exports, create_working_folder(spark, "ingest"))


def broken_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed records in the CSV exports, with their error reason and raw text."""
    return csv_exports.broken_records(
        csv_exports.split_records(load(spark, folder, "listing_exports"))
    )


def flag_blocked_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the columns of each listing that contain a blocked value."""
    blocked_columns = conversion.blocked_columns(_rules(spark, folder)).alias(
        "blocked_columns"
    )
    return (
        _load_raw_listings(spark, folder)
        .select("row_id", blocked_columns)
        .selectExpr(
            "row_id",
            "size(blocked_columns) = 0 AS kept",
            "get(blocked_columns, 0) AS first_blocked",
            "blocked_columns",
        )
    )


def recode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Map site-specific category labels to canonical values."""
    rules = _rules(spark, folder)
    recoded_columns = [
        rules.recoded(name).alias(name) for name in conversion.RECODED_COLUMNS
    ]
    return _load_raw_listings(spark, folder).select("row_id", *recoded_columns)


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's parsed amount, price (null if invalid) and validation status."""
    status = (
        when(expr(f"coalesce({PRICE_COLUMN} = '{NO_INFORMATION}', true)"), "missing")
        .when(isnull("amount"), "unreadable")
        .when(col("amount") <= parsing.PRICE_FLOOR, "too_low")
        .otherwise("ok")
    )
    price = parsing.null_unless_above(col("amount"), parsing.PRICE_FLOOR)
    return (
        _load_raw_listings(spark, folder)
        .withColumn("amount", parsing.amount(PRICE_COLUMN))
        .select("row_id", "amount", price.alias(PRICE_COLUMN), status.alias("status"))
    )


def parse_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each listing's gross and net area, flagging gross areas that were rescaled."""
    original_gross_area = col("written")
    return (
        _load_raw_listings(spark, folder)
        .withColumn("written", parsing.parse_gross_area("gross_area"))
        .select(
            "row_id",
            parsing.repair_gross_area(original_gross_area).alias("gross_area"),
            parsing.net_area("net_area").alias("net_area"),
            (zeroifnull(original_gross_area) > parsing.MAX_GROSS_AREA).alias(
                "gross_rescaled"
            ),
        )
    )


def parse_floors(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each listing's floor number and its building's floor count."""
    floor_replacement = _rules(spark, folder).replacement("floor_number")
    return _load_raw_listings(spark, folder).select(
        "row_id",
        parsing.floor_number("floor_number", floor_replacement).alias("floor_number"),
        parsing.all_digits("total_floors").alias("total_floors"),
    )


def parse_building_age(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each listing's building age, returning both the lower bound and midpoint for ranges."""
    return _load_raw_listings(spark, folder).select(
        "row_id",
        parsing.building_age("building_age").alias("building_age"),
        parsing.building_age_midpoint("building_age").alias("age_midpoint"),
    )


def parse_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each listing's room, living room and bathroom counts."""
    rooms, living_rooms = parsing.parse_room_counts("room_count")
    bathrooms = parsing.parse_integer(_rules(spark, folder).recoded("bathroom_count"))
    return _load_raw_listings(spark, folder).select(
        "row_id",
        rooms.alias("room_count"),
        living_rooms.alias("living_room_count"),
        bathrooms.alias("bathroom_count"),
    )


def split_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Split each location into province, district and neighbourhood, and report its source format."""
    raw_df = _load_raw_listings(spark, folder)
    return (
        LocationLookup.of(raw_df)
        .with_places(raw_df)
        .select("row_id", "location_format", *PLACE_COLUMNS)
    )


def filter_rare_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep listings from districts that meet the minimum row count for training."""
    raw_df = _load_raw_listings(spark, folder)
    location_lookup = LocationLookup.of(raw_df)
    eligible_districts = location_lookup.districts(conversion.MIN_DISTRICT_ROWS)
    filtered_df = eligible_districts.join(
        location_lookup.with_places(raw_df), ["written_district"]
    )
    return filtered_df.select("row_id", *PLACE_COLUMNS, "district_rows")


def quarantine_unreadable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Publish unparseable raw values to a quarantine table and return them."""
    unparseable_df = conversion.Conversion(
        _load_raw_listings(spark, folder), _rules(spark, folder)
    ).unreadable_cells()
    return publish(
        unparseable_df, f"{create_working_folder(spark, 'cleaning')}/quarantine"
    )


def convert_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed listings after all column conversions, before deduplication and outlier removal."""
    return conversion.Conversion(
        _load_raw_listings(spark, folder), _rules(spark, folder)
    ).listings()


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate listings by home key, keeping the first listing and its occurrence count."""
    return keep_first(load(spark, folder, "listings"), HOME_KEY_COLUMNS, LISTING_KEY)


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed, deduplicated, outlier-free table used for charts, training and serving."""
    return cleaning.run_cleaning(
        spark,
        table_path(folder, "raw_listings"),
        create_working_folder(spark, "cleaning"),
        table_path(folder, "value_rules"),
    )


def clean_listings_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings for exploratory analysis, keeping rare districts, low prices and age ranges."""
    return cleaning.Cleaning(
        _load_raw_listings(spark, folder), _rules(spark, folder), cleaning.LENIENT
    ).listings()


def clean_stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input and removed row counts for each cleaning stage."""
    return cleaning.Cleaning(
        _load_raw_listings(spark, folder), _rules(spark, folder)
    ).audit()


def neighborhood_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank neighbourhoods by listing count after cleaning."""
    clean_df = stage_as_parquet(
        cleaning.Cleaning(
            _load_raw_listings(spark, folder), _rules(spark, folder)
        ).listings()
    )
    return cleaning.report_cleaning(clean_df, create_working_folder(spark, "report"))[
        "neighborhood_ranking"
    ]
