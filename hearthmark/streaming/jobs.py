"""Streaming jobs. Each returns a snapshot of its main output table when it finishes.

A job processes all available data in its input folder and exits, or keeps running if ``every`` is set
to a trigger interval such as ``"1 minute"``. When restarted with the same output, it resumes without
losing or duplicating rows. Results do not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthmark.operators import conversion, places, requests
from hearthmark.operators.conversion import Conversion, ConversionPolicy
from hearthmark.operators.fences import DistrictFences
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.locations import with_places
from hearthmark.plans import serving
from hearthmark.schema import HOME_KEY_COLUMNS, TABLE_SCHEMAS
from hearthmark.sources.rules import ValueRules
from hearthmark.sources.tables import (
    get_latest_version,
    publish,
    publish_all,
    read_table,
)
from hearthmark.streaming.runtime import AppendTable, read_stream, run_streams
from hearthmark.streaming.upserts import UpsertTable

_UTC_DATE_EXPR = "date_from_unix_date(int(floor(unix_seconds(scraped_at) / 86400)))"


def _build_conversion(spark: SparkSession, ads: str, rules: str | None) -> Conversion:
    raw_df = read_stream(spark, ads, "raw_listings")
    return Conversion(
        raw_df, ValueRules.read(spark, rules), ConversionPolicy(min_district_rows=None)
    )


def convert_arrivals(
    spark: SparkSession,
    ads: str,
    output: str,
    rules: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming ads to ``typed_listings`` and their unparseable values to ``quarantine``."""
    ad_conversion = _build_conversion(spark, ads, rules)
    typed_sink = AppendTable(
        ad_conversion.listings(carry=["scraped_at"]), f"{output}/typed_listings"
    )
    quarantine_sink = AppendTable(
        ad_conversion.unreadable_cells(), f"{output}/quarantine"
    )
    run_streams(spark, typed_sink.writer(), quarantine_sink.writer(), every=every)
    return typed_sink.read()


def screen_arrivals(
    spark: SparkSession,
    ads: str,
    listings: str,
    output: str,
    rules: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Check incoming ads against their district's outlier fences and append the results to ``verdicts``.

    The fences are fitted on the table at ``listings``. The first run saves them and later runs reuse
    them, so all verdicts in one output use the same thresholds.
    """
    fences_path = f"{output}/fences"
    if get_latest_version(spark, fences_path) is None:
        publish(
            DistrictFences.fit(
                read_table(spark, listings, TABLE_SCHEMAS["listings"])
            ).lookup.table,
            fences_path,
        )
    fences = DistrictFences(LookupTable.of(read_table(spark, fences_path)))

    screened_df = fences.judge(_build_conversion(spark, ads, rules).listings())
    verdict_expr = (
        "if(has_fences, nvl2(failed_column, 'outlier', 'ok'), 'no_fences') AS verdict"
    )
    sink = AppendTable(
        screened_df.selectExpr("row_id", "district", verdict_expr, "failed_column"),
        f"{output}/verdicts",
    )
    run_streams(spark, sink.writer(), every=every)
    return sink.read()


def track_scrape_quality(
    spark: SparkSession,
    ads: str,
    output: str,
    rules: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert counts of accepted and rejected ads per UTC scrape date into ``daily_quality``."""
    raw_df = read_stream(spark, ads, "raw_listings").where("scraped_at IS NOT NULL")
    is_blocked = conversion.first_blocked(ValueRules.read(spark, rules)).isNotNull()
    daily_counts_df = (
        with_places(raw_df, lower_case=False)
        .withColumn("blocked", is_blocked)
        .groupBy(expr(f"{_UTC_DATE_EXPR} AS scrape_day"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(blocked) AS blocked_count"),
            expr("count_if(NOT blocked AND district IS NULL) AS no_place_count"),
            expr("count_if(NOT blocked AND district IS NOT NULL) AS kept_count"),
        )
    )
    sink = UpsertTable(daily_counts_df, f"{output}/daily_quality", ["scrape_day"])
    run_streams(spark, sink.writer(), every=every)
    return sink.read()


def merge_first_listings(
    spark: SparkSession, listings: str, output: str, every: str | None = None
) -> DataFrame:
    """Deduplicate into ``first_listings``, keeping each home's lowest listing ID regardless of arrival order."""
    listings_df = read_stream(spark, listings, "listings")
    sink = UpsertTable(
        listings_df, f"{output}/first_listings", HOME_KEY_COLUMNS, prefer="listing_id"
    )
    run_streams(spark, sink.writer(), every=every)
    return sink.read()


def track_place_prices(
    spark: SparkSession, listings: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``place_prices``, upserting only the places changed by each micro-batch."""
    prices_df = places.place_prices(read_stream(spark, listings, "listings"))
    sink = UpsertTable(prices_df, f"{output}/place_prices", places.PLACE_KEYS)
    run_streams(spark, sink.writer(), every=every)
    return sink.read()


def quote_arrivals(
    spark: SparkSession,
    store: str,
    request_folder: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming request exactly once into ``quotes``, routing invalid ones to ``rejected_requests``.

    The model is selected at startup. If none is usable, valid requests are left for a later run.
    """
    requests_df = read_stream(spark, request_folder, "price_requests")
    model, reports = serving.validate_model_store(spark, store)
    publish_all(reports, output)
    quotes_sink = AppendTable(
        serving.quote_requests(requests_df, model), f"{output}/quotes"
    )
    rejected_sink = AppendTable(
        requests.rejected(requests_df), f"{output}/rejected_requests"
    )
    sinks = [rejected_sink] if model is None else [rejected_sink, quotes_sink]
    run_streams(spark, *(sink.writer() for sink in sinks), every=every)
    return quotes_sink.read()
