"""Lookup tables for serving: known places, their display names and their mean prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from hearthmark.functions.text import display_name, place_key
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ranking import with_row_number
from hearthmark.schema import PRICE_COLUMN

PLACE_KEYS = ("district", "neighborhood")
MENU_PAGE_SIZE = 10_000


def _with_place_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({name: place_key(name) for name in PLACE_KEYS})


def place_prices(listings: DataFrame) -> DataFrame:
    """Compute the listing count and mean price per place, normalising case and surrounding whitespace.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    return (
        _with_place_keys(listings.dropna(subset=list(PLACE_KEYS)))
        .groupBy(*PLACE_KEYS)
        .agg(count("*").alias("listing_count"), avg(PRICE_COLUMN).alias("mean_price"))
    )


def place_options(listings: DataFrame) -> DataFrame:
    """Return ``place_prices`` with display names and each neighbourhood's row number within its district."""
    options = with_row_number(
        place_prices(listings), ["district"], ["neighborhood"], "option_no", kind="int"
    )
    labels = [display_name(name).alias(f"{name}_label") for name in PLACE_KEYS]
    return options.select(
        *PLACE_KEYS, "option_no", *labels, "listing_count", "mean_price"
    )


def district_menus(options: DataFrame, page_size: int = MENU_PAGE_SIZE) -> DataFrame:
    """Return each district's sorted neighbourhoods and a map from neighbourhood to mean price.

    Districts with more than ``page_size`` neighbourhoods are paginated, with one row per ``page_no``.
    """
    entries = sort_array(collect_list(struct("neighborhood", "mean_price")))
    return (
        options.groupBy(
            "district",
            "district_label",
            ceil(col("option_no") / page_size).alias("page_no"),
        )
        .agg(entries.alias("entries"))
        .selectExpr(
            "*",
            "entries.neighborhood AS neighborhoods",
            "map_from_entries(entries) AS mean_prices",
        )
        .drop("entries")
    )


def with_place_prices(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Enrich each request with its place's match status, listing count and mean price."""
    places = LookupTable.of(prices)
    districts = LookupTable.of(
        places.table.select("district", lit(True).alias("_known")).distinct()
    )
    joined_df = districts.join(
        places.join(_with_place_keys(requests), PLACE_KEYS, "left"),
        ["district"],
        "left",
    )
    status = (
        when(isnotnull("listing_count"), "known")
        .when(isnotnull("_known"), "unknown_neighborhood")
        .otherwise("unknown_district")
    )
    return (
        joined_df.withColumn("place_status", status)
        .fillna({"listing_count": 0})
        .drop("_known")
    )
