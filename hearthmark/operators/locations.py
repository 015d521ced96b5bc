"""Parse scraped location strings into province, district and neighbourhood."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    contains,
    explode,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    try_element_at,
    when,
)

from hearthmark.functions.text import NON_WHITESPACE, strip
from hearthmark.operators.joins import LookupTable
from hearthmark.schema import PLACE_COLUMNS
from hearthmark.session import with_codegen_barrier

LOCATION_COLUMN = "house_location"

# Site-specific place name suffixes meaning "neighbourhood", "village" and "town".
_SLASH_SUFFIXES = r"Mah\.|Mh\.|Köyü|Bld\."
_DASH_SUFFIXES = r"Mahallesi|Köyü|Bld\."
_NEWLINE_SUFFIX = r"Mah\."

_PARENTHESES_PATTERN = r"\([^\n]*\)"
_NAME_WORD_PATTERN = (
    rf"(?<!{NON_WHITESPACE})(?!{NON_WHITESPACE}*{_NEWLINE_SUFFIX}){NON_WHITESPACE}++"
)


def _select_by_format(slash: Column, newline: Column, dash: Column) -> Column:
    return (
        when(expr("location_format = 'slash'"), slash)
        .when(expr("location_format = 'newline'"), newline)
        .when(expr("location_format = 'dash'"), dash)
    )


def _remove_patterns(text: Column | str, *patterns: str) -> Column:
    for pattern in patterns:
        text = regexp_replace(text, pattern, "")
    return text


def _names() -> Column:
    """Return the first, second and last tokens of ``_pieces``, cleaned according to ``location_format``."""
    first = get("_pieces", 0)
    second = get("_pieces", 1)
    last = try_element_at("_pieces", lit(-1))
    token_count = size("_pieces")

    newline_last = when(
        token_count == 4, concat_ws(" ", get("_pieces", 2), last)
    ).otherwise(last)
    dash_second = replace(second, strip(first))
    dash_last = when(token_count == 2, dash_second).otherwise(last)
    return _select_by_format(
        slash=array(first, second, _remove_patterns(last, _SLASH_SUFFIXES)),
        newline=array(
            *(
                _remove_patterns(token, _PARENTHESES_PATTERN)
                for token in (first, second, newline_last)
            )
        ),
        dash=array(
            first,
            dash_second,
            _remove_patterns(dash_last, _PARENTHESES_PATTERN, _DASH_SUFFIXES),
        ),
    )


def with_places(raw_df: DataFrame, lower_case: bool = True) -> DataFrame:
    """Add ``location_format``, the three place columns and ``written_district`` in its original case.

    Locations are delimited by slashes, newlines or dashes. If any of the three names cannot be
    parsed, all of them are null.
    """
    location_format = (
        when(contains(LOCATION_COLUMN, lit("/")), "slash")
        .when(contains(LOCATION_COLUMN, lit("\n")), "newline")
        .when(contains(LOCATION_COLUMN, lit("-")), "dash")
    )
    tokens = _select_by_format(
        split(LOCATION_COLUMN, "/"),
        regexp_extract_all(LOCATION_COLUMN, lit(_NAME_WORD_PATTERN), 0),
        split(LOCATION_COLUMN, "-"),
    )
    # With only two tokens, the second is used as both the district and the neighbourhood.
    name_exprs = ("_names[0]", "_names[if(size(_pieces) = 2, 2, 1)]", "_names[2]")
    stripped_names = array(*(strip(expr(sql)) for sql in name_exprs))
    is_complete = expr("_names[0] <> '' AND _names[1] <> '' AND _names[2] <> ''")
    original_names = {
        name: when(is_complete, get("_names", index))
        for index, name in enumerate(PLACE_COLUMNS)
    }
    places = {
        name: lower(text) if lower_case else text
        for name, text in original_names.items()
    }
    return with_codegen_barrier(
        with_codegen_barrier(raw_df)
        .withColumn("location_format", location_format)
        .withColumn("_pieces", tokens)
        .withColumn("_names", _names())
        # The generator blocks predicate pushdown, so downstream filters don't repeat the parsing.
        .withColumn("_names", explode(array(stripped_names)))
        .withColumns(places | {"written_district": original_names["district"]})
        .drop("_pieces", "_names")
    )


@dataclass(frozen=True)
class LocationLookup:
    """The distinct location strings in a scrape, each parsed once and stored with its ad count.

    Billions of ads share few distinct locations, so a lookup is far cheaper than parsing every row.
    """

    locations: LookupTable
    lower_case: bool

    @classmethod
    def of(cls, ads: DataFrame, lower_case: bool = True) -> LocationLookup:
        """Build the lookup from ``ads``; every ad counts towards its district's total."""
        return cls.of_counts(ads.groupBy(LOCATION_COLUMN).count(), lower_case)

    @classmethod
    def of_counts(cls, counts: DataFrame, lower_case: bool = True) -> LocationLookup:
        """Build the lookup from a two-column DataFrame of location strings and ad counts."""
        return cls(
            LookupTable.of(
                with_places(counts.toDF(LOCATION_COLUMN, "_ad_count"), lower_case)
            ),
            lower_case,
        )

    def with_places(self, ads: DataFrame) -> DataFrame:
        """Add the ``with_places`` columns without a shuffle: broadcast a small lookup, or parse each row."""
        if not self.locations.is_small:
            return with_places(ads, self.lower_case)
        return self.locations.join(ads, [LOCATION_COLUMN], "left").drop("_ad_count")

    def districts(self, min_rows: int) -> LookupTable:
        """Return each ``written_district`` with at least ``min_rows`` ads, and its ``district_rows`` count."""
        parsed_df = self.locations.table.where("written_district IS NOT NULL")
        district_counts = parsed_df.groupBy("written_district").agg(
            F.sum("_ad_count").alias("district_rows")
        )
        return LookupTable.of(district_counts.where(f"district_rows >= {min_rows}"))
