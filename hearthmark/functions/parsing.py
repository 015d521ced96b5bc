"""Numeric parsers for scraped fields. Unparseable values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    create_map,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    try_element_at,
    when,
)

from hearthmark.functions.text import WHITESPACE

# Asking prices at or below this threshold (in lira) are rents or typos.
PRICE_FLOOR = 100_000
# Gross areas above this threshold (in square metres) were entered with an extra digit.
MAX_GROSS_AREA = 1000

NEW_BUILDING = "Sıfır Bina"
# Representative age for each age range used by the listing sites.
AGE_MIDPOINTS = {"5-10": 9, "11-15": 13, "16-20": 18, "21 Ve Üzeri": 22}

_AREA_UNIT_PATTERN = rf"(?<!{WHITESPACE}){WHITESPACE}*+[mM][²2]"
_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
_ROOM_LAYOUT_PATTERN = rf"\A{WHITESPACE}*+({_DECIMAL_PATTERN}){WHITESPACE}*+\+{WHITESPACE}*+({_DECIMAL_PATTERN}){WHITESPACE}*+\z"


def _extract_number(
    text: Column | str, pattern: str, data_type: str, group: int = 1
) -> Column:
    # A failed cast throws and catches an exception per row, so convert non-matches to null first.
    return nullif(regexp_extract(text, pattern, group), lit("")).try_cast(data_type)


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer, allowing only whitespace around it."""
    return _extract_number(
        text, rf"\A{WHITESPACE}*+([+-]?[0-9]++){WHITESPACE}*+\z", data_type
    )


def _remove_dots(text: Column) -> Column:
    return replace(text, lit("."))


def amount(text: Column | str) -> Column:
    """Parse a lira amount from a currency string such as ``1.250.000 TL``."""
    return parse_integer(_remove_dots(replace(text, lit("TL"))), "bigint")


def null_unless_above(value: Column, threshold: int) -> Column:
    """Return the value if it exceeds ``threshold``, otherwise null."""
    return when(value > threshold, value)


def parse_gross_area(text: Column | str) -> Column:
    """Parse the uncorrected area in square metres from a string such as ``1.250 m²``."""
    return parse_integer(_remove_dots(regexp_replace(text, _AREA_UNIT_PATTERN, "")))


def repair_gross_area(area: Column) -> Column:
    """Drop the extra trailing digit from areas above ``MAX_GROSS_AREA``."""
    return when(area > MAX_GROSS_AREA, (area / 10).cast("int")).otherwise(area)


def net_area(text: Column | str) -> Column:
    """Parse the net area in square metres, ignoring any slash left over from a ``gross / net`` pair."""
    return parse_integer(
        _remove_dots(regexp_replace(text, f"{_AREA_UNIT_PATTERN}|/", ""))
    )


def _extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def all_digits(text: Column | str) -> Column:
    """Parse all digits in the text as one integer; signs are dropped and range bounds are concatenated."""
    return nullif(_extract_digits(text), lit("")).try_cast("int")


def floor_number(text: Column | str, mapped_floor: Column) -> Column:
    """Return the floor number mapped from a floor name by a rule, falling back to the text's digits."""
    return parse_integer(coalesce(mapped_floor, _extract_digits(text)))


def building_age(text: Column | str) -> Column:
    """Parse the first number in the text as the building age; new buildings have age 0."""
    return _extract_number(
        replace(text, lit(NEW_BUILDING), lit("0")), "([0-9]+)", "int"
    )


def building_age_midpoint(text: Column | str) -> Column:
    """Like ``building_age``, but map an age range to a representative age instead of its lower bound."""
    midpoints = create_map(
        *(lit(part) for pair in AGE_MIDPOINTS.items() for part in pair)
    )
    return coalesce(try_element_at(midpoints, text), building_age(text))


def parse_room_counts(text: Column | str) -> tuple[Column, Column]:
    """Parse room and living room counts from a layout such as ``3+1`` or ``4 Oda``.

    Both are null if either is unparseable. Room counts are rounded half to even, and living room
    counts are truncated.
    """
    has_plus = contains(text, lit("+"))
    raw_rooms = when(
        has_plus, _extract_number(text, _ROOM_LAYOUT_PATTERN, "double", 1)
    ).otherwise(_extract_number(text, f"({_DECIMAL_PATTERN})", "double"))
    raw_living_rooms = when(
        has_plus, _extract_number(text, _ROOM_LAYOUT_PATTERN, "double", 2)
    ).otherwise(0.0)
    rooms = rint(raw_rooms).try_cast("int")
    living_rooms = raw_living_rooms.try_cast("int")
    is_valid = isnotnull(rooms.bitwiseOR(living_rooms))
    return when(is_valid, rooms), when(is_valid, living_rooms)
