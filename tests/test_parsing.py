"""Test parsers and value rules against hand-computed results. All input strings are synthetic."""

import logging

import pytest
from pyspark.sql.functions import col, struct

from hearthmark.functions import parsing, text
from hearthmark.operators.conversion import Conversion
from hearthmark.operators.locations import with_places
from hearthmark.schema import TYPED_COLUMNS
from hearthmark.sources.rules import MAX_RULES, ValueRules
from hearthmark.sources.tables import load
from tests.support import create_arrow_table

CASES = {
    "amount": (
        parsing.amount,
        {
            " 1.250.000 TL": 1_250_000,
            "950.000TL": 950_000,
            "\n\t3.170.000\xa0TL\n": 3_170_000,
            "-1": -1,
            "1,5 M": None,
            "2 750 000 TL": None,
            "1.900.000 tl": None,
            "99.999.999.999.999.999.999 TL": None,
            "": None,
            None: None,
        },
    ),
    "gross_area": (
        lambda column: parsing.repair_gross_area(parsing.parse_gross_area(column)),
        {
            "120 m²": 120,
            " 140\xa0M2 ": 140,
            "1.259 m2": 125,
            "1000": 1000,
            "120,5 m²": None,
            "m²": None,
        },
    ),
    "net_area": (
        parsing.net_area,
        {"100/": 100, "/85 m2": 85, "1.050": 1050, "110 m2 / 95 m2": None},
    ),
    "all_digits": (
        parsing.all_digits,
        {"3. Kat": 3, "-2": 2, "10-20 arası": 1020, "Zemin": None},
    ),
    "building_age": (
        parsing.building_age,
        {"Sıfır Bina": 0, "21-25": 21, "31+": 31, "yeni": None},
    ),
    "age_midpoint": (
        parsing.building_age_midpoint,
        {"5-10": 9, "21 Ve Üzeri": 22, "5-10 ": 5},
    ),
    "rooms": (
        lambda column: struct(*parsing.parse_room_counts(column)),
        {
            "3+1": (3, 1),
            "2.5+1": (2, 1),
            "1.5 + 1": (2, 1),
            "3+1.9": (3, 1),
            "4.5 Oda": (4, 0),
            "8+": (None, None),
            "1+1+1": (None, None),
            "3+99999999999": (None, None),
            None: (None, None),
        },
    ),
    "place_key": (text.place_key, {"\n\t \xa0İz Yolu ": "i̇z yolu", "​A": "​a"}),
    "display_name": (
        text.display_name,
        {"i̇z yolu": "İz Yolu", "41.yıl-o'köy": "41.Yıl-O'Köy", "": ""},
    ),
    "money_text": (
        lambda column: text.money_text(col(column).cast("double")),
        {"1234567.4": "1.234.567 TL", "2.5": "2 TL", "999.5": "1.000 TL", "0": "0 TL"},
    ),
}


@pytest.mark.parametrize(("parser", "expected"), CASES.values(), ids=CASES)
def test_parser(spark, parser, expected):
    input_df = spark.createDataFrame([(value,) for value in expected], "cell string")
    assert dict(input_df.select("cell", parser("cell")).collect()) == expected


def test_parses_location_formats_from_all_three_sites(spark):
    null_location = (None, None, None)
    expected = {
        "Ova / Dere / Taşlık Mah.": ("ova", "dere", "taşlık"),
        "Ova/Dere/Çevre Bld./Taşlık Köyü": ("ova", "dere", "taşlık"),
        "Ova\n  Dere\n  Yeni Taşlık(eski) Mah.": ("ova", "dere", "yeni taşlık"),
        "Ova\n Dere Yeni Mah. Orta Köy": ("ova", "dere", "köy"),
        "Ova-Dere Ova-Taşlık Mahallesi (Alt) (Üst)": ("ova", "dere", "taşlık"),
        "Ova - Dere": ("ova", "dere", "dere"),
        "Ova/": null_location,
        "Ova\n": null_location,
        "Ova": null_location,
        None: null_location,
    }
    raw_df = spark.createDataFrame(
        [(value,) for value in expected], "house_location string"
    )
    parsed_df = with_places(raw_df).select(
        "house_location", struct("province", "district", "neighborhood")
    )
    assert dict(parsed_df.collect()) == expected


def test_default_rules_match_supplied_table(spark, supplied):
    assert ValueRules.defaults() == ValueRules.from_table(
        load(spark, supplied, "value_rules")
    )


def test_rejects_oversized_rule_table(spark):
    rules_df = spark.range(MAX_RULES + 1).selectExpr(
        "'heating' AS field_name", "string(id) AS raw_value", "'x' AS new_value"
    )
    with pytest.raises(ValueError, match="at most"):
        ValueRules.from_table(rules_df)


def test_districts_are_counted_case_sensitively_between_early_and_late_filters(
    spark, any_limits
):
    raw_listings = [
        *[{"house_location": "Ova/Tam/Yer"}] * 99,
        {"house_location": "Ova/Tam/Yer", "house_price": "Bilgi yok"},
        *[{"house_location": "Ova/Az/Yer"}] * 99,
        {"house_location": "Ova/Az/Yer", "heating": "Bilgi yok"},
        {"house_location": "Ova/AZ/Yer"},
    ]
    rows = [listing | {"row_id": row_id} for row_id, listing in enumerate(raw_listings)]
    conversion = Conversion(
        spark.createDataFrame(create_arrow_table("raw_listings", rows)),
        ValueRules.defaults(),
    )
    assert dict(conversion.judged().groupBy("removed_at").count().collect()) == {
        None: 99,
        "house_price": 1,
        "heating": 1,
        "rare_district": 100,
    }


def test_conversion_skips_steps_for_missing_columns(spark, caplog):
    raw_df = spark.createDataFrame(
        [(1, "1.500.000 TL"), (2, "Bilgi yok")], "row_id long, house_price string"
    )
    with caplog.at_level(logging.WARNING):
        [typed_row] = Conversion(raw_df, ValueRules.defaults()).listings().collect()
    assert typed_row.asDict() == {
        "row_id": 1,
        **dict.fromkeys(TYPED_COLUMNS),
        "house_price": 1_500_000,
    }
    assert "no column house_location" in caplog.text
