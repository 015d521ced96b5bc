"""Build test tables by adding edge cases to the smallest sample dataset and shuffling the rows.

All added strings are synthetic, and many are deliberately malformed.
"""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

from hearthmark.schema import TABLE_SCHEMAS
from tests.support import read_rows, write_rows

RAW_EDGE_VALUES = {
    "house_price": [
        "+200.000",
        " 300.000 TL　",
        "9223372036854775808",
        "100.000",
        "100.001",
        "１２３",
        " ",
    ],
    "gross_area": ["1000", "1001", "-5 M²", "2147483648", "1m22", "12\x1f", "m2 90"],
    "net_area": ["/ 1.050 m²/", "9 0", "1e3", "\t"],
    "room_count": [
        "2.5+1",
        "0.5",
        "3+99999999999",
        "99999999999+1",
        "3.+1",
        "\xa03\t+\n1 ",
        "a 3.5b 2",
    ],
    "bathroom_count": ["+2", "2.0", "\xa03", "7"],
    "floor_number": ["٣", "1 2 3", "99999999999", "Zemin ", "Asma Kat"],
    "total_floors": ["", "0000000000007"],
    "building_age": ["1Sıfır Bina", "5-10 ", "21 Ve Üzeri", "99999999999", "11-15"],
    "house_location": [
        "A/B Mah.",
        "A//C",
        "A / B / Mah.",
        "A\nB",
        "\n A  B (x y) \n",
        "A\nB C(x D)y",
        "A\nB C D E",
        "A\nB (x) C Mah.",
        "A-B A (x) Köyü",
        " A -A-C",
        "-B-C",
        "A-B-(x) C (y) Bld.",
        "İİ/IŞIK/İz",
    ],
    "heating": ["kombi", "Kombi ", ""],
    "scraped_at": [
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc),
        datetime(2025, 1, 2, tzinfo=timezone.utc),
    ],
}

LISTING_EDGE_VALUES = {
    "district": ["", " İÇ\xa0", "o'neil-yolu 5a", "tek"],
    "neighborhood": ["", "😀", "～", "İZ", "3.éski"],
    "house_price": [0, -5, 90_000_000],
    "floor_number": [-3, 1020],
    "net_area": [0, 35],
    "heating": [""],
}

REQUEST_EDGE_VALUES = {
    "net_area": [39, 40, 500, 501],
    "floor_number": [-3, -2, 30],
    "district": ["\xa0Seçiniz\n", "seçiniz", " ", "İç"],
    "neighborhood": ["", "İz"],
    "heating": ["kombi"],
}


def _make_row_variants(
    rows: list[dict], key_column: str, edge_values: dict[str, list]
) -> list[dict]:
    """Return copies of rows with new keys, each with one column set to an edge value or null."""
    overrides = [
        {name: value} for name, values in edge_values.items() for value in values
    ]
    overrides += [
        {name: None} for name in rows[0] if name not in (key_column, "requested_at")
    ]
    return [
        rows[i] | override | {key_column: -1 - i}
        for i, override in enumerate(overrides * 2)
    ]


def _extend_raw_listings(rows: list[dict]) -> list[dict]:
    skewed = [
        row | {"house_location": f"Il / Ilce / Semt {row['row_id'] % 7}"}
        for row in rows[::2]
    ]
    duplicates = [skewed[i % 4] | {"row_id": 2**60 + i} for i in range(200)]
    return (
        skewed
        + rows[1::2]
        + duplicates
        + _make_row_variants(skewed, "row_id", RAW_EDGE_VALUES)
        + [{"row_id": 0}]
    )


def _listings(rows: list[dict]) -> list[dict]:
    complete_rows = [row for row in rows if None not in row.values()]
    duplicates = [
        complete_rows[0] | {"listing_id": 2**60 + i, "usage_status": str(i % 90)}
        for i in range(250)
    ]
    null_bathrooms = [
        row | {"listing_id": 2**40 + i, "district": "susuz", "bathroom_count": None}
        for i, row in enumerate(complete_rows[:20])
    ]
    small_district = [
        row | {"listing_id": 2**41 + i, "district": "az"}
        for i, row in enumerate(complete_rows[:19])
    ]
    variants = _make_row_variants(complete_rows, "listing_id", LISTING_EDGE_VALUES)
    return (
        rows
        + duplicates
        + null_bathrooms
        + small_district
        + variants
        + [{"listing_id": 0}]
    )


def _extend_price_requests(rows: list[dict]) -> list[dict]:
    return (
        rows
        + rows[:3] * 50
        + _make_row_variants(rows, "request_id", REQUEST_EDGE_VALUES)
    )


def _extend_predictions(rows: list[dict]) -> list[dict]:
    def make_predictions(model_name: str, price_pairs: list[tuple]) -> list[dict]:
        return [
            dict(
                listing_id=1,
                model_name=model_name,
                split_name=split,
                actual_price=y,
                predicted_price=y_pred,
            )
            for split in ("train", "test", "cv")
            for y, y_pred in price_pairs
        ]

    return (
        rows
        + make_predictions("constant", [(3_500_000, 3_400_000.0), (3_500_000, 1.0)])
        + make_predictions(
            "signs", [(0, 5.0), (-100, 300.0), (100, 105.0), (200, -7.0)]
        )
        + make_predictions(
            "useless",
            [(None, 1.0), (5, None), (5, math.nan), (7, math.inf), (9, -math.inf)],
        )
    )


def _extend_saved_models(rows: list[dict]) -> list[dict]:
    all_artifacts = ["encoder", None, "model", "scaler", "model", "feature_info"]
    return rows + [
        {
            "model_id": 100,
            "folder_name": "model_9",
            "artifacts": [],
            "model_name": "boosting_a",
        },
        {
            "model_id": 101,
            "folder_name": "model_9",
            "artifacts": all_artifacts,
            "intercept": -100.0,
        },
        {"model_id": 102, "folder_name": "Model_99", "artifacts": all_artifacts},
        {"model_id": 103, "folder_name": "modelX9", "artifacts": all_artifacts},
    ]


def _extend_model_features(rows: list[dict]) -> list[dict]:
    features = [
        ("net_area", 1000.5, 100.0, 0.0),
        ("room_count", 7.0, 3.0, None),
        ("balconies", 8.0, 2.0, 4.0),
        ("building_age", 9.0, None, None),
        ("heating_Kombi", 64.0, None, None),
        ("heating_", 0.0, None, None),
        ("Heating_Merkezi", 3.0, None, None),
        ("furnished_Hayır", -2.0, None, None),
        ("neighborhood_a_b", 1.0, None, None),
        ("neighborhood_c", 1.0, None, None),
    ]
    columns = ("model_id", "feature_no", "feature", "effect", "center", "spread")
    return rows + [
        dict(zip(columns, (model_id, i // 2, *feature)))
        for model_id in (100, 101, 999)
        for i, feature in enumerate(features)
    ]


def _extend_value_rules(rows: list[dict]) -> list[dict]:
    rules = [
        ("floor_number", "Asma Kat", "yarım"),
        ("net_area", "Bilgi yok", None),
        ("heating", "", "Yok"),
        ("usage_status", "Boş", None),
    ]
    columns = ("rule_id", "field_name", "raw_value", "new_value")
    return rows + [
        dict(zip(columns, (1000 + i, *rule))) for i, rule in enumerate(rules)
    ]


_EDGE_CASE_BUILDERS = {
    "raw_listings": _extend_raw_listings,
    "listings": _listings,
    "price_requests": _extend_price_requests,
    "predictions": _extend_predictions,
    "saved_models": _extend_saved_models,
    "model_features": _extend_model_features,
    "value_rules": _extend_value_rules,
}


def build(source: str, target: Path) -> str:
    """Write the edge-case tables to ``target`` and return its path."""
    for name in TABLE_SCHEMAS:
        rows = _EDGE_CASE_BUILDERS.get(name, list)(read_rows(source, name))
        random.Random(1).shuffle(rows)
        write_rows(target, name, rows)
    return str(target)
