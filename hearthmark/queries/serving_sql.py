"""DuckDB SQL equivalents of the serving queries."""

from hearthmark.queries.cleaning_sql import CLEANING_CTES
from hearthmark.queries.shared_sql import (
    ALL_MEASURES_NOT_NULL,
    place_key,
    non_null_list_sql,
    trim_sql,
)
from hearthmark.schema import (
    CATEGORY_FEATURES,
    NUMERIC_FEATURES,
    PLACE_COLUMNS,
    REQUEST_NUMERIC_FEATURES,
)

NORMALIZED_REQUESTS = f"""(
    SELECT DISTINCT * REPLACE (
        {', '.join(f'{place_key(name)} AS {name}' for name in PLACE_COLUMNS)},
        coalesce(heating, 'Kombi') AS heating, coalesce(furnished, 'Hayır') AS furnished)
    FROM price_requests)"""

_VALIDATION_RULES = {
    "net_area": "net_area BETWEEN 40 AND 500",
    "room_count": "room_count BETWEEN 1 AND 10",
    "living_room_count": "living_room_count BETWEEN 0 AND 4",
    "bathroom_count": "bathroom_count BETWEEN 1 AND 5",
    "building_age": "building_age BETWEEN 0 AND 50",
    "floor_number": "floor_number BETWEEN -2 AND 30",
    "total_floors": "total_floors BETWEEN 1 AND 30",
    "district": f"{trim_sql('district')} NOT IN ('', 'Seçiniz')",
    "neighborhood": f"{trim_sql('neighborhood')} NOT IN ('', 'Seçiniz')",
}
VALIDATE_REQUESTS = f"""
SELECT request_id, len(violations) = 0 AS is_valid, violations
FROM (
    SELECT DISTINCT request_id,
        {non_null_list_sql(f"if({predicate}, NULL, '{name}')" for name, predicate in _VALIDATION_RULES.items())} AS violations
    FROM price_requests)"""

CHECK_SAVED_MODELS = """
SELECT model_id, folder_name, model_name, performance.test_tpr2 AS test_tpr2,
    list_filter(['model', 'scaler', 'feature_info', 'encoder'],
        lambda wanted: NOT list_contains(artifacts, wanted)) AS missing_artifacts,
    len(missing_artifacts) = 0 AS is_complete,
    row_number() OVER (ORDER BY folder_name DESC, model_id DESC) = 1 AS is_latest
FROM saved_models WHERE starts_with(folder_name, 'model_')"""

_LATEST_MODEL_TERMS_CTE = f"""terms AS (
    SELECT model_id, intercept, list(model_features) FILTER (feature IS NOT NULL) AS features
    FROM ({CHECK_SAVED_MODELS}) JOIN saved_models USING (model_id)
    LEFT JOIN model_features USING (model_id)
    WHERE is_latest AND is_complete AND intercept IS NOT NULL GROUP BY model_id, intercept)"""


def _prediction_sql(numeric_features: tuple[str, ...]) -> str:
    return f"""intercept + coalesce(list_sum(list_transform(features, lambda term:
        term.effect * if(term.center IS NULL,
            list_contains([{', '.join(f"'{name}_' || {name}" for name in CATEGORY_FEATURES)}],
                term.feature)::DOUBLE,
            (CASE term.feature {' '.join(f"WHEN '{name}' THEN {name}" for name in numeric_features)}
                ELSE 0 END - term.center) / coalesce(nullif(term.spread, 0), 1)))), 0)"""


QUOTES = f"""
WITH {_LATEST_MODEL_TERMS_CTE},
priced AS (
    SELECT request_id, model_id, requested_at, greatest(0, {_prediction_sql(REQUEST_NUMERIC_FEATURES)}) AS price
    FROM {NORMALIZED_REQUESTS} JOIN ({VALIDATE_REQUESTS}) USING (request_id) JOIN terms ON is_valid)
SELECT request_id, model_id, price, price * 0.9 AS price_low, price * 1.1 AS price_high,
    replace(format('{{:,}}', round_even(price, 0)::HUGEINT), ',', '.') || ' TL' AS price_text,
    requested_at
FROM priced"""

SCORE_REQUESTS = f"SELECT * EXCLUDE (requested_at) FROM ({QUOTES})"

EVALUATE_SAVED_MODEL = f"""
WITH {CLEANING_CTES}, {_LATEST_MODEL_TERMS_CTE},
priced AS (
    SELECT unnest(['all', 'price_range', 'district']) AS scope,
        unnest(['all', if(house_price < 3500000, 'low', 'high'), district]) AS segment,
        house_price::DOUBLE AS y, {_prediction_sql(NUMERIC_FEATURES)} AS p
    FROM clean, terms WHERE {ALL_MEASURES_NOT_NULL})
SELECT scope, segment, count(*) AS row_count, 1 - avg((p - y) ** 2) / nullif(var_pop(y), 0) AS r2,
    sqrt(avg((p - y) ** 2)) AS rmse, avg(abs(p - y)) AS mae, median(abs(p - y)) AS median_ae,
    100 * avg(abs(p - y) / y) AS mape, sqrt(avg((ln(1 + greatest(p, 0)) - ln(1 + y)) ** 2)) AS rmsle,
    1 - avg(if(abs(p - y) / y <= 0.05, 0, (p - y) ** 2)) / nullif(var_pop(y), 0) AS tpr2_5
FROM priced WHERE isfinite(p) GROUP BY scope, segment"""

PLACE_PRICES = f"""
SELECT {place_key('district')} AS district, {place_key('neighborhood')} AS neighborhood,
    count(*) AS listing_count, avg(house_price) AS mean_price
FROM listings WHERE district IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2"""


def _label(name: str) -> str:
    return rf"""coalesce(array_to_string(list_transform(range(1, len({name}) + 1), lambda place: if(
        regexp_matches({name}[place], '\pL') AND NOT regexp_matches({name}[place - 1], '[\pL\pM]'),
        upper({name}[place]), {name}[place])), ''), '')"""


BUILD_PLACE_LOOKUP = f"""
SELECT district, neighborhood,
    (row_number() OVER (PARTITION BY district ORDER BY neighborhood))::INTEGER AS option_no,
    {_label('district')} AS district_label, {_label('neighborhood')} AS neighborhood_label,
    listing_count, mean_price
FROM ({PLACE_PRICES})"""

DISTRICT_MENUS = f"""
SELECT district, district_label, ceil(option_no / 10000)::BIGINT AS page_no,
    list(neighborhood ORDER BY option_no) AS neighborhoods,
    list(mean_price ORDER BY option_no) AS mean_prices
FROM ({BUILD_PLACE_LOOKUP}) GROUP BY ALL"""

REQUEST_PLACE_PRICES = f"""
WITH known AS ({PLACE_PRICES})
SELECT request_id, district, neighborhood,
    CASE WHEN known.listing_count IS NOT NULL THEN 'known'
        WHEN district IN (SELECT district FROM known) THEN 'unknown_neighborhood'
        ELSE 'unknown_district' END AS place_status,
    coalesce(known.listing_count, 0) AS listing_count, mean_price
FROM {NORMALIZED_REQUESTS} LEFT JOIN known USING (district, neighborhood)"""

MODEL_FEATURE_GAPS = f"""
SELECT model_id, numeric_features,
    list_filter(numeric_features, lambda one: NOT list_contains(supplied, one)) AS missing_in_requests,
    list_filter(supplied, lambda one: NOT list_contains(numeric_features, one)) AS unused_by_model
FROM (
    SELECT model_id, {list(REQUEST_NUMERIC_FEATURES)} AS supplied,
        coalesce(list(feature ORDER BY feature_no, feature) FILTER (center IS NOT NULL), [])
            AS numeric_features
    FROM saved_models LEFT JOIN model_features USING (model_id) GROUP BY model_id)"""

_CATEGORY_LEVEL_PATTERN = f"(?s)^({'|'.join(CATEGORY_FEATURES)})_(.*)"
GROUPED_FEATURE_EFFECTS = f"""
SELECT model_id, category, level, effect,
    if(category IN ('heating', 'province', 'furnished') AND peak > 0 AND model_name IN
        ('random_forest', 'gradient_boosting', 'boosting_a', 'boosting_b', 'boosting_c'),
        effect / peak, effect) AS grouped_effect
FROM (
    SELECT *, regexp_extract(feature, '{_CATEGORY_LEVEL_PATTERN}', 1) AS category,
        regexp_extract(feature, '{_CATEGORY_LEVEL_PATTERN}', 2) AS level,
        max(effect) OVER (PARTITION BY model_id, category) AS peak
    FROM model_features WHERE regexp_matches(feature, '{_CATEGORY_LEVEL_PATTERN}'))
LEFT JOIN saved_models USING (model_id)"""

NEIGHBORHOOD_EFFECT_EXTREMES = """
WITH ordered AS (
    SELECT model_id, feature[14:] AS neighborhood, effect,
        count(*) OVER model AS neighborhood_count, avg(effect) OVER model AS mean_effect,
        row_number() OVER (model ORDER BY effect DESC, feature_no, feature) AS place
    FROM model_features WHERE starts_with(feature, 'neighborhood_')
    WINDOW model AS (PARTITION BY model_id))
FROM (
    SELECT model_id, unnest(['top', 'bottom']) AS side,
        unnest([place, neighborhood_count + 1 - place])::INTEGER AS rank_no,
        * EXCLUDE (model_id, place)
    FROM ordered)
WHERE rank_no <= 5"""
