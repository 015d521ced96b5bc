"""DuckDB SQL equivalents of the cleaning queries."""

from hearthmark.operators.conversion import CONVERSION_STAGES, EARLY_STEPS, LATE_STEPS
from hearthmark.queries.shared_sql import (
    WHITESPACE_PATTERN,
    iqr_filter_ctes,
    deduplicate_listings_sql,
    lowercase_sql,
    neighbor_edge_ctes,
    lof_scores_sql,
    non_null_list_sql,
    trim_sql,
)
from hearthmark.schema import HOME_KEY_COLUMNS, PLACE_COLUMNS, TYPED_COLUMNS


def blocked(field: str) -> str:
    """Build a SQL predicate that checks whether a rule blocks the field's raw value."""
    blocked_values_sql = f"SELECT raw_value FROM value_rules WHERE field_name = '{field}' AND new_value IS NULL"
    return f"coalesce(ad.{field} IN ({blocked_values_sql}), false)"


def _replacement_sql(field: str) -> str:
    return f"(SELECT new_value FROM value_rules WHERE field_name = '{field}' AND raw_value = ad.{field})"


def _recode_sql(field: str) -> str:
    return f"coalesce({_replacement_sql(field)}, ad.{field})"


def _parse_signed_int_sql(expr: str, sql_type: str = "INTEGER") -> str:
    return f"try_cast(regexp_extract({trim_sql(expr)}, '^[+-]?[0-9]+$') AS {sql_type})"


def _extract_digits_sql(field: str) -> str:
    return f"try_cast(regexp_replace(ad.{field}, '[^0-9]', '', 'g') AS INTEGER)"


def _remove_pattern_sql(expr: str, pattern: str) -> str:
    return f"regexp_replace({expr}, '{pattern}', '', 'g')"


_AMOUNT_EXPR = _parse_signed_int_sql(
    "replace(replace(ad.house_price, 'TL', ''), '.', '')", "BIGINT"
)
_GROSS_AREA_EXPR = _parse_signed_int_sql(
    _remove_pattern_sql(
        _remove_pattern_sql("ad.gross_area", f"{WHITESPACE_PATTERN}*[mM][²2]"), "[.]"
    )
)
_AGE_EXPR = "try_cast(regexp_extract(replace(ad.building_age, 'Sıfır Bina', '0'), '[0-9]+') AS INTEGER)"
_AGE_MIDPOINT_EXPR = f"""CASE ad.building_age WHEN '5-10' THEN 9 WHEN '11-15' THEN 13 WHEN '16-20' THEN 18
    WHEN '21 Ve Üzeri' THEN 22 ELSE {_AGE_EXPR} END"""

_DECIMAL_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
_ROOM_LAYOUT_PATTERN = rf"^{WHITESPACE_PATTERN}*{_DECIMAL_PATTERN}{WHITESPACE_PATTERN}*\+{WHITESPACE_PATTERN}*{_DECIMAL_PATTERN}{WHITESPACE_PATTERN}*$"
_ROOM_COUNT_EXPR = f"""try_cast(round_even(try_cast(if(contains(ad.room_count, '+'),
    regexp_extract(ad.room_count, '{_ROOM_LAYOUT_PATTERN}', 1),
    regexp_extract(ad.room_count, '{_DECIMAL_PATTERN}')) AS DOUBLE), 0) AS INTEGER)"""
_LIVING_ROOM_COUNT_EXPR = f"""try_cast(floor(try_cast(if(contains(ad.room_count, '+'),
    regexp_extract(ad.room_count, '{_ROOM_LAYOUT_PATTERN}', 2), '0') AS DOUBLE)) AS INTEGER)"""

_TYPED_COLUMN_EXPRS = {
    **{name: f"ad.{name}" for name in TYPED_COLUMNS},
    **{name: lowercase_sql(f"place.{name}") for name in PLACE_COLUMNS},
    **{
        name: _recode_sql(name)
        for name in (
            "heating",
            "property_type",
            "furnished",
            "deed_status",
            "credit_eligible",
        )
    },
    "house_price": f"if({_AMOUNT_EXPR} > 100000, {_AMOUNT_EXPR}, NULL)",
    "gross_area": f"if({_GROSS_AREA_EXPR} > 1000, {_GROSS_AREA_EXPR} // 10, {_GROSS_AREA_EXPR})",
    "net_area": _parse_signed_int_sql(
        _remove_pattern_sql(
            _remove_pattern_sql("ad.net_area", f"{WHITESPACE_PATTERN}*[mM][²2]"), "[./]"
        )
    ),
    "room_count": f"if({_LIVING_ROOM_COUNT_EXPR} IS NULL, NULL, {_ROOM_COUNT_EXPR})",
    "living_room_count": f"if({_ROOM_COUNT_EXPR} IS NULL, NULL, {_LIVING_ROOM_COUNT_EXPR})",
    "bathroom_count": _parse_signed_int_sql(_recode_sql("bathroom_count")),
    "floor_number": f"""if({_replacement_sql('floor_number')} IS NULL,
        {_extract_digits_sql('floor_number')}, {_parse_signed_int_sql(_replacement_sql('floor_number'))})""",
    "total_floors": _extract_digits_sql("total_floors"),
    "building_age": _AGE_EXPR,
}


def typed_columns_sql(*names: str, **overrides: str) -> str:
    """Build a SELECT list for the given typed columns (default: all), with optional expression overrides."""
    column_exprs = _TYPED_COLUMN_EXPRS | overrides
    return ", ".join(
        f"{column_exprs[name]} AS {name}" for name in names or TYPED_COLUMNS
    )


_PARENTHESES_PATTERN = r"\(.*\)"
PARSED_LOCATIONS = rf"""(
    WITH cut AS (
        SELECT row_id,
            CASE WHEN contains(house_location, '/') THEN 'slash'
                WHEN contains(house_location, chr(10)) THEN 'newline'
                WHEN contains(house_location, '-') THEN 'dash' END AS location_format,
            CASE location_format
                WHEN 'slash' THEN string_split(house_location, '/')
                WHEN 'dash' THEN string_split(house_location, '-')
                WHEN 'newline' THEN list_filter(
                    regexp_split_to_array(house_location, '{WHITESPACE_PATTERN}+'),
                    lambda word: word <> '' AND NOT contains(word, 'Mah.')) END AS pieces
        FROM raw_listings),
    joined AS (
        SELECT * REPLACE (CASE
            WHEN location_format = 'newline' AND len(pieces) = 4
                THEN pieces[:2] || [pieces[3] || ' ' || pieces[4]]
            WHEN location_format = 'dash'
                THEN [pieces[1], replace(pieces[2], {trim_sql('pieces[1]')}, '')] || pieces[3:]
            ELSE pieces END AS pieces)
        FROM cut),
    tidied AS (
        SELECT * REPLACE (list_transform(CASE location_format
            WHEN 'slash' THEN pieces[:-2] || [{_remove_pattern_sql('pieces[-1]', 'Mah[.]|Mh[.]|Köyü|Bld[.]')}]
            WHEN 'dash' THEN pieces[:-2]
                || [{_remove_pattern_sql(_remove_pattern_sql('pieces[-1]', _PARENTHESES_PATTERN), 'Mahallesi|Köyü|Bld[.]')}]
            ELSE list_transform(pieces, lambda word: {_remove_pattern_sql('word', _PARENTHESES_PATTERN)}) END,
            lambda piece: {trim_sql('piece')}) AS pieces)
        FROM joined)
    SELECT row_id, location_format,
        pieces[1] <> '' AND pieces[2] <> '' AND pieces[-1] <> '' AS complete,
        if(complete, pieces[1], NULL) AS province,
        if(complete, pieces[2], NULL) AS district,
        if(complete, pieces[-1], NULL) AS neighborhood
    FROM tidied)"""
ADS_WITH_LOCATIONS = f"raw_listings ad JOIN {PARSED_LOCATIONS} place USING (row_id)"
ANY_BLOCKED = " OR ".join(map(blocked, EARLY_STEPS + LATE_STEPS))

FLAG_BLOCKED_LISTINGS = f"""
SELECT row_id, len(blocked_columns) = 0 AS kept, blocked_columns[1] AS first_blocked, blocked_columns
FROM (
    SELECT row_id,
        {non_null_list_sql(f"if({blocked(name)}, '{name}', NULL)" for name in EARLY_STEPS + LATE_STEPS)}
            AS blocked_columns
    FROM raw_listings ad)"""

RECODE_CATEGORIES = f"""
SELECT row_id,
    {typed_columns_sql('heating', 'property_type', 'furnished', 'deed_status', 'credit_eligible')}
FROM raw_listings ad"""

PARSE_PRICES = f"""
SELECT row_id, {_AMOUNT_EXPR} AS amount, {typed_columns_sql('house_price')},
    CASE WHEN ad.house_price IS NULL OR ad.house_price = 'Bilgi yok' THEN 'missing'
        WHEN amount IS NULL THEN 'unreadable'
        WHEN amount <= 100000 THEN 'too_low' ELSE 'ok' END AS status
FROM raw_listings ad"""

PARSE_AREAS = f"""
SELECT row_id, {typed_columns_sql('gross_area', 'net_area')},
    coalesce({_GROSS_AREA_EXPR} > 1000, false) AS gross_rescaled
FROM raw_listings ad"""

PARSE_FLOORS = f"SELECT row_id, {typed_columns_sql('floor_number', 'total_floors')} FROM raw_listings ad"

PARSE_BUILDING_AGE = f"""
SELECT row_id, {_AGE_EXPR} AS building_age, {_AGE_MIDPOINT_EXPR} AS age_midpoint FROM raw_listings ad"""

PARSE_ROOMS = f"""
SELECT row_id, {typed_columns_sql('room_count', 'living_room_count', 'bathroom_count')}
FROM raw_listings ad"""

SPLIT_LOCATIONS = f"SELECT row_id, location_format, {typed_columns_sql(*PLACE_COLUMNS)} FROM {PARSED_LOCATIONS} place"

FILTER_RARE_DISTRICTS = f"""
SELECT row_id, {typed_columns_sql(*PLACE_COLUMNS)},
    count(*) OVER (PARTITION BY place.district) AS district_rows
FROM {PARSED_LOCATIONS} place WHERE complete QUALIFY district_rows >= 100"""

_PARSED_VALUE_EXPRS = {
    "house_price": _AMOUNT_EXPR,
    "house_location": "place.district",
    **{name: _TYPED_COLUMN_EXPRS[name] for name in EARLY_STEPS[2:-1]},
}
_UNPARSED_VALUE_EXPRS = ", ".join(
    f"if(({expr}) IS NULL AND NOT {blocked(name)}, ad.{name}, NULL) AS {name}"
    for name, expr in _PARSED_VALUE_EXPRS.items()
)
QUARANTINE_UNREADABLE_CELLS = f"""
SELECT *, if({trim_sql('raw_value')} = '', 'blank', 'unreadable') AS reason
FROM (SELECT row_id, {_UNPARSED_VALUE_EXPRS} FROM {ADS_WITH_LOCATIONS})
    UNPIVOT (raw_value FOR field_name IN ({', '.join(_PARSED_VALUE_EXPRS)}))"""

_CONVERSION_CTES = f"""
early AS MATERIALIZED (
    SELECT row_id, {typed_columns_sql()}, place.district AS written_district,
        CASE {' '.join(f"WHEN {blocked(name)} THEN '{name}'" for name in EARLY_STEPS)}
            WHEN place.district IS NULL THEN 'house_location' END AS early_stage,
        CASE {' '.join(f"WHEN {blocked(name)} THEN '{name}'" for name in LATE_STEPS)} END AS late_stage
    FROM {ADS_WITH_LOCATIONS}),
judged AS MATERIALIZED (
    SELECT *, coalesce(
        early_stage,
        if(count(*) FILTER (early_stage IS NULL) OVER (PARTITION BY written_district) < 100,
            'rare_district', NULL),
        late_stage) AS stage
    FROM early),
converted AS (SELECT row_id, {', '.join(TYPED_COLUMNS)} FROM judged WHERE stage IS NULL)"""

CONVERT_LISTINGS = f"WITH {_CONVERSION_CTES} FROM converted"

DEDUP_KEEP_FIRST = f"""
SELECT *, count(*) OVER home AS copies FROM listings
WINDOW home AS (PARTITION BY {', '.join(HOME_KEY_COLUMNS)})
QUALIFY listing_id = min(listing_id) OVER home"""

CLEANING_CTES = f"""{_CONVERSION_CTES},
homes AS MATERIALIZED {deduplicate_listings_sql('converted', 'row_id')},
{iqr_filter_ctes('homes')},
{neighbor_edge_ctes('fenced', 'row_id')},
clean AS MATERIALIZED (
    FROM fenced WHERE row_id NOT IN (SELECT id FROM {lof_scores_sql()} WHERE lof > 1.15))"""

CLEAN_LISTINGS = f"WITH {CLEANING_CTES} FROM clean"

CLEAN_STAGE_AUDIT = f"""
WITH {CLEANING_CTES},
fates AS (
    SELECT coalesce(stage, CASE
        WHEN row_id NOT IN (SELECT row_id FROM homes) THEN 'duplicates'
        WHEN row_id NOT IN (SELECT row_id FROM fenced) THEN 'iqr'
        WHEN row_id NOT IN (SELECT row_id FROM clean) THEN 'lof' END) AS fate
    FROM judged),
stages AS (
    SELECT unnest({[*CONVERSION_STAGES, 'duplicates', 'iqr', 'lof']}) AS stage,
        unnest(range(1, 19))::INTEGER AS stage_no),
counted AS (
    SELECT stage_no, stage, count(fate) AS rows_removed,
        ((SELECT count(*) FROM fates) - sum(count(fate)) OVER (ORDER BY stage_no))::BIGINT AS rows_out
    FROM stages LEFT JOIN fates ON fate = stage GROUP BY stage_no, stage)
SELECT stage_no, stage, rows_out + rows_removed AS rows_in, rows_removed, rows_out,
    100 * rows_removed / nullif(rows_in, 0) AS removed_pct
FROM counted"""

NEIGHBORHOOD_RANKING_REPORT = f"""
WITH {CLEANING_CTES}
SELECT neighborhood, count(*) AS listing_count,
    row_number() OVER (ORDER BY count(*) DESC, neighborhood) AS rank_no
FROM clean GROUP BY neighborhood"""

_DEFERRED_COLUMNS = ("furnished", "deed_status", "credit_eligible")
_LENIENT_COLUMN_EXPRS = typed_columns_sql(
    house_price=_AMOUNT_EXPR,
    building_age=_AGE_MIDPOINT_EXPR,
    **{name: f"place.{name}" for name in PLACE_COLUMNS},
    **{name: f"ad.{name}" for name in _DEFERRED_COLUMNS},
)
_LENIENT_BLOCK_CONDITIONS = [
    blocked(name) for name in (*EARLY_STEPS, "house_price") if name != "building_age"
]
CLEAN_LISTINGS_LENIENT = f"""
WITH converted AS MATERIALIZED (
    SELECT row_id, {_LENIENT_COLUMN_EXPRS} FROM {ADS_WITH_LOCATIONS}
    WHERE complete AND NOT ({' OR '.join(_LENIENT_BLOCK_CONDITIONS)})
        AND ad.room_count IS DISTINCT FROM '9+ Oda'
        AND (NOT {blocked('building_age')} OR ad.building_age IN ('5-10', '11-15', '16-20'))),
homes AS MATERIALIZED {deduplicate_listings_sql('converted', 'row_id')},
{neighbor_edge_ctes('homes', 'row_id')}
SELECT * REPLACE ({typed_columns_sql(*_DEFERRED_COLUMNS)}) FROM homes ad
WHERE row_id NOT IN (SELECT id FROM {lof_scores_sql()} WHERE lof > 1.22)
    AND NOT ({' OR '.join(map(blocked, _DEFERRED_COLUMNS))})"""
