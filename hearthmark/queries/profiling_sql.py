"""DuckDB SQL equivalents of the profiling queries."""

from hearthmark.queries.shared_sql import cells, iqr_filter_ctes, non_null_list_sql
from hearthmark.schema import (
    CATEGORY_COLUMNS,
    CHOICE_COLUMNS,
    CODED_COLUMNS,
    MEASURES,
    NUMERIC_FEATURES,
    RAW_TEXT_COLUMNS,
    TYPED_COLUMNS,
)

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count({name}) AS non_null_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER ({name} = 'Bilgi yok') AS no_info_count,
        count(DISTINCT {name}) AS distinct_count
    FROM raw_listings""" for name in RAW_TEXT_COLUMNS
)

RAW_SPELLING_COUNTS = f"""
SELECT field_name, raw_value, row_count,
    row_number() OVER (PARTITION BY field_name ORDER BY row_count DESC, raw_value) AS rank_no,
    CASE WHEN rule_id IS NULL THEN 'none' WHEN new_value IS NULL THEN 'block' ELSE 'recode' END
        AS rule_action,
    new_value
FROM (
    SELECT field_name, value AS raw_value, count(*) AS row_count
    FROM {cells('raw_listings', CODED_COLUMNS)} WHERE value IS NOT NULL GROUP BY ALL)
LEFT JOIN value_rules USING (field_name, raw_value)"""

DISTINCT_COMPLETE_ROWS = f"""
WITH complete AS (
    FROM (SELECT DISTINCT {', '.join(RAW_TEXT_COLUMNS)} FROM raw_listings)
    WHERE COLUMNS(*) IS NOT NULL)
SELECT field_name, value AS raw_value, row_count, coalesce(found, 0) AS complete_distinct_count
FROM (SELECT *, count(*) AS row_count FROM {cells('raw_listings', CHOICE_COLUMNS)} GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) AS found FROM {cells('complete', CHOICE_COLUMNS)} GROUP BY ALL)
    USING (field_name, value)
WHERE value IS NOT NULL"""

PRUNE_CATEGORY_LEVELS = f"""
WITH {iqr_filter_ctes('listings')}
SELECT field_name, value AS level, rows_before, coalesce(kept, 0) AS rows_after,
    kept IS NULL AS unused,
    if(unused, NULL, count(kept) OVER (PARTITION BY field_name ORDER BY value) - 1)::INTEGER AS level_no
FROM (SELECT *, count(*) AS rows_before FROM {cells('listings', CATEGORY_COLUMNS)} GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) AS kept FROM {cells('fenced', CATEGORY_COLUMNS)} GROUP BY ALL)
    USING (field_name, value)
WHERE value IS NOT NULL"""

_SUSPECT_CHECK_EXPRS = (
    "if(house_price < 1000000, 'cheap', NULL)",
    "if(gross_area IN (25, 40, 1250), 'gross_area', NULL)",
    "if(net_area = 35, 'net_area', NULL)",
    "if(building_age IS NULL, 'no_age', NULL)",
)
INSPECT_SUSPECT_LISTINGS = f"""
FROM (
    SELECT listing_id, {non_null_list_sql(_SUSPECT_CHECK_EXPRS)} AS probes,
        house_price, gross_area, net_area, building_age, district, house_url
    FROM listings)
WHERE len(probes) > 0"""

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count({name}) AS value_count, avg({name}) AS mean_value,
        stddev_samp({name}) AS std_value, min({name})::BIGINT AS min_value,
        quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.5) AS median,
        quantile_cont({name}, 0.75) AS q3, max({name})::BIGINT AS max_value
    FROM listings"""
    for name in MEASURES
)

LISTING_VALUE_COUNTS = f"""
SELECT field_name, value AS value_text, count(*) AS listing_count,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, value) AS rank_no
FROM {cells('listings', CATEGORY_COLUMNS + NUMERIC_FEATURES[2:])}
WHERE value IS NOT NULL GROUP BY field_name, value"""

LISTING_COLUMN_OVERVIEW = " UNION ALL ".join(f"""SELECT '{name}' AS field_name,
        CASE typeof(min({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'bigint' END
            AS data_type,
        count({name}) AS non_null_count, count(*) AS row_count
    FROM listings""" for name in ("listing_id", *TYPED_COLUMNS))
