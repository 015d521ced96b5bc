"""DuckDB SQL equivalents of the streaming queries."""

from hearthmark.queries.cleaning_sql import (
    ANY_BLOCKED,
    ADS_WITH_LOCATIONS,
    typed_columns_sql,
)
from hearthmark.queries.outliers_sql import IQR_AUDIT
from hearthmark.queries.serving_sql import PLACE_PRICES, QUOTES
from hearthmark.queries.shared_sql import IQR_MULTIPLIERS, deduplicate_listings_sql

STREAM_CONVERT_LISTINGS = f"""
SELECT row_id, {typed_columns_sql()}, scraped_at FROM {ADS_WITH_LOCATIONS} WHERE complete AND NOT ({ANY_BLOCKED})"""

STREAM_SCREEN_OUTLIERS = f"""
SELECT row_id, district,
    CASE WHEN steps = 0 THEN 'no_fences' WHEN failed_column IS NULL THEN 'ok' ELSE 'outlier' END
        AS verdict,
    failed_column
FROM (
    SELECT row_id, district, count(step_no) AS steps,
        arg_min(field_name, step_no) FILTER ((
            CASE field_name {' '.join(f"WHEN '{name}' THEN {name}" for name in IQR_MULTIPLIERS)} END
            BETWEEN lower_bound AND upper_bound) IS NOT TRUE) AS failed_column
    FROM ({STREAM_CONVERT_LISTINGS}) LEFT JOIN ({IQR_AUDIT}) USING (district)
    GROUP BY row_id, district)"""

STREAM_DAILY_SCRAPE_QUALITY = f"""
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, count(*) AS row_count,
    count(*) FILTER (is_blocked) AS blocked_count,
    count(*) FILTER (NOT is_blocked AND district IS NULL) AS no_place_count,
    row_count - blocked_count - no_place_count AS kept_count
FROM (SELECT scraped_at, district, {ANY_BLOCKED} AS is_blocked FROM {ADS_WITH_LOCATIONS})
WHERE scraped_at IS NOT NULL GROUP BY scrape_day"""

STREAM_MERGE_FIRST_LISTINGS = (
    f"SELECT * FROM {deduplicate_listings_sql('listings', 'listing_id')}"
)

STREAM_PLACE_PRICES = PLACE_PRICES

STREAM_SCORE_REQUESTS = QUOTES
