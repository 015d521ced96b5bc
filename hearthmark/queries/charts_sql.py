"""DuckDB reference SQL for the chart queries."""

from itertools import permutations, product

from hearthmark.queries.cleaning_sql import CLEANING_CTES
from hearthmark.queries.shared_sql import (
    cells,
    iqr_filter_ctes,
    deduplicate_listings_sql,
)
from hearthmark.schema import MEASURES

EXPLORATION_REPORT = f"""
WITH {CLEANING_CTES}
SELECT district, count(*) AS listing_count, count(DISTINCT neighborhood) AS neighborhood_count,
    avg(house_price) AS mean_price, min(house_price) AS min_price,
    quantile_cont(house_price, 0.25) AS q1_price, quantile_cont(house_price, 0.5) AS median_price,
    quantile_cont(house_price, 0.75) AS q3_price, max(house_price) AS max_price
FROM clean GROUP BY district"""

DISTRICT_PRICE_SUMMARY = f"""
WITH {iqr_filter_ctes(deduplicate_listings_sql('listings', 'listing_id'))}
SELECT district, listing_count, mean_price, coalesce(kept, 0) AS kept_count, kept_mean_price,
    row_number() OVER (ORDER BY kept_count DESC, district) AS rank_no
FROM (SELECT district, count(*) AS listing_count, avg(house_price) AS mean_price
    FROM listings WHERE district IS NOT NULL GROUP BY district)
LEFT JOIN (SELECT district, count(*) AS kept, avg(house_price) AS kept_mean_price
    FROM fenced GROUP BY district) USING (district)"""

PRICE_HISTOGRAM = """
WITH layout AS (
    SELECT count(house_price) AS n, min(house_price) AS low, max(house_price)::HUGEINT - low AS span,
        quantile_cont(house_price, 0.75) - quantile_cont(house_price, 0.25) AS spread,
        if(span = 0, 1, ceil(span / least(
            span / (log2(n) + 1), 2 * nullif(spread, 0) / n ** (1 / 3))))::INTEGER AS bins
    FROM listings HAVING count(house_price) > 0),
placed AS (
    SELECT (SELECT least(bins - 1, (house_price::HUGEINT - low) * bins // nullif(span, 0)) FROM layout)
        AS bin_no, count(*) AS found
    FROM listings WHERE house_price IS NOT NULL GROUP BY 1)
SELECT bin_no,
    if(span = 0, low - 0.5, low + bin_no * span / bins) AS bin_low,
    if(span = 0, low + 0.5, low + (bin_no + 1) * span / bins) AS bin_high,
    coalesce(found, 0) AS listing_count
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM layout) LEFT JOIN placed USING (bin_no)"""

PRICE_DENSITY = """
WITH prices AS (
    SELECT house_price AS x, stddev_samp(x) OVER () * count(*) OVER () ** -0.2 AS h,
        min(x) OVER () AS low, max(x) OVER () AS high
    FROM listings WHERE house_price IS NOT NULL),
curve AS (
    SELECT point_no, low + point_no * ((high::DOUBLE - low) / 199) AS grid_price,
        avg(exp(-(((grid_price - x) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, low + point_no * ((high::DOUBLE - low) / 199) AS grid_price
        FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM prices WHERE low < high))
    GROUP BY point_no, low, high)
SELECT point_no, grid_price, if(height < 1e-30, 0, height) AS density FROM curve"""


def _box_stats_sql(source: str, key: str, extra_columns: str = "") -> str:
    return f"""
    SELECT {key}, count(*) AS value_count, q1, median, q3,
        least(q1, min(value) FILTER (value >= low)) AS whisker_low,
        greatest(q3, max(value) FILTER (value <= high)) AS whisker_high,
        count(*) FILTER (value < low) AS outliers_below,
        count(*) FILTER (value > high) AS outliers_above {extra_columns}
    FROM {source} JOIN (
        SELECT {key}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
            quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM {source} GROUP BY {key}) USING ({key})
    WHERE value IS NOT NULL GROUP BY {key}, q1, median, q3"""


BOX_STATS_BY_COLUMN = _box_stats_sql(
    cells("listings", MEASURES, "BIGINT"), "field_name"
)

BOX_OUTLIER_VALUES = f"""
WITH measures AS {cells('listings', MEASURES, 'BIGINT')},
boxes AS (
    SELECT field_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM measures GROUP BY field_name)
SELECT field_name, value, count(*) AS listing_count
FROM measures JOIN boxes USING (field_name)
WHERE value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) GROUP BY ALL"""

PRICE_BOX_BY_DISTRICT = _box_stats_sql(
    "(SELECT district, house_price AS value FROM listings)",
    "district",
    """, coalesce(list(DISTINCT value ORDER BY value) FILTER (value NOT BETWEEN low AND high), [])
        AS outlier_prices""",
)

PRICE_INTERVAL_BY_AREA = """
SELECT district, net_area, count(*) AS listing_count, avg(house_price) AS mean_price,
    mean_price - 1.96 * stddev_samp(house_price) / sqrt(listing_count) AS ci_low,
    mean_price + 1.96 * stddev_samp(house_price) / sqrt(listing_count) AS ci_high
FROM listings WHERE district IS NOT NULL AND net_area IS NOT NULL AND house_price IS NOT NULL
GROUP BY district, net_area"""

PRICE_LINE_MEANS = """
SELECT house_price, building_age, count(*) AS listing_count, avg(net_area) AS mean_net_area,
    any_value(mean_age) AS mean_age_at_price
FROM (
    SELECT *, avg(building_age) OVER (PARTITION BY house_price) AS mean_age
    FROM listings WHERE house_price IS NOT NULL AND building_age IS NOT NULL)
GROUP BY house_price, building_age"""

PRICE_AREA_SCATTER = """
SELECT neighborhood, house_price, net_area, count(*) AS listing_count FROM listings
WHERE neighborhood IS NOT NULL AND house_price IS NOT NULL AND net_area IS NOT NULL GROUP BY ALL"""

AREA_PRICE_TREND = """
WITH pairs AS (
    SELECT house_price::DOUBLE AS x, net_area::DOUBLE AS y,
        regr_slope(y, x) OVER () AS slope, regr_intercept(y, x) OVER () AS intercept
    FROM listings WHERE house_price IS NOT NULL AND net_area IS NOT NULL),
line AS (
    SELECT slope, intercept, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS mean_x,
        regr_sxx(y, x) AS sxx, sum((y - intercept - slope * x) ** 2) AS errors,
        unnest(range(100))::INTEGER AS point_no
    FROM pairs GROUP BY slope, intercept HAVING n >= 3 AND low < high),
band AS (
    SELECT point_no, low + point_no * (high - low) / 99 AS grid_price,
        intercept + slope * grid_price AS fitted_area,
        1.96 * sqrt(errors / (n - 2) * (1 / n + (grid_price - mean_x) ** 2 / sxx)) AS margin
    FROM line)
SELECT * EXCLUDE (margin), fitted_area - margin AS band_low, fitted_area + margin AS band_high
FROM band"""


def _pair_stats_sql(x: str, y: str, aggregates: str) -> str:
    return f"""SELECT '{x}' AS x_name, '{y}' AS y_name, count(*) AS pair_count, {aggregates}
    FROM (SELECT {x} AS x, {y} AS y FROM listings) WHERE x IS NOT NULL AND y IS NOT NULL"""


_CORRELATION_EXPR = "if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL)"
_LINE_FIT_EXPRS = f"""if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept, {_CORRELATION_EXPR} ** 2 AS r2"""

PAIRWISE_LINE_FITS = " UNION ALL ".join(
    _pair_stats_sql(x, y, _LINE_FIT_EXPRS) for x, y in permutations(MEASURES, 2)
)

CORRELATION_MATRIX = " UNION ALL ".join(
    _pair_stats_sql(x, y, f"{_CORRELATION_EXPR} AS correlation")
    for x, y in product(MEASURES, repeat=2)
    if "gross_area" not in (x, y)
)

AGE_DISTRICT_PRICE_PIVOT = """
WITH used AS (
    FROM listings WHERE building_age IS NOT NULL AND district IS NOT NULL AND house_price IS NOT NULL)
SELECT building_age, district, count(house_price) AS listing_count,
    coalesce(avg(house_price), 0) AS mean_price
FROM (
    SELECT district, unnest((SELECT list(DISTINCT building_age) FROM used)) AS building_age
    FROM (SELECT DISTINCT district FROM used))
LEFT JOIN used USING (building_age, district) GROUP BY building_age, district"""
