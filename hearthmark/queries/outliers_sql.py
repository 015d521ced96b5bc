"""DuckDB SQL equivalents of the outlier queries."""

from hearthmark.queries.shared_sql import (
    IQR_MULTIPLIERS,
    iqr_filter_ctes,
    deduplicate_listings_sql,
    neighbor_edge_ctes,
    lof_scores_sql,
)
from hearthmark.schema import MEASURES

_DEDUPLICATED_LISTINGS = deduplicate_listings_sql("listings", "listing_id")

IQR_FILTER = f"""
WITH {iqr_filter_ctes('listings')}
SELECT listing_id, district, {', '.join(MEASURES)} FROM fenced"""

IQR_AUDIT = f"WITH {iqr_filter_ctes('listings')}\n" + " UNION ALL ".join(
    f"""SELECT district, '{name}' AS field_name, {step} AS step_no,
        coalesce(bounds.rows_before, 0) AS rows_before,
        {'lower_bound' if multiplier else '0::DOUBLE'} AS lower_bound,
        {'upper_bound' if multiplier else '2::DOUBLE'} AS upper_bound,
        coalesce(bounds.rows_before, 0) - coalesce(kept, 0) AS rows_removed,
        100 * rows_removed / start_rows AS removed_pct
    FROM (SELECT DISTINCT district, start_rows FROM left_0)
    LEFT JOIN bounds_{step} bounds USING (district)
    LEFT JOIN (SELECT district, count(*) AS kept FROM left_{step} GROUP BY district) USING (district)"""
    for step, (name, multiplier) in enumerate(IQR_MULTIPLIERS.items(), 1)
)

NEAREST_LISTINGS = f"""
WITH {neighbor_edge_ctes('listings', 'listing_id')}
SELECT id AS listing_id, list(neighbor ORDER BY place) AS neighbor_ids,
    max(distance) AS k_distance, avg(distance) AS mean_distance
FROM edges GROUP BY id"""

LOF_SCORES = f"""
WITH {neighbor_edge_ctes('listings', 'listing_id')}
SELECT id AS listing_id, lof, lof > 1.15 AS is_outlier FROM {lof_scores_sql()}"""

LOF_BY_DISTRICT = f"""
WITH {neighbor_edge_ctes('listings', 'listing_id', within='district')}
SELECT id AS listing_id, grp AS district, coalesce(neighbors, 0)::INTEGER AS neighbor_count, lof,
    coalesce(lof > 1.15, false) AS is_outlier
FROM points LEFT JOIN {lof_scores_sql()} USING (id)"""

_LOF_BY_NEIGHBOR_COUNT = " UNION ALL ".join(
    f"SELECT {k} AS neighbor_count, lof FROM {lof_scores_sql(k)}"
    for k in (20, 30, 40, 50, 60, 70)
)
LOF_PARAMETER_SWEEP = f"""
WITH {neighbor_edge_ctes(_DEDUPLICATED_LISTINGS, 'listing_id', 70)},
swept AS MATERIALIZED ({_LOF_BY_NEIGHBOR_COUNT}),
cuts AS (
    SELECT neighbor_count, unnest([1, 2, 3, 5, 10]) AS contamination_pct,
        unnest(quantile_cont(lof, [0.99, 0.98, 0.97, 0.95, 0.9])) AS threshold
    FROM swept GROUP BY neighbor_count)
SELECT neighbor_count, contamination_pct, threshold,
    count(*) FILTER (lof > threshold * (1 + 1e-9)) AS outlier_count
FROM cuts JOIN swept USING (neighbor_count) GROUP BY ALL"""

LOF_SCORE_CURVE = f"""
WITH {neighbor_edge_ctes(_DEDUPLICATED_LISTINGS, 'listing_id')}
SELECT rank_no, score, if(part < 1e-9, 0, part) AS normalized_score
FROM (
    SELECT row_number() OVER (ORDER BY lof DESC) AS rank_no, -lof AS score,
        (max(lof) OVER () - lof) / nullif(max(lof) OVER () - min(lof) OVER (), 0) AS part
    FROM {lof_scores_sql()})"""

LOF_THRESHOLD_SHARES = f"""
WITH {neighbor_edge_ctes(_DEDUPLICATED_LISTINGS, 'listing_id')}
SELECT threshold_no, threshold, count(*) AS point_count,
    count(*) FILTER (lof > threshold) AS outlier_count,
    100 * outlier_count / point_count AS outlier_pct,
    avg(house_price) FILTER (lof <= threshold) AS kept_mean_price
FROM (
    SELECT lof, house_price, unnest([1, 2, 3, 4]) AS threshold_no,
        unnest([1.1, 1.15, 1.22, 2.0])::DOUBLE AS threshold
    FROM points JOIN {lof_scores_sql()} USING (id))
GROUP BY threshold_no, threshold"""

IQR_REMOVAL_SUMMARY = f"""
WITH audit AS MATERIALIZED ({IQR_AUDIT}),
scopes AS (
    SELECT district, NULL AS field_name, 'district' AS scope, max(rows_before) AS starting_rows,
        sum(rows_removed)::BIGINT AS rows_removed
    FROM audit GROUP BY district
    UNION ALL
    SELECT NULL, field_name, if(field_name IS NULL, 'overall', 'column'),
        (SELECT count(*) FROM listings), sum(rows_removed)::BIGINT
    FROM audit GROUP BY ROLLUP (field_name) HAVING count(*) > 0)
SELECT *, 100 * rows_removed / starting_rows AS removed_pct FROM scopes"""

LIVING_ROOM_DISTRIBUTION = """
SELECT district, living_room_count, count(*) AS listing_count
FROM listings
WHERE living_room_count IS NOT NULL
    AND district IN (SELECT district FROM listings GROUP BY district HAVING count(*) >= 20)
GROUP BY ALL"""

LOF_SCORE_HISTOGRAM = f"""
WITH {neighbor_edge_ctes(_DEDUPLICATED_LISTINGS, 'listing_id')},
scores AS MATERIALIZED (
    SELECT -lof AS score, if(max(lof) OVER () = min(lof) OVER (), 0.5, 0) AS margin,
        min(-lof) OVER () - margin AS low, max(-lof) OVER () + margin AS high, if(margin > 0, 1, 50) AS bins
    FROM {lof_scores_sql()}),
filled AS (
    SELECT least(floor((score - low) * bins / (high - low)), bins - 1)::INTEGER AS bin_no, count(*) AS found
    FROM scores GROUP BY ALL)
SELECT bin_no, (low * (bins - bin_no) + high * bin_no) / bins AS bin_low,
    (low * (bins - bin_no - 1) + high * (bin_no + 1)) / bins AS bin_high, coalesce(found, 0) AS listing_count
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM (SELECT DISTINCT low, high, bins FROM scores))
LEFT JOIN filled USING (bin_no)"""

LOF_CONTAMINATION_LABELS = f"""
WITH {neighbor_edge_ctes(_DEDUPLICATED_LISTINGS, 'listing_id')}
SELECT id AS listing_id, lof, quantile_cont(lof, 0.95) OVER () AS threshold,
    lof > threshold * (1 + 1e-9) AS is_outlier
FROM {lof_scores_sql()}"""
