"""DuckDB SQL equivalents of the feature queries."""

from hearthmark.queries.serving_sql import NORMALIZED_REQUESTS
from hearthmark.queries.shared_sql import (
    ALL_MEASURES_NOT_NULL,
    cells,
    non_null_list_sql,
)
from hearthmark.schema import CATEGORY_FEATURES, NUMERIC_FEATURES

_MODEL_ROWS_CTE = (
    f"model_rows AS MATERIALIZED (FROM listings WHERE {ALL_MEASURES_NOT_NULL})"
)

_SCALED_FEATURE_EXPRS = ", ".join(
    f"""(coalesce({name}, 0) - (SELECT coalesce(avg({name}), 0) FROM model_rows))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM model_rows)"""
    for name in NUMERIC_FEATURES
)
_ACTIVE_FEATURES_EXPR = non_null_list_sql(
    f"""if({name} IN (SELECT {name} FROM model_rows) AND {name} > (SELECT min({name}) FROM model_rows),
        '{name}_' || {name}, NULL)"""
    for name in CATEGORY_FEATURES
)

CATEGORY_DICTIONARY = f"""
WITH {_MODEL_ROWS_CTE},
levels AS (
    SELECT field_name, value AS level,
        (row_number() OVER (PARTITION BY field_name ORDER BY value) - 1)::INTEGER AS level_no,
        count(*) AS listing_count
    FROM {cells('model_rows', CATEGORY_FEATURES)} WHERE value IS NOT NULL GROUP BY field_name, value)
SELECT *, if(level_no > 0, field_name || '_' || level, NULL) AS feature,
    if(level_no > 0, 7 + count(nullif(level_no, 0)) OVER (
        ORDER BY list_position({list(CATEGORY_FEATURES)}, field_name), level_no), NULL)::INTEGER
        AS feature_no
FROM levels"""

FEATURE_MATRIX = f"""
WITH {_MODEL_ROWS_CTE}
SELECT listing_id, house_price, [{_SCALED_FEATURE_EXPRS}] AS scaled, {_ACTIVE_FEATURES_EXPR} AS active_features FROM model_rows"""

ENCODE_REQUESTS = f"""
WITH {_MODEL_ROWS_CTE}
SELECT request_id, [{_SCALED_FEATURE_EXPRS}] AS scaled, {_ACTIVE_FEATURES_EXPR} AS active_features
FROM (SELECT *, 0 AS gross_area FROM {NORMALIZED_REQUESTS})"""
