"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from hearthmark.schema import HOME_KEY_COLUMNS, MEASURES

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
ALL_MEASURES_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)

# IQR multiplier per column, in filter order; the first column uses fixed bounds instead.
IQR_MULTIPLIERS = {
    "living_room_count": None,
    "bathroom_count": 0.9,
    "room_count": 1.5,
    "floor_number": 1.5,
    "total_floors": 1.5,
    "building_age": 1.0,
    "net_area": 1.5,
    "gross_area": 1.5,
    "house_price": 1.5,
}


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def lowercase_sql(expr: str) -> str:
    """Return SQL for Unicode default lowercasing, in which a dotted capital I keeps its dot."""
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def place_key(expr: str) -> str:
    """Return SQL that normalizes a place name into a trimmed, lowercase join key."""
    return lowercase_sql(trim_sql(expr))


def non_null_list_sql(exprs: Iterable[str]) -> str:
    """Return SQL that builds a list from the expressions, dropping nulls."""
    return f"list_filter([{', '.join(exprs)}], lambda item: item IS NOT NULL)"


def cells(table: str, columns: Iterable[str], data_type: str = "VARCHAR") -> str:
    """Return a subquery that unpivots ``columns`` into rows of ``field_name`` and ``value``."""
    selects = (
        f"SELECT '{name}' AS field_name, {name}::{data_type} AS value FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def deduplicate_listings_sql(table: str, key: str) -> str:
    """Return a subquery that deduplicates listings, keeping the row with the lowest key per home."""
    partition_columns = ", ".join(HOME_KEY_COLUMNS)
    return f"(FROM {table} QUALIFY {key} = min({key}) OVER (PARTITION BY {partition_columns}))"


def iqr_filter_ctes(table: str) -> str:
    """Return the IQR filter CTEs: ``bounds_N`` and inliers ``left_N`` per step, and the result ``fenced``."""
    ctes = [f"""sized AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY district) AS start_rows
            FROM {table} WHERE district IS NOT NULL),
        left_0 AS (FROM sized WHERE start_rows >= 20)"""]
    for step, (name, multiplier) in enumerate(IQR_MULTIPLIERS.items(), 1):
        scaled_iqr = f"{multiplier}::DOUBLE * (q3 - q1)"
        lower, upper = (
            (f"q1 - {scaled_iqr}", f"q3 + {scaled_iqr}")
            if multiplier
            else ("0::DOUBLE", "2::DOUBLE")
        )
        ctes.append(f"""bounds_{step} AS (
                SELECT district, count(*) AS rows_before,
                    quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.75) AS q3,
                    {lower} AS lower_bound, {upper} AS upper_bound
                FROM left_{step - 1} GROUP BY district),
            left_{step} AS MATERIALIZED (
                SELECT l.* FROM left_{step - 1} l JOIN bounds_{step} USING (district)
                WHERE {name} BETWEEN lower_bound AND upper_bound)""")
    ctes.append(
        f"""fenced AS MATERIALIZED (
            SELECT * EXCLUDE (start_rows)
            FROM (FROM left_{len(IQR_MULTIPLIERS)} UNION ALL FROM sized WHERE start_rows < 20))"""
    )
    return ",\n".join(ctes)


def neighbor_edge_ctes(table: str, key: str, k: int = 50, within: str = "0") -> str:
    """Return CTEs defining ``points`` and the ``edges`` to their ``k`` nearest neighbours.

    Adjacent points in price order bound the search radius, which limits the price range to join on.
    """
    squared_distance = " + ".join(
        f"(a.{name}::DOUBLE - b.{name}) ** 2" for name in MEASURES
    )
    return f"""
    points AS MATERIALIZED (
        SELECT {key} AS id, {within} AS grp, {', '.join(MEASURES)},
            row_number() OVER (PARTITION BY grp ORDER BY house_price, gross_area, id) AS turn
        FROM {table} WHERE {ALL_MEASURES_NOT_NULL} AND grp IS NOT NULL),
    radii AS (
        SELECT a.id, ceil(sqrt(list_max(min({squared_distance}, {k}))))::BIGINT AS radius
        FROM (SELECT *, turn + unnest(generate_series(-{k}, {k})) AS other FROM points) a
        JOIN points b ON b.grp = a.grp AND b.turn = a.other
        WHERE a.id <> b.id GROUP BY a.id),
    edges AS MATERIALIZED (
        SELECT a.id, b.id AS neighbor, {squared_distance} AS squared, sqrt(squared) AS distance,
            row_number() OVER (PARTITION BY a.id ORDER BY squared, b.id) AS place
        FROM (FROM points JOIN radii USING (id)) a
        JOIN points b ON b.house_price BETWEEN a.house_price - radius AND a.house_price + radius
        WHERE a.grp = b.grp AND a.id <> b.id QUALIFY place <= {k})"""


def lof_scores_sql(k: int = 50) -> str:
    """Return a subquery for each point's local outlier factor (``lof``) over its ``k`` nearest ``edges``."""
    return f"""(
        WITH near AS (FROM edges WHERE place <= {k}),
        k_distances AS (SELECT id AS neighbor, max(distance) AS k_distance FROM near GROUP BY id),
        densities AS (
            SELECT id, 1 / (avg(greatest(distance, k_distance)) + 1e-10) AS density
            FROM near JOIN k_distances USING (neighbor) GROUP BY id)
        SELECT near.id, count(*) AS neighbors, avg(other.density) / any_value(own.density) AS lof
        FROM near JOIN densities own USING (id) JOIN densities other ON other.id = near.neighbor
        GROUP BY near.id)"""
