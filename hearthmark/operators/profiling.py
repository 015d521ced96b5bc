"""Column profiling. Each profile covers any number of columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, desc, explode, expr, get, lit

from hearthmark.operators.joins import LookupTable
from hearthmark.operators.quantiles import QUARTILES, SKETCH_ACCURACY, ValueCounts
from hearthmark.operators.ranking import with_row_number
from hearthmark.sources.default_rules import NO_INFORMATION
from hearthmark.sources.scratch import checkpointed

# Data quality checks that flag a listing for review, as name -> SQL predicate.
SUSPECT_LISTING_CHECKS = {
    "cheap": "house_price < 1000000",
    "gross_area": "gross_area IN (25, 40, 1250)",
    "net_area": "net_area = 35",
    "no_age": "building_age IS NULL",
}


def cells(
    rows: DataFrame,
    columns: Sequence[str],
    data_type: str = "string",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``field_name`` and ``value``, casting the values to ``data_type``."""
    typed_df = rows.selectExpr(
        *carry, *(f"CAST({name} AS {data_type}) AS {name}" for name in columns)
    )
    return typed_df.unpivot(list(carry), list(columns), "field_name", "value")


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value per column, with values cast to string."""
    return (
        cells(rows, columns)
        .where("value IS NOT NULL")
        .groupBy("field_name", "value")
        .count()
    )


def count_numeric_values(rows: DataFrame, columns: Sequence[str]) -> ValueCounts:
    """Return the value counts of integer columns, grouped by ``field_name``."""
    return ValueCounts.of(cells(rows, columns, "bigint"), "value", ["field_name"])


def rank_value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with ``rank_no``, which ranks each column's values by descending frequency."""
    order_by = [desc("count"), "value"]
    return with_row_number(
        value_counts(rows, columns), ["field_name"], order_by, "rank_no"
    )


def _include_empty_columns(
    spark: SparkSession, columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Add a row for each column that has no values; ``stats_df`` has at most one row per column."""
    field_names = explode(array(*map(lit, columns))).alias("field_name")
    return (
        spark.range(0, 1, 1, 1)
        .select(field_names)
        .join(broadcast(stats_df), "field_name", "left")
    )


def _aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate all columns in one pass; ``{0}`` in each SQL template is the column name."""
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    struct_template = f"struct('{{0}}' AS field_name, {struct_fields})"
    structs = ", ".join(struct_template.format(name) for name in columns)
    return rows.agg(expr(f"array({structs}) AS entries")).selectExpr("inline(entries)")


def summarize_columns(rows: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, along with the total row count."""
    return _aggregate_per_column(
        rows,
        rows.columns,
        data_type="typeof(first({0}))",
        non_null_count="count({0})",
        row_count="count(*)",
    )


def profile_text_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null, null, ``NO_INFORMATION`` and exact distinct counts of each text column."""
    counts_df = cells(rows, columns).groupBy("field_name", "value").count()
    stats_df = counts_df.groupBy("field_name").agg(
        expr("sum(count) FILTER (WHERE value IS NOT NULL) AS non_null_count"),
        expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        expr(f"sum(count) FILTER (WHERE value = '{NO_INFORMATION}') AS no_info_count"),
        expr("count(value) AS distinct_count"),
    )
    return _include_empty_columns(rows.sparkSession, columns, stats_df).fillna(0)


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count to about 1%; only HyperLogLog sketches are shuffled."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    sketch = "hll_sketch_agg(nvl2({0}, xxhash64({0}), NULL), 15)"
    return _aggregate_per_column(
        rows,
        columns,
        non_null_count="count({0})",
        distinct_estimate=f"hll_sketch_estimate({sketch})",
    )


def compute_rule_coverage(
    raw_df: DataFrame, rule_table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ranked counts of each column's raw values, with the cleaning rule action for each."""
    counts_df = rank_value_counts(raw_df, columns).selectExpr(
        "field_name", "value AS raw_value", "count AS row_count", "rank_no"
    )
    rules_df = rule_table.selectExpr(
        "field_name",
        "raw_value",
        "nvl2(new_value, 'recode', 'block') AS rule_action",
        "new_value",
    )
    coverage_df = LookupTable.of(rules_df).join(
        counts_df, ["field_name", "raw_value"], "left"
    )
    return coverage_df.fillna({"rule_action": "none"})


def count_complete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the total rows and the distinct rows without nulls for each value in ``columns``."""
    all_df = rows.select(*columns, lit(False).alias("complete"))
    complete_df = rows.dropna().distinct().select(*columns, lit(True).alias("complete"))
    return (
        cells(all_df.unionByName(complete_df), columns, carry=["complete"])
        .where("value IS NOT NULL")
        .groupBy("field_name", col("value").alias("raw_value"))
        .agg(
            expr("count_if(NOT complete) AS row_count"),
            expr("count_if(complete) AS complete_distinct_count"),
        )
    )


def compare_category_level_counts(
    rows: DataFrame, columns: Sequence[str], filter_col: str
) -> DataFrame:
    """Count rows per category level before and after a filter, and renumber the levels still in use."""
    levels_df = checkpointed(
        cells(rows, columns, carry=[filter_col])
        .where("value IS NOT NULL")
        .groupBy("field_name", col("value").alias("level"))
        .agg(
            expr("count(*) AS rows_before"),
            expr(f"count_if({filter_col}) AS rows_after"),
        )
        .withColumn("unused", expr("rows_after = 0"))
    )
    numbered_df = with_row_number(
        levels_df, ["field_name", "unused"], ["level"], "level_no", 0, "int"
    )
    return numbered_df.withColumn("level_no", expr("if(unused, NULL, level_no)"))


_DESCRIBE_COLUMNS = (
    "field_name",
    "coalesce(value_count, 0) AS value_count",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)
_SUMMARY_AGGREGATES = {
    "value_count": "count({0})",
    "mean_value": "avg({0})",
    "std_value": "stddev_samp({0})",
    "min_value": "bigint(min({0}))",
    "max_value": "bigint(max({0}))",
}


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each integer column."""
    counts = count_numeric_values(rows, columns)
    # Center on the median, which is within one standard deviation of the mean, to avoid catastrophic cancellation.
    centered_df = counts.table.join(
        broadcast(counts.quantiles()), "field_name"
    ).withColumn("offset", col("value") - col("median"))
    sum_of_squares = (
        "sum(count * offset * offset) - pow(sum(count * offset), 2) / sum(count)"
    )
    stats_df = centered_df.groupBy("field_name", *QUARTILES).agg(
        expr("sum(count) AS value_count"),
        expr("sum(count * double(value)) / sum(count) AS mean_value"),
        expr(f"sqrt(try_divide({sum_of_squares}, sum(count) - 1)) AS std_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    return _include_empty_columns(rows.sparkSession, columns, stats_df).selectExpr(
        *_DESCRIBE_COLUMNS
    )


def describe_approx(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics in a single pass, using approximate quartiles."""
    quartiles_expr = f"approx_percentile(double({{0}}), array(0.25D, 0.5D, 0.75D), {SKETCH_ACCURACY})"
    stats_df = _aggregate_per_column(
        rows, columns, **_SUMMARY_AGGREGATES, quartiles=quartiles_expr
    )
    quartiles = {name: get("quartiles", index) for index, name in enumerate(QUARTILES)}
    return stats_df.withColumns(quartiles).selectExpr(*_DESCRIBE_COLUMNS)


def find_suspect_listings(listings: DataFrame) -> DataFrame:
    """Return the listings flagged by any check, with the matching check names in ``probes``."""
    check_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in SUSPECT_LISTING_CHECKS.items()
    )
    flagged_df = listings.where(" OR ".join(SUSPECT_LISTING_CHECKS.values()))
    return flagged_df.withColumn("probes", expr(f"array_compact(array({check_exprs}))"))
