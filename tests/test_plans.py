"""Test the physical plan properties required to scale to large tables."""

import re

import pytest

from hearthmark.operators.conversion import Conversion
from hearthmark.operators.evaluation import error_percentiles, standard_metrics
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.profiling import describe
from hearthmark.queries import cleaning, outliers, profiling, serving
from hearthmark.schema import MEASURES
from hearthmark.sources import scratch
from hearthmark.sources.rules import ValueRules
from hearthmark.sources.tables import load
from tests.support import get_physical_plan, settings

MAX_JIT_METHOD_BYTES = 8000


def test_conversion_plan_has_no_shuffle_or_python_udfs(spark, awkward):
    plan = get_physical_plan(cleaning.convert_listings(spark, awkward))
    assert not re.search(r"\bExchange|Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("table", [Conversion.listings, Conversion.unreadable_cells])
def test_conversion_codegen_stays_within_jit_limit(spark, awkward, any_limits, table):
    conversion = Conversion(load(spark, awkward, "raw_listings"), ValueRules.defaults())
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(table(conversion), "codegen")
        )
    assert method_sizes and max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    ("table", "work", "passes"),
    [
        (
            "raw_listings",
            lambda raw_df: Conversion(raw_df, ValueRules.defaults()).listings(),
            2,
        ),
        ("listings", lambda listings_df: describe(listings_df, MEASURES), 1),
        ("predictions", standard_metrics, 2),
        ("predictions", error_percentiles, 2),
    ],
    ids=["conversion", "description", "metrics", "percentiles"],
)
def test_operators_avoid_redundant_scans(spark, awkward, table, work, passes):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = load(spark, awkward, table)
    rows_read = spark.sparkContext.accumulator(0)
    assert work(df.mapInArrow(count_rows, df.schema)).collect()
    assert rows_read.value == passes * df.count()


def test_large_lookup_join_salts_only_hot_keys(spark, cramped):
    lookup = LookupTable.of(spark.range(50).selectExpr("id AS key", "-id AS code"))
    assert "_salt" not in get_physical_plan(
        lookup.join(spark.range(50).toDF("key"), ["key"])
    )
    joined_df = lookup.join(
        spark.range(0, 450, 1, 30).selectExpr("greatest(id - 400, 0) AS key"), ["key"]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pdf = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert (
        len(pdf) == 450
        and (pdf.code == -pdf.key).all()
        and pdf.task[pdf.key == 0].nunique() > 4
    )


def test_iqr_filter_avoids_shuffle_and_prunes_text_columns(spark, awkward):
    plan = get_physical_plan(outliers.iqr_filter(spark, awkward))
    assert not re.search(r"\bExchange|house_description|house_url", plan)


def test_suspect_listing_filters_are_pushed_down(spark, awkward):
    plan = get_physical_plan(profiling.inspect_suspect_listings(spark, awkward))
    assert re.search(r"PushedFilters: .*LessThan\(house_price,1000000\)", plan)


def test_effect_extremes_apply_window_limit_before_shuffle(spark, awkward):
    assert "row_number(), 5, Partial" in get_physical_plan(
        serving.neighborhood_effect_extremes(spark, awkward)
    )


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark):
    [file] = scratch.stage_as_parquet(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in file


def test_cleaning_leaves_no_persisted_rdds_on_executors(spark, awkward):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    cleaned_df = cleaning.clean_listings_lenient(spark, awkward)
    assert set(get_persistent_rdds()) <= rdd_ids_before and not cleaned_df.isEmpty()
