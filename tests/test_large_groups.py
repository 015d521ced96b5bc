"""Code paths for groups and lookups too large for one task return the same results as the default paths."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from hearthmark.operators.dedup import keep_first
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.quantiles import compute_exact_quantiles
from hearthmark.operators.ranking import with_row_number
from hearthmark.queries import (
    charts,
    cleaning,
    evaluation,
    features,
    outliers,
    serving,
    streams,
)
from hearthmark.session import TASK_ROWS_SETTING
from tests.support import (
    LOW_MEMORY_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    settings,
    read_reference_sql,
)

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    groups = {
        "heavy tails": rng.standard_cauchy(3000) * 1e9,
        "crowded": np.append(1 + rng.normal(size=2000) * 1e-9, [-1e15, 1e15]),
        "ties": rng.integers(0, 3, 500).astype(float),
        "single": np.array([7.0]),
        None: rng.normal(size=100),
    }
    rows = pd.DataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], columns=["key", "x"]
    )
    return rows.assign(id=range(len(rows)), weight=rng.integers(1, 9, len(rows)))


def test_weighted_quantiles_per_group(spark, values, any_limits):
    null_value_df = spark.sql(
        "SELECT 'empty' AS key, double(NULL) AS x, -1L AS id, 1L AS weight"
    )
    df = spark.createDataFrame(values).unionByName(null_value_df)
    quantiles_df = compute_exact_quantiles(df, ["key"], "x", QUANTILES, "weight")
    actual = {key: quantiles for key, *quantiles in quantiles_df.collect()}

    assert set(actual) == set(values.key)
    for key, quantiles in actual.items():
        group = values[values.key.isna() if key is None else values.key == key]
        expected = np.quantile(
            np.repeat(group.x, group.weight), list(QUANTILES.values())
        )
        assert quantiles == pytest.approx(expected, rel=1e-14)


def test_quantiles_without_grouping_keys(spark, values, any_limits):
    [actual] = compute_exact_quantiles(
        spark.createDataFrame(values), [], "id", QUANTILES
    ).collect()
    assert list(actual) == pytest.approx(
        np.quantile(values.id, list(QUANTILES.values()))
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_distributed_row_number_matches_window_function(
    spark, values, any_limits, keys
):
    df = spark.createDataFrame(values)
    order_by = [desc("weight"), "id"]
    expected = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_row_number(df, keys, order_by, "place"),
            df.withColumn("place", expected),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookups_are_salted_and_small_ones_broadcast(spark, values, how):
    df = spark.createDataFrame(values).repartition(5)
    lookup = LookupTable.of(
        spark.sql("VALUES ('ties', 1), ('crowded', 2), (NULL, 3) AS t (key, code)")
    )
    broadcast_df = lookup.join(df, ["key"], how)
    with settings(spark, LOW_MEMORY_SETTINGS):
        salted_df = lookup.join(df, ["key"], how)

    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: (.*)",
        re.sub(r"#\d+L?", "", get_physical_plan(salted_df)),
    )
    assert set(broadcast_inputs) == {"[_hot_key, _salts]"}
    assert re.search(
        r"SortMergeJoin \[key.*_salt", get_physical_plan(salted_df, "simple")
    )
    assert_same_rows(salted_df, broadcast_df)


def test_iqr_audit_matches_reference_sql_for_large_groups(spark, awkward):
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert_same_rows(
            outliers.iqr_audit(spark, awkward),
            run_sql(read_reference_sql(outliers.iqr_audit), awkward),
        )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.convert_listings,
        outliers.lof_scores,
        charts.price_box_by_district,
        features.encode_requests,
        evaluation.percentage_error_distribution,
        serving.score_requests,
        streams.stream_score_requests,
    ],
)
def test_query_matches_reference_sql_with_small_tasks_and_no_broadcast(
    spark, awkward, cramped, query
):
    assert_same_rows(query(spark, awkward), run_sql(read_reference_sql(query), awkward))


def test_deduplication_aggregates_before_shuffle_and_is_idempotent(spark, values):
    deduped_df = keep_first(
        spark.createDataFrame(values).repartition(3), ["key", "weight"], "id"
    )
    assert "partial_min_by" in get_physical_plan(deduped_df)
    assert deduped_df.agg(F.sum("copies")).first()[0] == len(values)
    rerun_df = keep_first(deduped_df.drop("copies"), ["key", "weight"], "id")
    assert_same_rows(rerun_df, deduped_df.withColumn("copies", expr("1L")))
