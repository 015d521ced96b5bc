"""Tests for the shared DataFrame helpers, checked against a full sort and a sequential sum."""

import pytest
from pyspark.sql.functions import col, desc, lit

from hearthmark.llm.frames import highest, with_running_total, sample_by_id


@pytest.mark.parametrize("count", [1, 70, 5000])
def test_highest_matches_full_sort(spark, count):
    df = spark.range(1, 2000).selectExpr("id", "3000 DIV id AS n")
    assert highest(df, col("n"), count, "id").collect() == df.orderBy(
        desc("n"), "id"
    ).take(count)


def test_sample_is_independent_of_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    sample = sample_by_id(df, 300).collect()
    assert (
        len(sample) == 300 and sample == sample_by_id(df.repartition(3), 300).collect()
    )
    assert 110 < sum(row.doc_id < 1500 for row in sample) < 190


def test_running_total_gives_contiguous_offsets_per_group(spark):
    df = spark.range(900).selectExpr(
        "id", "nullif(least(id % 5, 2), 0) AS key", "id % 7 + 1 AS size"
    )
    end_offsets = {}
    for row in (
        with_running_total(df, ["key"], col("id"), "size", lit(400), "start")
        .orderBy("start")
        .collect()
    ):
        assert row.start == end_offsets.get(row.key, 0)
        end_offsets[row.key] = row.start + row.size
    assert len(end_offsets) == 3
