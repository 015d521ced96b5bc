"""Tests that corpus queries with a SQL equivalent match DuckDB's results."""

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from hearthmark.llm import queries, queries_sql
from tests.support import assert_same_rows, read_rows, run_sql


def test_top_inner_products(spark, supplied, tmp_path):
    rows = read_rows(supplied, "embeddings")
    dimensions = len(rows[0]["embedding"])
    edge_cases = [
        None,
        *(
            [value] + [1.0] * (dimensions - 1)
            for value in (None, math.nan, math.inf, -math.inf)
        ),
        [0.0] * dimensions,
    ]
    rows += [
        {"vec_id": -20 * i, "embedding": vector}
        for i, vector in enumerate(edge_cases, 1)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "embeddings.parquet")
    expected = run_sql(queries_sql.TOP_INNER_PRODUCTS, str(tmp_path))
    assert_same_rows(queries.top_inner_products(spark, str(tmp_path)), expected)


def test_each_source_meets_target_word_count(spark, supplied):
    usage = queries.mix_sources(spark, supplied).toArrow()
    expected = run_sql(queries_sql.MIXING_TARGETS, supplied)
    assert_same_rows(usage.select(expected.column_names), expected)
    word_counts = Counter()
    for row in usage.to_pylist():
        assert row["taken"] <= 2 * row["size"]
        word_counts[row["source"], row["target"]] += row["taken"]
    assert all(abs(count - target) <= 0.5 for (_, target), count in word_counts.items())
