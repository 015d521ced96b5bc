"""Test every query that has reference SQL against DuckDB's result for that SQL."""

import inspect
import re

import pytest

from hearthmark.queries import (
    charts,
    cleaning,
    evaluation,
    features,
    outliers,
    profiling,
    serving,
    streams,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    read_reference_sql,
)

QUERIES = [
    query
    for module in (
        cleaning,
        profiling,
        outliers,
        charts,
        features,
        evaluation,
        serving,
        streams,
    )
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(query) is module and read_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward, query):
    result_df = query(spark, awkward)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_same_rows(result_df, run_sql(read_reference_sql(query), awkward))
