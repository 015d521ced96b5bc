"""Edge cases: empty tables, single-row tables and tables whose rows differ only by key."""

import pytest

from hearthmark.queries import (
    charts,
    cleaning,
    evaluation,
    features,
    fitting,
    outliers,
    profiling,
    serving,
)
from hearthmark.schema import TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    read_reference_sql,
    write_rows,
)

QUERIES_WITH_REFERENCE_SQL = [
    cleaning.clean_stage_audit,
    profiling.raw_column_profile,
    profiling.describe_numeric,
    outliers.iqr_audit,
    outliers.lof_scores,
    outliers.lof_by_district,
    charts.price_histogram,
    charts.price_density,
    charts.area_price_trend,
    charts.correlation_matrix,
    charts.pairwise_line_fits,
    charts.age_district_price_pivot,
    features.feature_matrix,
    evaluation.regression_metrics,
    serving.score_requests,
]


@pytest.fixture(
    scope="module", params=[0, 1, 120], ids=["no rows", "one row", "copies"]
)
def folder(request, supplied, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("degenerate")
    for name, schema in TABLE_SCHEMAS.items():
        rows = read_rows(supplied, name)
        if name != "value_rules":
            most_complete_row = min(
                rows, key=lambda row: list(row.values()).count(None)
            )
            rows = [
                most_complete_row | {schema.names[0]: key}
                for key in range(request.param)
            ]
        write_rows(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_sql(read_reference_sql(query), folder))


def test_lasso_fits_only_intercept_for_constant_price(spark, folder):
    prices = {row["house_price"] for row in read_rows(folder, "listings")}
    nonzero_df = (
        fitting.fit_lasso(spark, folder)
        .where("coefficient <> 0")
        .select("feature", "coefficient")
    )
    assert set(nonzero_df.collect()) == {("intercept", price) for price in prices}


def test_bayesian_ridge_returns_no_rows_for_constant_price(spark, folder):
    assert fitting.fit_bayesian_ridge(spark, folder).isEmpty()
