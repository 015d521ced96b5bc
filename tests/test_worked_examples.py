"""Test metrics and a price quote on synthetic rows against hand-computed values."""

import math

import pytest
from hearthmark.queries import evaluation
from hearthmark.sources.tables import read_table
from tests.support import write_rows


def test_metrics(spark, tmp_path):
    # Absolute errors of 0.04, 0.12, 0.27 and 1.2 million are 4%, 6%, 9% and 20%. The total sum of
    # squares about the mean price of 3 million is 14, in millions squared.
    price_pairs = [
        (1_000_000, 1_040_000),
        (2_000_000, 1_880_000),
        (3_000_000, 3_270_000),
        (6_000_000, 4_800_000),
    ]
    rows = [
        {
            "listing_id": 1,
            "model_name": "ridge",
            "split_name": "test",
            "actual_price": actual,
            "predicted_price": predicted,
        }
        for actual, predicted in [*price_pairs, (None, 5.0), (5, math.nan)]
    ]
    data_dir = write_rows(tmp_path, "predictions", rows)
    rmsle = math.sqrt(
        sum(math.log(ratio) ** 2 for ratio in (1.04, 0.94, 1.09, 0.8)) / 4
    )
    expected_metrics = (
        4,
        1 - 1.5289 / 14,
        1e6 * math.sqrt(1.5289 / 4),
        407_500,
        195_000,
        9.75,
        rmsle,
    )
    assert evaluation.regression_metrics(spark, data_dir).first()[2:] == pytest.approx(
        expected_metrics
    )
    expected_tolerance_r2 = (
        4,
        1 - 1.5273 / 14,
        1 - 1.5129 / 14,
        1 - 1.44 / 14,
        1 - 1.5273 / 14,
    )
    assert evaluation.tolerance_r2_scores(spark, data_dir).first()[2:] == pytest.approx(
        expected_tolerance_r2
    )
    expected_pct_errors = (4, 9.75, 5.5, 7.5, 11.75, 16.7, 18.35)
    assert evaluation.percentage_error_distribution(spark, data_dir).first()[
        2:
    ] == pytest.approx(expected_pct_errors)
    range_metrics_df = evaluation.metrics_by_price_range(spark, data_dir).select(
        "price_range", "mae", "r2"
    )
    assert sorted(range_metrics_df.collect()) == [
        ("high", 1_200_000, None),
        ("low", pytest.approx(430_000 / 3), pytest.approx(1 - 0.0889 / 2)),
    ]
