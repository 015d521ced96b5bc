"""Approximate and randomized results stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from hearthmark.operators import sampling
from hearthmark.operators.bootstrap import bootstrap_mean_intervals
from hearthmark.operators.fences import LISTING_FENCE_RULES
from hearthmark.queries import (
    charts,
    evaluation,
    evaluation_sql,
    features,
    outliers,
    outliers_sql,
    profiling,
)
from hearthmark.schema import MEASURES, RAW_TEXT_COLUMNS
from hearthmark.session import TASK_ROWS_SETTING
from hearthmark.sources.tables import load
from tests.support import assert_same_rows, read_rows, run_sql, settings


@pytest.fixture(scope="module")
def listings(supplied) -> pd.DataFrame:
    return pd.read_parquet(f"{supplied}/listings.parquet")


def assert_near_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, supplied):
    raw = pd.read_parquet(f"{supplied}/raw_listings.parquet")
    rows = profiling.distinct_counts_approx(spark, supplied).collect()
    assert [row.field_name for row in rows] == list(RAW_TEXT_COLUMNS)
    for name, non_null_count, estimate in rows:
        assert non_null_count == raw[name].count()
        assert estimate == pytest.approx(raw[name].nunique(), rel=0.02, abs=1)


def test_approx_summary_statistics_are_within_tolerance(spark, supplied, listings):
    rows = profiling.describe_numeric_approx(spark, supplied).collect()
    assert [row.field_name for row in rows] == list(MEASURES)
    for row in rows:
        values = listings[row.field_name].dropna()
        exact = (len(values), values.mean(), values.std(), values.min(), values.max())
        assert (*row[1:5], row.max_value) == pytest.approx(exact)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, values, probability)


@pytest.mark.parametrize("task_rows", ["200000", "100"])
def test_approx_iqr_audit_reconciles_row_counts(spark, awkward, task_rows):
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        steps = outliers.iqr_audit_approx(spark, awkward).collect()
    audit = {(row.district, row.field_name): row for row in steps}
    by_district = pd.read_parquet(f"{awkward}/listings.parquet").groupby("district")
    districts = [(name, rows) for name, rows in by_district if len(rows) >= 20]
    assert len(audit) == len(districts) * len(LISTING_FENCE_RULES)
    for district, remaining in districts:
        for rule in LISTING_FENCE_RULES:
            step = audit[district, rule.column]
            values = remaining[rule.column].dropna()
            bounds = rule.fixed or (None, None)
            if len(values) and not rule.fixed:
                assert_near_quantile(step.q1, values, 0.25)
                assert_near_quantile(step.q3, values, 0.75)
                margin = rule.weight * (step.q3 - step.q1)
                bounds = (step.q1 - margin, step.q3 + margin)
            assert (step.lower_bound, step.upper_bound) == bounds
            inliers = (
                remaining[remaining[rule.column].between(*bounds)]
                if len(values)
                else remaining[:0]
            )
            assert (step.rows_before, step.rows_removed) == (
                len(remaining),
                len(remaining) - len(inliers),
            )
            remaining = inliers


def test_approx_lof_scores_are_within_tolerance(spark, supplied):
    exact = (
        run_sql(outliers_sql.LOF_SCORES, supplied)
        .to_pandas()
        .set_index("listing_id")
        .sort_index()
    )
    approx = (
        outliers.lof_scores_approx(spark, supplied)
        .toPandas()
        .set_index("listing_id")
        .sort_index()
    )
    assert approx.index.equals(exact.index)
    assert ((approx.lof / exact.lof - 1).abs() <= 0.05).mean() >= 0.9
    assert (approx.is_outlier == exact.is_outlier).mean() >= 0.95
    assert (approx.is_outlier == (approx.lof > 1.15)).all()


def test_district_densities_are_close_to_exact_kde(spark, awkward):
    priced = pd.read_parquet(f"{awkward}/listings.parquet").dropna(subset="house_price")
    by_district = priced.groupby("district").house_price
    curves = (
        charts.price_density_by_district(spark, awkward)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curves.district) == {
        name for name, prices in by_district if prices.nunique() > 1
    }
    for district, curve in curves.groupby("district"):
        prices = by_district.get_group(district).to_numpy()
        bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
        grid = np.linspace(
            prices.min() - 3 * bandwidth, prices.max() + 3 * bandwidth, 200
        )
        kernels = np.exp(-np.square((grid[:, None] - prices) / bandwidth) / 2)
        expected = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.grid_price, grid, atol=1e-3)
        np.testing.assert_allclose(curve.density, expected, atol=0.001 * expected.max())


def fraction_of_close_intervals(intervals: pd.DataFrame, groups) -> float:
    """Return the fraction of intervals within half a standard error of a 10,000-resample bootstrap."""
    rng, is_close = np.random.default_rng(1), []
    for key, values in groups:
        if len(values) >= 30:
            expected = np.percentile(
                rng.choice(values, (10_000, len(values))).mean(axis=1), [2.5, 97.5]
            )
            error = np.abs(intervals.loc[key, ["ci_low", "ci_high"]] - expected).max()
            is_close.append(error <= values.std() / math.sqrt(len(values)) / 2)
    assert len(is_close) >= 5
    return np.mean(is_close)


def test_bootstrap_intervals_are_within_tolerance(spark, supplied, listings):
    keys = ["district", "building_age"]
    actual = (
        charts.price_bootstrap_by_age(spark, supplied)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    groups = listings.dropna(subset=[*keys, "house_price"]).groupby(keys).house_price
    exact = (
        groups.agg(["size", "mean", "min", "max"])
        .reset_index(drop=True)
        .set_index(actual.index)
    )

    np.testing.assert_allclose(
        actual[["listing_count", "mean_price"]], exact[["size", "mean"]]
    )
    has_multiple_rows = actual.listing_count > 1
    assert (actual.ci_low.notna() == has_multiple_rows).all()
    assert ((exact["min"] <= actual.ci_low) & (actual.ci_low <= actual.ci_high))[
        has_multiple_rows
    ].all()
    assert (actual.ci_high <= exact["max"])[has_multiple_rows].all()
    assert fraction_of_close_intervals(actual, groups) >= 0.95


def test_sharded_bootstrap_is_accurate_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    values = pd.DataFrame(
        {"key": rng.integers(0, 20, 2000), "x": rng.lognormal(10, 1, 2000).astype(int)}
    )
    partitioned_dfs = [
        spark.createDataFrame(values).repartition(count) for count in (1, 7)
    ]
    with settings(spark, {TASK_ROWS_SETTING: "500"}):
        first, second = (
            bootstrap_mean_intervals(df, ["key"], "x").toArrow()
            for df in partitioned_dfs
        )
    assert_same_rows(first, second)
    assert (
        fraction_of_close_intervals(
            first.to_pandas().set_index("key"), values.groupby("key").x
        )
        >= 0.95
    )


def test_split_holds_out_20_percent_overall_and_per_district(spark, supplied, listings):
    split = listings.merge(
        features.train_test_split(spark, supplied).toPandas(), validate="1:1"
    )
    assert len(split) == len(listings) and set(split.split_name) == {"train", "test"}
    for subset in (
        split,
        *(rows for _, rows in split.groupby("district") if len(rows) >= 100),
    ):
        assert (
            abs((subset.split_name == "test").sum() - len(subset) / 5)
            <= 2 * math.sqrt(len(subset)) + 1
        )


def test_folds_are_balanced_and_repeats_are_independent(spark, supplied, listings):
    folds = features.repeated_folds(spark, supplied).toPandas()
    by_repeat = folds.pivot(index="listing_id", columns="repeat_no", values="fold_no")
    counts = pd.crosstab(by_repeat[0], by_repeat[1]).to_numpy()
    total = len(listings)
    assert counts.shape == (5, 5) and counts.sum() == total
    assert np.abs(counts - total / 25).max() <= math.sqrt(total) + 2
    assert (
        np.abs(np.append(counts.sum(0), counts.sum(1)) - total / 5).max()
        <= 2 * math.sqrt(total) + 1
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_rows(df, 10, ["listing_id"], seed),
        lambda df, seed: sampling.with_train_test_split(df, "listing_id", seed),
        lambda df, seed: sampling.with_folds(df, "listing_id", seed),
    ],
    ids=["sample", "split", "folds"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward, draw):
    ids_df = load(spark, awkward, "listings").select("listing_id")
    baseline = set(draw(ids_df, 42).collect())
    assert baseline == set(draw(ids_df.repartition(7), 42).collect())
    assert baseline != set(draw(ids_df, 43).collect())


def test_sample_listings_returns_ten_unmodified_rows(spark, awkward):
    listings = {row["listing_id"]: row for row in read_rows(awkward, "listings")}
    sample = {
        row.listing_id: row.asDict()
        for row in profiling.sample_listings(spark, awkward).collect()
    }
    assert len(sample) == 10 and sample.items() <= listings.items()


@pytest.mark.parametrize(
    ("tables", "has_enough"), [("supplied", True), ("awkward", False)]
)
def test_examples_are_up_to_ten_test_predictions_from_best_model(
    spark, request, tables, has_enough
):
    folder = request.getfixturevalue(tables)
    valid_predictions = run_sql(
        f"""SELECT DISTINCT model_name, listing_id, actual_price, predicted_price
        FROM predictions JOIN ({evaluation_sql.MODEL_LEADERBOARD}) USING (model_name)
        WHERE is_best AND split_name = 'test' AND actual_price IS NOT NULL AND isfinite(predicted_price)""",
        folder,
    )
    candidates = {tuple(row.values()) for row in valid_predictions.to_pylist()}
    examples = set(evaluation.prediction_examples(spark, folder).collect())
    assert (len(candidates) > 10) == has_enough
    assert len(examples) == (10 if has_enough else len(candidates))
    for row in examples:
        assert row[:4] in candidates
        assert row.abs_error == abs(row.actual_price - row.predicted_price)
        assert row.pct_error == pytest.approx(100 * row.abs_error / row.actual_price)
