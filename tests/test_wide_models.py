"""Test linear models on synthetic listings with over 4,096 features against direct design matrix computations."""

import numpy as np
import pandas as pd
import pytest

from hearthmark.queries import fitting
from hearthmark.schema import NUMERIC_FEATURES
from tests.support import write_rows
from tests.test_linear_models import (
    RegressionProblem,
    index_by_feature,
    index_by_listing,
    encode,
    predict,
)

ROWS, NEIGHBORHOODS = 5200, 4200


@pytest.fixture(scope="module")
def listings() -> pd.DataFrame:
    """Generate listings with each neighborhood in one district, so location features are linearly dependent."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.integers(1, 200, (ROWS, len(NUMERIC_FEATURES))),
        columns=list(NUMERIC_FEATURES),
    )
    neighborhood_ids = np.append(
        np.arange(NEIGHBORHOODS), rng.zipf(1.3, ROWS - NEIGHBORHOODS) % NEIGHBORHOODS
    )
    premium = rng.normal(0, 300, NEIGHBORHOODS)[neighborhood_ids] + 20 * (
        neighborhood_ids % 60
    )
    return pdf.assign(
        listing_id=pdf.index,
        house_price=(20 * pdf.net_area + premium + rng.normal(2000, 200, ROWS)).astype(
            int
        ),
        neighborhood=[f"n{i}" for i in neighborhood_ids],
        district=[f"d{i % 60}" for i in neighborhood_ids],
        province=[f"p{i % 6}" for i in neighborhood_ids],
        heating=rng.choice(["a", "b", "c"], ROWS),
        furnished="no",
    )


@pytest.fixture(scope="module")
def folder(listings, tmp_path_factory) -> str:
    return write_rows(
        tmp_path_factory.mktemp("wide"), "listings", listings.to_dict("records")
    )


@pytest.fixture(scope="module")
def problem(listings) -> RegressionProblem:
    wide_problem = RegressionProblem(encode(listings, listings), listings.house_price)
    assert wide_problem.x.shape[1] > 4096
    return wide_problem


def test_ridge(spark, folder, problem):
    actual = index_by_feature(fitting.fit_ridge(spark, folder).toPandas())
    assert actual.to_dict() == pytest.approx(problem.ridge().to_dict(), abs=1e-5)


def test_least_squares_residuals_are_orthogonal_to_features(spark, folder, problem):
    residuals = (
        index_by_listing(fitting.fit_least_squares(spark, folder)).predicted_price
        - problem.y
    )
    assert (
        abs(residuals.sum()) < 1e-4
        and np.abs(residuals.to_numpy() @ problem.x.to_numpy()).max() < 1e-4
    )


def test_held_out_predictions(spark, folder, problem):
    fold = index_by_listing(fitting.cross_validate_ridge(spark, folder)).query(
        "repeat_no == 1 and fold_no == 3"
    )
    train_problem = RegressionProblem(
        problem.x.drop(fold.index), problem.y.drop(fold.index)
    )
    np.testing.assert_allclose(
        fold.predicted_price,
        predict(problem.x.loc[fold.index], train_problem.ridge()),
        atol=1e-5,
    )


def test_bayesian_ridge_converges_to_exact_trace_fixed_point(spark, folder, problem):
    actual, (x, y) = (
        fitting.fit_bayesian_ridge(spark, folder).toPandas(),
        problem.centered(),
    )
    noise_precision = actual.noise_precision[0]
    weight_precision = actual.weight_precision[0]
    inverse = np.linalg.inv(
        x.T @ x + weight_precision / noise_precision * np.eye(x.shape[1])
    )
    weights = inverse @ (x.T @ y)
    effective_dof = x.shape[1] - weight_precision / noise_precision * inverse.trace()
    np.testing.assert_allclose(
        index_by_feature(actual)[problem.x.columns], weights, atol=1e-5
    )
    assert effective_dof > 1000 and weight_precision == pytest.approx(
        effective_dof / (weights @ weights), rel=1e-6
    )
    assert noise_precision == pytest.approx(
        (len(y) - effective_dof) / np.square(y - x @ weights).sum(), rel=1e-6
    )


def test_nonnegative_least_squares_is_optimal(spark, folder, problem):
    coefficients = index_by_feature(
        fitting.fit_nonnegative_least_squares(spark, folder).toPandas()
    )
    x = problem.centered()[0]
    weights = coefficients[problem.x.columns].to_numpy()
    coordinate_steps = (
        (problem.y - predict(problem.x, coefficients)).to_numpy()
        @ x
        / np.square(x).sum(axis=0)
    )
    assert (
        weights.min() >= 0
        and np.abs(np.maximum(coordinate_steps, -weights)).max() < 0.05
    )
