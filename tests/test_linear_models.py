"""Linear models, checked against NumPy reference implementations on the full design matrix."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hearthmark.functions.metrics import metrics
from hearthmark.models import moments, solvers
from hearthmark.models.dataset import Dataset
from hearthmark.models.linear import LinearTrainer
from hearthmark.models.solvers import NotConvergedError, Objective, Priors, evidence
from hearthmark.queries import features, fitting
from hearthmark.schema import CATEGORY_FEATURES, MEASURES, NUMERIC_FEATURES
from hearthmark.session import BROADCAST_BYTES_SETTING
from hearthmark.sources.tables import load
from tests.support import settings


def encode(rows: pd.DataFrame, train_rows: pd.DataFrame) -> pd.DataFrame:
    """Return standardized numeric and one-hot encoded features, with one named column per feature."""
    numeric = train_rows[list(NUMERIC_FEATURES)]
    scaled = (rows[numeric.columns] - numeric.mean()) / numeric.std(ddof=0).replace(
        0, 1
    )
    one_hot = {
        f"{name}_{level}": rows[name] == level
        for name in CATEGORY_FEATURES
        for level in sorted(train_rows[name].dropna().unique())[1:]
    }
    return pd.concat([scaled, pd.DataFrame(one_hot)], axis=1).astype(float)


@dataclass
class RegressionProblem:
    x: pd.DataFrame
    y: pd.Series

    def centered(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.x - self.x.mean()).to_numpy(), (self.y - self.y.mean()).to_numpy()

    def with_intercept(self, weights: np.ndarray) -> pd.Series:
        return pd.Series(
            [*weights, self.y.mean() - self.x.mean() @ weights], [*self.x, "intercept"]
        )

    def ridge(self, alpha: float = 1.0) -> pd.Series:
        x, y = self.centered()
        return self.with_intercept(
            np.linalg.solve(x.T @ x + alpha * np.eye(x.shape[1]), x.T @ y)
        )

    def coordinate_descent(
        self, l1: float, l2: float, positive: bool = False
    ) -> pd.Series:
        x, y = self.centered()
        gram = x.T @ x / len(y)
        xty = x.T @ y / len(y)
        weights = np.zeros(x.shape[1])
        for j in np.tile(np.arange(len(weights)), 1500):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            soft_thresholded = max(rho - l1, 0) + (0 if positive else min(rho + l1, 0))
            weights[j] = soft_thresholded / (gram[j, j] + l2)
        return self.with_intercept(weights)

    def loss(self, coefficients: pd.Series, l1: float = 0, l2: float = 0) -> float:
        weights = coefficients[self.x.columns]
        errors = predict(self.x, coefficients) - self.y
        return (
            (errors**2).mean() / 2
            + l1 * weights.abs().sum()
            + l2 / 2 * (weights**2).sum()
        )

    def evidence(self) -> tuple[float, float]:
        x, y = self.centered()
        eigvals = np.linalg.eigvalsh(x.T @ x).clip(0)
        noise_precision = 1 / y.var()
        weight_precision = 1.0
        previous_weights = np.inf
        for _ in range(300):
            weights = self.ridge(weight_precision / noise_precision).to_numpy()[:-1]
            effective_dof = (
                noise_precision
                * eigvals
                / (weight_precision + noise_precision * eigvals)
            ).sum()
            weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
            noise_precision = (len(y) - effective_dof + 2e-6) / (
                np.square(y - x @ weights).sum() + 2e-6
            )
            if np.abs(weights - previous_weights).sum() < 1e-3:
                break
            previous_weights = weights
        return noise_precision, weight_precision


def predict(x: pd.DataFrame, coefficients: pd.Series) -> pd.Series:
    return x @ coefficients[x.columns] + coefficients["intercept"]


def index_by_feature(coefficients: pd.DataFrame) -> pd.Series:
    return coefficients.set_index("feature", verify_integrity=True).coefficient


def index_by_listing(df) -> pd.DataFrame:
    return df.toPandas().set_index("listing_id").sort_index()


@pytest.fixture(scope="module")
def listings(awkward) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{awkward}/listings.parquet")
        .set_index("listing_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def problem(listings) -> RegressionProblem:
    rows = listings.dropna(subset=list(MEASURES))
    return RegressionProblem(encode(rows, rows), rows.house_price)


@pytest.fixture(scope="module")
def data(spark, awkward) -> Dataset:
    return Dataset.whole(load(spark, awkward, "listings"), "listing_id").stored()


def test_scaler_and_encoder_are_fitted_on_train_rows_only(spark, awkward, listings):
    prepared = index_by_listing(features.train_test_features(spark, awkward))
    rows = listings.dropna(subset=list(MEASURES))
    expected = encode(rows, rows[prepared.split_name == "train"])
    numeric = expected.iloc[:, :8]
    one_hot = expected.iloc[:, 8:]
    np.testing.assert_allclose(np.stack(prepared.scaled), numeric, atol=1e-12)
    assert list(map(list, prepared.active_features)) == [
        list(one_hot.columns[mask]) for mask in one_hot.values > 0
    ]


def test_ridge(spark, awkward, problem):
    actual = index_by_feature(fitting.fit_ridge(spark, awkward).toPandas())
    assert actual.to_dict() == pytest.approx(
        problem.ridge().to_dict(), rel=1e-7, abs=1e-3
    )


def test_explanation_lists_ridge_coefficients_by_level(spark, awkward, problem):
    rows = fitting.explain_price_model(spark, awkward).collect()
    actual = {f"{row.category}_{row.level}": row.effect for row in rows}
    assert actual == pytest.approx(
        problem.ridge().iloc[8:-1].to_dict(), rel=1e-7, abs=1e-3
    )


def test_least_squares_handles_collinear_features(spark, awkward, problem):
    x, y = problem.centered()
    assert np.linalg.matrix_rank(x) < x.shape[1]
    expected = predict(problem.x, problem.with_intercept(np.linalg.lstsq(x, y)[0]))
    actual = index_by_listing(fitting.fit_least_squares(spark, awkward))
    np.testing.assert_allclose(actual.predicted_price, expected, atol=0.01)


def test_least_squares_without_intercept(data, problem):
    model = LinearTrainer(data).fit(Objective(intercept=False))
    expected = problem.x @ np.linalg.lstsq(problem.x, problem.y)[0]
    assert model.intercept == 0
    np.testing.assert_allclose(
        index_by_listing(model.predict(data.rows)).predicted_price, expected, atol=0.01
    )


def test_nonnegative_least_squares(spark, awkward, problem):
    actual = index_by_feature(
        fitting.fit_nonnegative_least_squares(spark, awkward).toPandas()
    )
    assert (actual.drop("intercept") >= 0).all()
    assert problem.loss(actual) <= problem.loss(
        problem.coordinate_descent(0, 0, positive=True)
    ) * (1 + 1e-6)


def test_lasso_sparsity_increases_with_penalty(spark, awkward, problem):
    fits = fitting.fit_lasso(spark, awkward).toPandas()
    for alpha, rows in fits.groupby("alpha"):
        reference_loss = problem.loss(problem.coordinate_descent(alpha, 0), alpha)
        assert problem.loss(index_by_feature(rows), alpha) <= reference_loss * (
            1 + 1e-6
        )
    zero_counts = (fits.coefficient == 0).groupby(fits.alpha).sum()
    assert 0 < zero_counts[1] < zero_counts[100]


def test_lasso_converges_with_more_features_than_rows(spark, awkward, listings):
    rows = listings.dropna().query("listing_id > 0").head(6)
    subset_df = load(spark, awkward, "listings").where(
        col("listing_id").isin(rows.index.tolist())
    )
    model = LinearTrainer(Dataset.whole(subset_df, "listing_id")).fit(Objective(l1=1))
    problem = RegressionProblem(encode(rows, rows), rows.house_price)
    actual = index_by_feature(model.coefficients().toPandas())

    # Check the duality gap: residuals scaled so that max|X^T r| / n <= l1 give a lower bound on the loss.
    (x, y), residuals = (
        problem.centered(),
        (problem.y - predict(problem.x, actual)).to_numpy(),
    )
    residuals = residuals / max(np.abs(residuals @ x).max() / len(y), 1)
    assert (
        problem.loss(actual, l1=1) <= residuals @ (y - residuals / 2) / len(y) * 1.001
    )


def test_elastic_net(spark, awkward, problem):
    actual = index_by_feature(fitting.fit_elastic_net(spark, awkward).toPandas())
    assert actual.to_dict() == pytest.approx(
        problem.coordinate_descent(0.5, 0.5).to_dict(), abs=5
    )


def test_bayesian_ridge(spark, awkward, problem):
    actual, (noise_precision, weight_precision) = (
        fitting.fit_bayesian_ridge(spark, awkward).toPandas(),
        problem.evidence(),
    )
    np.testing.assert_allclose(actual.noise_precision, noise_precision, rtol=1e-6)
    np.testing.assert_allclose(actual.weight_precision, weight_precision, rtol=1e-6)
    assert index_by_feature(actual).to_dict() == pytest.approx(
        problem.ridge(weight_precision / noise_precision).to_dict(), rel=1e-5
    )


@pytest.fixture(params=[None, 500], ids=["whole matrices", "narrow bands"])
def any_matrix_size(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(moments, "_MATRIX_CELLS", request.param)


def test_evidence_maximization_with_slow_convergence(
    spark, awkward, problem, any_matrix_size
):
    rescaled_df = load(spark, awkward, "listings").selectExpr(
        "* EXCEPT (house_price)", "floor(house_price / 1000) AS house_price"
    )
    actual = evidence(
        LinearTrainer(Dataset.whole(rescaled_df, "listing_id")).moments, Priors()
    )
    expected = RegressionProblem(problem.x, problem.y // 1000).evidence()
    assert expected[1] < 1e-3
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


def test_solver_raises_when_not_converged(data, monkeypatch):
    monkeypatch.setattr(solvers, "DESCENT_STEPS", 3)
    with pytest.raises(NotConvergedError):
        LinearTrainer(data).fit(Objective(l1=100))


def test_missing_numeric_column_is_excluded_from_features(
    spark, awkward, problem, any_limits
):
    listings_df = load(spark, awkward, "listings").dropna(subset=list(MEASURES))
    model = LinearTrainer(
        Dataset.whole(listings_df.drop("gross_area"), "listing_id")
    ).fit(Objective(ridge=1))
    x = problem.x.drop(columns="gross_area")
    expected = RegressionProblem(x, problem.y).ridge()
    assert index_by_feature(model.coefficients().toPandas()).to_dict() == pytest.approx(
        expected.to_dict(), abs=0.01
    )
    predicted = index_by_listing(
        model.predict(model.space.prepare(listings_df))
    ).predicted_price
    np.testing.assert_allclose(predicted, predict(x, expected), atol=0.01)


@pytest.mark.parametrize(
    "objective",
    [
        Objective(ridge=1),
        Objective(l1=100),
        Objective(positive=True),
        Objective(l1=0.5, l2=0.5),
    ],
)
def test_each_objective_converges_to_minimum_loss(
    data, problem, objective, any_matrix_size
):
    actual = index_by_feature(
        LinearTrainer(data).fit(objective).coefficients().toPandas()
    )
    penalties = objective.l1, objective.l2 + objective.ridge / len(problem.y)
    reference_loss = problem.loss(
        problem.coordinate_descent(*penalties, objective.positive), *penalties
    )
    assert problem.loss(actual, *penalties) <= reference_loss * (1 + 1e-5)


def test_cross_validation_returns_out_of_fold_predictions(spark, awkward, problem):
    held_out = index_by_listing(fitting.cross_validate_ridge(spark, awkward))
    assert len(held_out) == 2 * len(problem.y)
    for _, fold in held_out.groupby(["repeat_no", "fold_no"]):
        train_problem = RegressionProblem(
            problem.x.drop(fold.index), problem.y.drop(fold.index)
        )
        expected = predict(problem.x.loc[fold.index], train_problem.ridge())
        np.testing.assert_allclose(fold.predicted_price, expected, atol=0.01)


def test_batched_fold_metrics_match_per_model_metrics(spark, data):
    trainer = LinearTrainer(data)
    metric_names = ("tpr2_5", "mape", "rmsle")
    objectives = [
        Objective(ridge=0.01),
        Objective(ridge=30),
        Objective(intercept=False),
    ]
    two_model_broadcast_conf = {BROADCAST_BYTES_SETTING: str(200 * data.space.size)}
    with settings(spark, two_model_broadcast_conf):
        actual = {
            (index, row.fold): row for index, row in trainer.fold_metrics(objectives)
        }
    assert len(actual) == 30
    for index, objective in enumerate(objectives):
        predictions_df = trainer.held_out(objective).withColumnRenamed(
            "house_price", "actual_price"
        )
        for fold, *expected in (
            predictions_df.groupBy("fold").agg(*metrics(*metric_names)).collect()
        ):
            assert [
                actual[index, fold][name] for name in metric_names
            ] == pytest.approx(expected, rel=1e-6)


def test_reloaded_model_scores_unseen_listings(spark, awkward, listings, problem):
    scorable = listings.dropna(subset=list(NUMERIC_FEATURES))
    expected = predict(
        encode(scorable, listings.loc[problem.y.index]), problem.ridge()
    ).clip(0)
    actual = index_by_listing(fitting.save_and_reload_model(spark, awkward))
    assert len(actual) > len(problem.y)
    np.testing.assert_allclose(actual.predicted_price, expected, atol=0.01)
