"""Linear model solvers that work on moments aggregated by Spark, without access to row-level data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hearthmark.models.moments import Moments

EVIDENCE_STEPS = 300
EVIDENCE_TOLERANCE = 1e-3
# Convergence threshold for the largest gradient component, relative to sqrt(initial objective value).
SLOPE_TOLERANCE = 1e-7
# Maximum number of gradient descent iterations before a fit is considered not converged.
DESCENT_STEPS = 200_000

# With fewer rows than features a weak L1 penalty converges slowly, so warm-start from stronger penalties.
_PENALTY_PATH = (10_000, 100, 1)


class NotConvergedError(ArithmeticError):
    """Raised when a fit fails to converge."""


@dataclass(frozen=True)
class Priors:
    """Shape and rate of the gamma priors on the precision of the noise and of the weights."""

    noise_shape: float = 1e-6
    noise_rate: float = 1e-6
    weight_shape: float = 1e-6
    weight_rate: float = 1e-6


@dataclass(frozen=True)
class Objective:
    """Half the mean squared error plus ``l1 * sum|w| + (l2 + ridge / n) / 2 * sum(w^2)``.

    With ``priors``, the ridge penalty is found by maximising the evidence (Bayesian ridge).
    """

    l1: float = 0.0
    l2: float = 0.0
    ridge: float = 0.0
    positive: bool = False
    intercept: bool = True
    priors: Priors | None = None


def solve(
    moments: Moments,
    objectives: Sequence[Objective],
    tolerance: float = SLOPE_TOLERANCE,
    strict: bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted weights, one row per objective, and the intercepts.

    A fit that does not converge raises ``NotConvergedError``, or is all NaN if ``strict`` is false.
    """
    weights = np.empty((len(objectives), len(moments.xy)))
    intercepts = np.empty(len(objectives))
    for intercept, fit_moments in ((True, moments), (False, moments.about_zero())):
        if indices := [
            i
            for i, objective in enumerate(objectives)
            if objective.intercept == intercept
        ]:
            weights[indices] = _solve_weights(
                fit_moments, [objectives[i] for i in indices], tolerance
            )
            intercepts[indices] = (
                fit_moments.mean_y - weights[indices] @ fit_moments.mean_x
            )
    if strict and np.isnan(intercepts).any():
        raise NotConvergedError(
            f"No minimum of {objectives[np.isnan(intercepts).argmax()]} was reached"
        )
    return weights, intercepts


def evidence(moments: Moments, priors: Priors) -> tuple[float, float]:
    """Estimate the noise precision (alpha) and weight precision (lambda) by MacKay's fixed-point updates.

    A constant label gives infinite noise precision.
    """
    if moments.yy <= 0:
        return np.inf, 1.0
    alpha = 1 / moments.yy
    lambda_ = 1.0
    prev_weights = np.inf
    for _ in range(EVIDENCE_STEPS):
        penalty = lambda_ / alpha / moments.count
        weights, effective_dof = moments.repeated_ridge(penalty)
        sse = moments.count * max(
            moments.yy - weights @ moments.xy - penalty * (weights @ weights), 0
        )
        lambda_ = (effective_dof + 2 * priors.weight_shape) / (
            weights @ weights + 2 * priors.weight_rate
        )
        alpha = (moments.count - effective_dof + 2 * priors.noise_shape) / (
            sse + 2 * priors.noise_rate
        )
        if np.abs(weights - prev_weights).sum() < EVIDENCE_TOLERANCE:
            break
        prev_weights = weights
    return float(alpha), float(lambda_)


def _solve_weights(
    moments: Moments, objectives: Sequence[Objective], tolerance: float
) -> np.ndarray:
    """Return one row of weights per objective: closed-form ridge, refined by gradient descent if needed."""
    l1 = np.array([objective.l1 for objective in objectives])
    l2 = np.array(
        [_effective_l2_penalty(moments, objective) for objective in objectives]
    )
    positive = np.array([objective.positive for objective in objectives])
    iterative = (l1 > 0) | positive
    # Iterative fits only need a warm start, so those with L2 penalties of the same magnitude share one.
    mantissa, exponent = np.frexp(l2)
    penalties, inverse = np.unique(
        np.where(iterative, np.ldexp(np.ceil(mantissa), exponent), l2),
        return_inverse=True,
    )
    ridge = (
        moments.repeated_ridge
        if any(objective.priors for objective in objectives)
        else moments.ridge
    )
    weights = np.array(
        [(ridge if penalty else moments.ridge)(penalty)[0] for penalty in penalties]
    )[inverse]
    if iterative.any():
        l1 = l1[iterative, None]
        l2 = l2[iterative, None]
        positive = positive[iterative, None]
        for factor in _PENALTY_PATH if moments.count <= len(moments.xy) else (1,):
            weights[iterative] = _run_proximal_gradient(
                moments, weights[iterative], factor * l1, l2, positive, tolerance
            )
    return weights


def _effective_l2_penalty(moments: Moments, objective: Objective) -> float:
    alpha, lambda_ = (
        evidence(moments, objective.priors) if objective.priors else (1.0, 0.0)
    )
    return objective.l2 + (objective.ridge + lambda_ / alpha) / moments.count


def _curvature_bounds(moments: Moments) -> np.ndarray:
    """Estimate a diagonal upper bound on the Hessian, one entry per feature, by power iteration."""
    variances = moments.squares - moments.mean_x**2
    variances[variances <= 0] = 1
    eigvec = np.random.default_rng(0).normal(size=(1, len(variances)))
    eigval = 1.0
    for _ in range(100):
        eigvec = moments.times_xx(eigvec / eigval) / variances
        eigval = max(np.abs(eigvec).max(), 1)
    return 1.2 * eigval * variances


def _run_proximal_gradient(
    moments: Moments,
    start: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    positive: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with restarts (O'Donoghue and Candes, 2015).

    Each row of ``start`` initialises one fit. Fits are updated as a batch and dropped as they converge.
    """
    curvatures = _curvature_bounds(moments)
    mse = (
        moments.yy
        - start @ moments.xy * 2
        + (start * moments.times_xx(start)).sum(axis=1)
    )
    initial_loss = np.abs(mse)[:, None] + l1 * np.abs(start).sum(axis=1, keepdims=True)
    # Floor the tolerance so that a perfect initial fit does not require steps below rounding error.
    step_tolerance = tolerance * np.sqrt(
        np.maximum(initial_loss, 1e-10 * abs(moments.yy)) / curvatures
    )
    # Soft thresholding: a weight stays at zero while its ``raw_update`` is between ``low`` and ``high``.
    fit_params = np.array(
        np.broadcast_arrays(np.where(positive, -np.inf, -l1), l1, l2, step_tolerance)
    )
    weights = start.copy()
    active = np.arange(len(start))
    current = start
    lookahead = start
    momentum_steps = np.zeros((len(start), 1))
    for _ in range(DESCENT_STEPS):
        low, high, l2_penalty, step_tolerance = fit_params
        raw_update = curvatures * lookahead + moments.xy - moments.times_xx(lookahead)
        updated = (raw_update - np.clip(raw_update, low, high)) / (
            curvatures + l2_penalty
        )
        step = updated - lookahead
        delta = updated - current
        momentum_steps = (momentum_steps + 1) * (
            (curvatures * step * delta).sum(axis=1, keepdims=True) > 0
        )
        weights[active] = current = updated
        lookahead = updated + momentum_steps / (momentum_steps + 3) * delta
        pending = (np.abs(step) > step_tolerance).any(axis=1)
        if not pending.any():
            return weights
        if not pending.all():
            active = active[pending]
            current = current[pending]
            lookahead = lookahead[pending]
            momentum_steps = momentum_steps[pending]
            fit_params = fit_params[:, pending]
    weights[active] = np.nan
    return weights
