"""Builders, default hyperparameters and search spaces for the eleven model families."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator

from hearthmark.models import trees
from hearthmark.models.solvers import Objective, Priors

ParamSampler = Callable[[random.Random], Any]


def whole(low: int, high: int) -> ParamSampler:
    """Return a sampler of integers from ``low`` to ``high``, inclusive."""
    return lambda rng: rng.randint(low, high)


def uniform(low: float, high: float) -> ParamSampler:
    """Return a sampler of floats distributed uniformly between ``low`` and ``high``."""
    return lambda rng: rng.uniform(low, high)


def log_uniform(low: float, high: float) -> ParamSampler:
    """Return a sampler of floats distributed log-uniformly between ``low`` and ``high``."""
    return lambda rng: math.exp(rng.uniform(math.log(low), math.log(high)))


def one_of(*options: Any) -> ParamSampler:
    """Return a sampler that picks one of ``options`` at random."""
    return lambda rng: rng.choice(options)


@dataclass(frozen=True)
class ModelFamily:
    """A model type whose ``build`` creates a linear objective or MLlib estimator from hyperparameters."""

    build: Callable[..., Objective | Estimator]
    defaults: Mapping[str, Any]
    space: Mapping[str, ParamSampler]


LINEAR_FAMILIES = {
    "least_squares": ModelFamily(
        Objective,
        {"intercept": True, "positive": False},
        {"intercept": one_of(True, False), "positive": one_of(True, False)},
    ),
    "ridge": ModelFamily(
        lambda alpha: Objective(ridge=alpha),
        {"alpha": 1.0},
        {"alpha": log_uniform(1e-5, 10)},
    ),
    "lasso": ModelFamily(
        lambda alpha: Objective(l1=alpha),
        {"alpha": 1.0},
        {"alpha": log_uniform(1e-5, 100)},
    ),
    "elastic_net": ModelFamily(
        lambda alpha, l1_ratio: Objective(
            l1=alpha * l1_ratio, l2=alpha * (1 - l1_ratio)
        ),
        {"alpha": 1.0, "l1_ratio": 0.5},
        {"alpha": log_uniform(1e-5, 100), "l1_ratio": uniform(0, 1)},
    ),
    "bayesian_ridge": ModelFamily(
        lambda **priors: Objective(priors=Priors(**priors)),
        vars(Priors()),
        dict.fromkeys(vars(Priors()), log_uniform(1e-7, 1e-2)),
    ),
}

ENSEMBLE_FAMILIES = {
    "random_forest": ModelFamily(
        trees.forest,
        {"trees": 100, "max_depth": 6, "min_leaf_rows": 20},
        {
            "trees": whole(100, 2000),
            "max_depth": whole(3, 30),
            "min_leaf_rows": whole(1, 20),
        },
    ),
    "gradient_boosting": ModelFamily(
        trees.boosting,
        {"trees": 100, "max_depth": 3, "learning_rate": 0.1},
        {
            "trees": whole(100, 2000),
            "max_depth": whole(3, 12),
            "learning_rate": uniform(0.01, 0.3),
        },
    ),
    # Stochastic boosting: subsample rows per tree and features per split.
    "boosting_a": ModelFamily(
        trees.boosting,
        {
            "trees": 25,
            "max_depth": 4,
            "learning_rate": 0.3,
            "row_share": 0.8,
            "feature_share": 0.7,
            "min_leaf_rows": 10,
        },
        {
            "trees": whole(100, 2000),
            "max_depth": whole(3, 10),
            "learning_rate": uniform(0.01, 0.2),
            "row_share": uniform(0.6, 0.9),
            "feature_share": uniform(0.5, 0.9),
            "min_leaf_rows": whole(1, 10),
            "min_gain": uniform(0, 5),
        },
    ),
    # Few, large leaves: tree size is constrained more by leaf count than by depth.
    "boosting_b": ModelFamily(
        trees.boosting,
        {
            "trees": 20,
            "max_depth": 5,
            "learning_rate": 0.3,
            "min_leaf_rows": 20,
            "max_leaves": 100,
        },
        {
            "trees": whole(100, 2000),
            "max_depth": whole(3, 12),
            "max_leaves": whole(20, 100),
            "learning_rate": uniform(0.001, 0.3),
        },
    ),
    # Coarse binning: the number of cut points is itself a hyperparameter.
    "boosting_c": ModelFamily(
        trees.boosting,
        {
            "trees": 25,
            "max_depth": 4,
            "learning_rate": 0.3,
            "cut_points": 32,
            "min_leaf_rows": 10,
        },
        {
            "trees": whole(100, 3000),
            "max_depth": whole(4, 10),
            "learning_rate": uniform(0.01, 0.3),
            "cut_points": whole(32, 255),
        },
    ),
}

FAMILIES = {
    **LINEAR_FAMILIES,
    "decision_tree": ModelFamily(
        trees.single_tree,
        {"max_depth": 10, "min_leaf_rows": 10},
        {
            "max_depth": whole(3, 30),
            "min_leaf_rows": whole(1, 10),
            "feature_draw": one_of("sqrt", "log2"),
        },
    ),
    **ENSEMBLE_FAMILIES,
}


@dataclass(frozen=True)
class Candidate:
    """A model family with a specific set of hyperparameters."""

    family: str
    settings: Mapping[str, Any]

    def __hash__(self) -> int:
        return hash((self.family, frozenset(self.settings.items())))

    @classmethod
    def of(cls, family: str, **overrides: Any) -> Candidate:
        """Create a candidate from the family's defaults with ``overrides`` applied."""
        return cls(family, {**FAMILIES[family].defaults, **overrides})

    @classmethod
    def drawn(
        cls, family: str, rng: random.Random, **overrides: ParamSampler
    ) -> Candidate:
        """Sample a candidate from the family's search space, preferring any samplers in ``overrides``."""
        space = FAMILIES[family].space
        return cls.of(
            family,
            **{
                name: overrides.get(name, sampler)(rng)
                for name, sampler in space.items()
            },
        )

    @property
    def is_linear(self) -> bool:
        """Whether ``build`` returns a linear objective."""
        return self.family in LINEAR_FAMILIES

    @property
    def is_plain_tree(self) -> bool:
        """Whether this is a single decision tree without feature subsampling."""
        return (
            self.family == "decision_tree"
            and self.settings.get("feature_draw", "all") == "all"
        )

    def build(self) -> Objective | Estimator:
        """Build the linear objective or MLlib estimator to fit."""
        return FAMILIES[self.family].build(**self.settings)

    @property
    def size_setting(self) -> str:
        """The name of a tree family's size hyperparameter. A larger model contains all smaller ones."""
        return "trees" if self.family in ENSEMBLE_FAMILIES else "max_depth"

    @property
    def size(self) -> int:
        """The value of the hyperparameter named by ``size_setting``."""
        return self.settings[self.size_setting]

    def resized(self, size: int) -> Candidate:
        """Return a copy with the size hyperparameter set to ``size``."""
        return Candidate(self.family, {**self.settings, self.size_setting: size})
