"""Queries that fit one kind of price model. Without listings to learn from, they return no rows."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from hearthmark.models.dataset import Dataset, NothingToLearnError
from hearthmark.models.families import Candidate
from hearthmark.models.linear import LinearTrainer
from hearthmark.models.solvers import Priors, evidence
from hearthmark.models.store import PriceModel, load_newest_model, save_model
from hearthmark.models.trees import compute_one_hot_importances
from hearthmark.models.validation import Trainer
from hearthmark.operators.ranking import with_row_number
from hearthmark.plans.training import report_cross_validation
from hearthmark.schema import LISTING_KEY, NUMERIC_FEATURES, PRICE_COLUMN
from hearthmark.session import map_concurrently
from hearthmark.sources.scratch import create_working_folder
from hearthmark.sources.tables import load, publish, create_small_table

log = logging.getLogger(__name__)

_COEFFICIENTS_SCHEMA = "feature string, coefficient double"
_PREDICTIONS_SCHEMA = "listing_id bigint, house_price bigint, predicted_price double"
_SPLIT_PREDICTIONS_SCHEMA = (
    "listing_id bigint, house_price bigint, split_name string, predicted_price double"
)


def empty_if_no_training_data(columns: str) -> Callable:
    """Make a query return an empty table with these columns when it has no train rows."""

    def decorate(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(query)
        def guarded(spark: SparkSession, *arguments, **options) -> DataFrame:
            try:
                return query(spark, *arguments, **options)
            except NothingToLearnError as problem:
                log.warning("%s returns no rows: %s", query.__name__, problem)
                return create_small_table(spark, [], columns)

        return guarded

    return decorate


def _load_full_dataset(spark: SparkSession, folder: str) -> Dataset:
    return Dataset.whole(load(spark, folder, "listings"), LISTING_KEY)


def _load_split_dataset(spark: SparkSession, folder: str) -> Dataset:
    return Dataset.split(load(spark, folder, "listings"), LISTING_KEY).stored()


def _fit_coefficients(
    spark: SparkSession, folder: str, candidate: Candidate
) -> DataFrame:
    return (
        LinearTrainer(_load_full_dataset(spark, folder))
        .fit(candidate.build())
        .coefficients()
    )


def _fit_and_predict(data: Dataset, candidates: Sequence[Candidate]) -> DataFrame:
    trainer = Trainer(data)
    models = map_concurrently(data.spark, trainer.fit, candidates)
    return trainer.predictions(dict(zip(candidates, models)))


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def fit_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted prices of the plain linear model."""
    fitted = _fit_and_predict(
        _load_full_dataset(spark, folder), [Candidate.of("least_squares")]
    )
    return fitted.drop("model_name", "split_name")


@empty_if_no_training_data(_COEFFICIENTS_SCHEMA)
def fit_nonnegative_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """The coefficients of the linear model whose effects may not be negative."""
    return _fit_coefficients(
        spark, folder, Candidate.of("least_squares", positive=True)
    )


@empty_if_no_training_data(_COEFFICIENTS_SCHEMA)
def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """The coefficients of the ridge model."""
    return _fit_coefficients(spark, folder, Candidate.of("ridge"))


@empty_if_no_training_data(f"alpha int, {_COEFFICIENTS_SCHEMA}")
def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """The lasso's coefficients at its default and its strongest penalty."""
    trainer = Trainer(_load_full_dataset(spark, folder))
    fits = [
        trainer.fit(Candidate.of("lasso", alpha=alpha))
        .coefficients()
        .selectExpr(f"{alpha} AS alpha", "*")
        for alpha in (1, 100)
    ]
    return reduce(DataFrame.unionByName, fits)


@empty_if_no_training_data(_COEFFICIENTS_SCHEMA)
def fit_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """The coefficients of the model that mixes both penalties."""
    return _fit_coefficients(spark, folder, Candidate.of("elastic_net"))


@empty_if_no_training_data(
    f"{_COEFFICIENTS_SCHEMA}, noise_precision double, weight_precision double"
)
def fit_bayesian_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """The coefficients and precisions of the linear model that finds its own penalty."""
    trainer = LinearTrainer(_load_full_dataset(spark, folder))
    if trainer.moments.yy <= 0:
        raise NothingToLearnError("All prices are the same")
    noise, weight = evidence(trainer.moments, Priors())
    coefficients = trainer.fit(
        Candidate.of("ridge", alpha=weight / noise).build()
    ).coefficients()
    return coefficients.withColumns(
        {"noise_precision": lit(noise), "weight_precision": lit(weight)}
    )


@empty_if_no_training_data(_SPLIT_PREDICTIONS_SCHEMA)
def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """A single regression tree's predictions for train and test listings."""
    fitted = _fit_and_predict(
        _load_split_dataset(spark, folder), [Candidate.of("decision_tree")]
    )
    return fitted.drop("model_name")


@empty_if_no_training_data(_SPLIT_PREDICTIONS_SCHEMA)
def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A random forest's predictions for train and test listings."""
    fitted = _fit_and_predict(
        _load_split_dataset(spark, folder), [Candidate.of("random_forest")]
    )
    return fitted.drop("model_name")


@empty_if_no_training_data(_SPLIT_PREDICTIONS_SCHEMA)
def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees' predictions for train and test listings."""
    fitted = _fit_and_predict(
        _load_split_dataset(spark, folder), [Candidate.of("gradient_boosting")]
    )
    return fitted.drop("model_name")


@empty_if_no_training_data(f"model_name string, {_SPLIT_PREDICTIONS_SCHEMA}")
def fit_boosting_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions of the three further boosting families; their settings are published."""
    variants = [
        Candidate.of(family) for family in ("boosting_a", "boosting_b", "boosting_c")
    ]
    records = [
        {"model_name": each.family, "settings": json.dumps(each.settings)}
        for each in variants
    ]
    settings = create_small_table(spark, records, "model_name string, settings string")
    publish(settings, f"{create_working_folder(spark, 'boosting')}/settings")
    return _fit_and_predict(_load_split_dataset(spark, folder), variants)


@empty_if_no_training_data(
    "feature string, source_column string, importance double, rank_no int"
)
def tree_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by how much a random forest relies on them."""
    forest = Candidate.of("random_forest").build()
    importances = compute_one_hot_importances(
        _load_full_dataset(spark, folder), forest
    ).drop("feature_no")
    return with_row_number(
        importances, [], [desc("importance"), "feature"], "rank_no", kind="int"
    )


@empty_if_no_training_data("category string, level string, effect double")
def explain_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """What each heating, place and furnishing adds to the price in a freshly fitted ridge model."""
    model = PriceModel.fit(_load_full_dataset(spark, folder), Candidate.of("ridge"))
    return model.level_effects().drop("grouped_effect")


def cross_validate_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out prediction of the ridge model; the fold scores are published with them."""
    output = create_working_folder(spark, "validation")
    return report_cross_validation(
        _load_full_dataset(spark, folder), Candidate.of("ridge"), output
    )


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing priced by a ridge model that was saved and then loaded back."""
    store = create_working_folder(spark, "models")
    save_model(
        spark,
        PriceModel.fit(_load_full_dataset(spark, folder), Candidate.of("ridge")),
        store,
    )
    priceable = load(spark, folder, "listings").dropna(subset=list(NUMERIC_FEATURES))
    priced = load_newest_model(spark, store).price(priceable)
    return priced.selectExpr(LISTING_KEY, PRICE_COLUMN, "price AS predicted_price")
