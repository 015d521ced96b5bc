"""Queries that split listings and build model features."""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.models.dataset import Dataset
from hearthmark.models.features import Encoder, FeatureSpace, model_rows
from hearthmark.operators import requests, sampling
from hearthmark.schema import LISTING_KEY, PRICE_COLUMN
from hearthmark.sources.scratch import create_working_folder
from hearthmark.sources.tables import load, publish_all


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign listings to a reproducible random 80/20 train/test split."""
    return sampling.with_train_test_split(
        load(spark, folder, "listings").select(LISTING_KEY), LISTING_KEY
    )


def repeated_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign listings to folds for two independent repeats of five-fold cross-validation."""
    return sampling.with_folds(
        load(spark, folder, "listings").select(LISTING_KEY), LISTING_KEY
    )


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category levels and encoded feature names stored with a model."""
    return Encoder.fit(model_rows(load(spark, folder, "listings"))).dictionary.table


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature matrix and publish its vectors, scaler and encoder for reuse."""
    dataset = Dataset.whole(load(spark, folder, "listings"), LISTING_KEY)
    tables = {
        "matrix": dataset.space.with_vector(dataset.rows),
        "scaler": dataset.space.scaler.to_table(spark),
        "encoder": dataset.space.encoder.dictionary.table,
    }
    matrix = publish_all(tables, create_working_folder(spark, "features"))["matrix"]
    return matrix.select(LISTING_KEY, PRICE_COLUMN, "scaled", "active_features")


def train_test_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build train and test features using a scaler and encoder fitted on the training set."""
    return Dataset.split(load(spark, folder, "listings"), LISTING_KEY).rows.drop(
        "slots"
    )


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build features for deduplicated price requests using a scaler and encoder fitted on the listings."""
    feature_space = FeatureSpace.fit(model_rows(load(spark, folder, "listings")))
    normalized_requests = requests.normalized(
        requests.without_resends(load(spark, folder, "price_requests"))
    )
    return feature_space.prepare(normalized_requests).select(
        "request_id", "scaled", "active_features"
    )
