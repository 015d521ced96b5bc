"""A model registry backed by two tables: ``saved_models`` and ``model_features``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_except, expr

from hearthmark.functions.literals import string_array
from hearthmark.operators.joins import LookupTable
from hearthmark.schema import (
    CATEGORY_FEATURES,
    NUMERIC_FEATURES,
    REQUEST_NUMERIC_FEATURES,
)


def find_feature_mismatches(models_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Return each model's numeric features, those missing from requests, and unused request features."""
    ordered = expr("sort_array(collect_list(struct(feature_no, feature))).feature")
    numeric_df = (
        features_df.where("center IS NOT NULL")
        .groupBy("model_id")
        .agg(ordered.alias("names"))
    )
    expected = expr("coalesce(names, array())")
    supplied = string_array(REQUEST_NUMERIC_FEATURES)
    return models_df.join(numeric_df, "model_id", "left").select(
        "model_id",
        expected.alias("numeric_features"),
        array_except(expected, supplied).alias("missing_in_requests"),
        array_except(supplied, expected).alias("unused_by_model"),
    )
