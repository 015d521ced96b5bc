"""Serving jobs that score price requests with the latest saved model and build location lookup tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hearthmark.functions.text import money_text
from hearthmark.models.registry import RegisteredModel
from hearthmark.models.store import PriceModel, UnusableModelError, load_newest_model
from hearthmark.operators import places, requests
from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.sources import files
from hearthmark.sources.tables import (
    load,
    publish,
    publish_all,
    read_table,
    create_small_table,
    table_path,
)

log = logging.getLogger(__name__)

# Margin on either side of a quoted price, as a fraction of that price.
PRICE_BAND = 0.1

ServingModel = PriceModel | RegisteredModel


def load_latest_model(spark: SparkSession, store_path: str) -> ServingModel:
    """Load the latest model from the ``saved_models`` and ``model_features`` tables, or else from model folders."""
    if files.exists(spark, table_path(store_path, "saved_models")):
        models = load(spark, store_path, "saved_models")
        features = load(spark, store_path, "model_features")
        return RegisteredModel.newest(models, features)
    return load_newest_model(spark, store_path)


def validate_model_store(
    spark: SparkSession, store_path: str
) -> tuple[ServingModel | None, dict[str, DataFrame]]:
    """Return the latest model, or ``None`` if it is unusable, and its validation reports keyed by name.

    ``model_report`` contains the model ID or the error message. ``unsupplied_features`` lists the
    model features missing from requests, which default to 0.
    """
    try:
        model = load_latest_model(spark, store_path)
        report_row, reports = {"model_id": model.model_id}, {
            "unsupplied_features": model.unsupplied_features
        }
    except UnusableModelError as exc:
        log.error("No request can be priced: %s", exc)
        model, report_row, reports = None, {"problem": str(exc)}, {}
    reports["model_report"] = create_small_table(
        spark, [report_row], "model_id bigint, problem string"
    )
    return model, reports


def quote_requests(requests_df: DataFrame, model: ServingModel | None) -> DataFrame:
    """Return one quote per valid request in a batch or streaming DataFrame; empty if there is no model."""
    valid_df = requests.normalized(requests.accepted(requests_df))
    if model is None:
        scored_df = valid_df.where("false").withColumn(
            "price", lit(None).cast("double")
        )
    else:
        scored_df = model.price(valid_df)
    return scored_df.select(
        "request_id",
        lit(model and model.model_id).cast("bigint").alias("model_id"),
        "price",
        expr(f"price * {1 - PRICE_BAND}D AS price_low"),
        expr(f"price * {1 + PRICE_BAND}D AS price_high"),
        money_text("price").alias("price_text"),
        "requested_at",
    )


def run_serving(
    spark: SparkSession, store_path: str, request_table: str, output: str
) -> DataFrame:
    """Publish ``quotes``, ``rejected_requests`` and the model validation reports; return the quotes."""
    requests_df = read_table(spark, request_table, TABLE_SCHEMAS["price_requests"])
    model, reports = validate_model_store(spark, store_path)
    tables = {
        "quotes": quote_requests(requests_df, model),
        "rejected_requests": requests.rejected(requests_df),
    }
    return publish_all(tables | reports, output)["quotes"]


def run_place_lookup(spark: SparkSession, listing_table: str, output: str) -> DataFrame:
    """Publish ``place_options`` and the per-district ``district_menus``; return the options."""
    listings = read_table(spark, listing_table, TABLE_SCHEMAS["listings"])
    options_df = publish(places.place_options(listings), f"{output}/place_options")
    publish(places.district_menus(options_df), f"{output}/district_menus")
    return options_df
