"""Model serving queries for price requests and saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_values

from hearthmark.models import registry
from hearthmark.models.dataset import Dataset
from hearthmark.models.families import Candidate
from hearthmark.models.store import PriceModel, save_model
from hearthmark.operators import effects, places, requests
from hearthmark.operators.fences import filter_within_fences
from hearthmark.plans import monitoring, serving
from hearthmark.schema import LISTING_KEY
from hearthmark.sources.scratch import create_working_folder
from hearthmark.sources.tables import load, publish_all, table_path


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a price and a +/-10% range for each valid request using the latest saved model."""
    requests_path = table_path(folder, "price_requests")
    output_path = create_working_folder(spark, "serving")
    return serving.run_serving(spark, folder, requests_path, output_path).drop(
        "requested_at"
    )


def train_and_quote_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Train a ridge model, save it to a new model store and use it to score the valid requests."""
    listings_df = requests.as_requested(
        filter_within_fences(load(spark, folder, "listings"))
    )
    store_path = create_working_folder(spark, "models")
    save_model(
        spark,
        PriceModel.fit(Dataset.whole(listings_df, LISTING_KEY), Candidate.of("ridge")),
        store_path,
    )
    requests_path = table_path(folder, "price_requests")
    output_path = create_working_folder(spark, "serving")
    return serving.run_serving(spark, store_path, requests_path, output_path).drop(
        "model_id", "requested_at"
    )


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the serving model on the cleaned listings: overall, by price range and by district."""
    raw_path = table_path(folder, "raw_listings")
    rules_path = table_path(folder, "value_rules")
    metrics_df = monitoring.run_evaluation(
        spark, raw_path, folder, create_working_folder(spark, "evaluation"), rules_path
    )
    return metrics_df.drop("folder_name")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted and rejected requests separately and return each request's violations."""
    requests_df = load(spark, folder, "price_requests")
    outputs = {
        "accepted": requests.accepted(requests_df),
        "rejected": requests.rejected(requests_df),
    }
    accepted_df, rejected_df = publish_all(
        outputs, create_working_folder(spark, "requests")
    ).values()
    return rejected_df.selectExpr(
        "request_id", "false AS is_valid", "violations"
    ).union(accepted_df.selectExpr("request_id", "true", "array()"))


def build_place_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lookup table of sorted neighbourhoods per district, with display names and mean prices."""
    output_path = create_working_folder(spark, "places")
    return serving.run_place_lookup(spark, table_path(folder, "listings"), output_path)


def district_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request form's neighbourhood options and their mean prices for each district."""
    menus_df = places.district_menus(
        places.place_options(load(spark, folder, "listings"))
    )
    return menus_df.withColumn("mean_prices", map_values("mean_prices"))


def request_place_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each request's location and return its match status, listing count and mean price."""
    requests_df = load(spark, folder, "price_requests").select(
        "request_id", *places.PLACE_KEYS
    )
    prices_df = places.place_prices(load(spark, folder, "listings"))
    return places.with_place_prices(
        requests.without_resends(requests_df), prices_df
    ).select(
        "request_id", *places.PLACE_KEYS, "place_status", "listing_count", "mean_price"
    )


def check_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the latest model folder and list the required artifacts missing from each folder."""
    return registry.folder_checks(load(spark, folder, "saved_models"))


def model_feature_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each saved model's numeric features with those supplied by requests."""
    models_df = load(spark, folder, "saved_models")
    features_df = load(spark, folder, "model_features")
    return registry.find_feature_mismatches(models_df, features_df)


def grouped_feature_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved model's feature effects by category and level."""
    models_df = load(spark, folder, "saved_models")
    features_df = load(spark, folder, "model_features")
    return effects.grouped_effects(models_df, features_df)


def neighborhood_effect_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five and bottom five neighbourhoods by effect for each saved model."""
    return effects.neighborhood_extremes(load(spark, folder, "model_features"))
