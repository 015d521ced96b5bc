"""Monitoring jobs that catalog a model store and evaluate the serving model on new listings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthmark.models import catalog
from hearthmark.operators import evaluation
from hearthmark.plans.cleaning import clean_scrape
from hearthmark.plans.serving import validate_model_store
from hearthmark.schema import MEASURES, PRICE_COLUMN
from hearthmark.sources.scratch import stage_as_parquet
from hearthmark.sources.tables import publish, create_small_table, table_path

log = logging.getLogger(__name__)


def run_catalog(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Publish a folder-based model store as tables, plus a ``store_overview`` of its model folders.

    The output contains ``saved_models`` and ``model_features``, so it can be the input folder of any
    job or query that reads those tables.
    """
    tables = catalog.read_store(spark, store)
    models, features = (
        publish(df, table_path(output, name)) for name, df in tables.items()
    )
    overview_df = publish(
        catalog.summarize_models(models, features), f"{output}/store_overview"
    )
    if incomplete_count := overview_df.where("NOT is_complete").count():
        log.warning(
            "%d model folders are incomplete; store_overview says what they lack",
            incomplete_count,
        )
    return overview_df


def run_evaluation(
    spark: SparkSession, scrape: str, store: str, output: str, rules: str | None = None
) -> DataFrame:
    """Clean scraped listings, score them with the latest saved model, and publish its error metrics.

    ``model_errors`` has metrics overall, per price range and per district, tagged with the model's folder name.
    Nothing is refitted. If the model is unusable, ``model_report`` gives the reason and there are no metrics.
    """
    cleaning = clean_scrape(spark, scrape, rules)
    model, reports = validate_model_store(spark, store)
    if model is None:
        eval_df = create_small_table(
            spark, [], "district string, actual_price bigint, predicted_price double"
        )
    else:
        predictions = model.predict(cleaning.homes().dropna(subset=list(MEASURES)))
        eval_df = stage_as_parquet(
            predictions.select(
                "district", col(PRICE_COLUMN).alias("actual_price"), "predicted_price"
            )
        )
    folder_name = lit(model and model.folder_name).cast("string")
    metrics_df = evaluation.compute_segment_metrics(eval_df).withColumn(
        "folder_name", folder_name
    )
    publish(reports["model_report"], f"{output}/model_report")
    return publish(metrics_df, f"{output}/model_errors")
