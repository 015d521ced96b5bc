"""Load a store of model folders into the ``saved_models`` and ``model_features`` tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from hearthmark.models import registry
from hearthmark.models.store import REQUIRED_ARTIFACTS, SUMMARY_COLUMNS
from hearthmark.operators.joins import LookupTable
from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.sources import files
from hearthmark.sources.tables import resolve_input_path, create_small_table

_NUM_TOP_NEIGHBORHOODS = 3


def read_store(spark: SparkSession, store_path: str) -> dict[str, DataFrame]:
    """Return both tables keyed by name, with model IDs assigned in folder name order.

    Every folder gets a row listing its artifacts. Only complete folders are read, using one scan per
    artifact. The store is not modified.
    """
    names = files.list_folders(spark, resolve_input_path(spark, store_path), "*")
    artifacts = {
        name: files.list_folders(spark, f"{store_path}/{files.escape_glob(name)}", "*")
        for name in names
    }
    records = [
        {"model_id": model_id, "folder_name": name, "artifacts": artifacts[name]}
        for model_id, name in enumerate(names, 1)
    ]
    folders = LookupTable.of(
        create_small_table(
            spark,
            records,
            "model_id bigint, folder_name string, artifacts array<string>",
        )
    )
    complete = [
        name for name in names if set(REQUIRED_ARTIFACTS) <= set(artifacts[name])
    ]

    def read_artifact(artifact: str, file_format: str, schema: str) -> DataFrame:
        available = [
            name
            for name in complete
            if files.exists(spark, f"{store_path}/{name}/{artifact}")
        ]
        df = spark.read.load(
            [
                f"{store_path}/{files.escape_glob(name)}/{artifact}"
                for name in available
            ],
            file_format,
            schema,
        )
        folder_expr = (
            f"split_part(_metadata.file_path, '/', {-3 - artifact.count('/')})"
        )
        with_folder = df.selectExpr(
            "*", f"url_decode(replace({folder_expr}, '+', '%2B')) AS folder_name"
        )
        return (
            folders.select("folder_name", "model_id")
            .join(with_folder, ["folder_name"])
            .drop("folder_name")
        )

    metrics = ", ".join(
        f"performance['{name}'] AS {name}"
        for name in ("test_r2", "test_tpr2", "test_rmse")
    )
    summaries = read_artifact(
        "feature_info/summary", "json", SUMMARY_COLUMNS
    ).selectExpr(
        "model_id",
        "family AS model_name",
        "settings AS params",
        "intercept",
        f"struct({metrics}) AS performance",
    )
    effects = read_artifact(
        "feature_info/features",
        "parquet",
        "feature_no int, feature string, effect double",
    )
    scalers = read_artifact(
        "scaler", "parquet", "feature string, center double, spread double"
    )
    tables = {
        "saved_models": folders.table.join(summaries, "model_id", "left"),
        "model_features": effects.join(scalers, ["model_id", "feature"], "left"),
    }
    return {
        name: table.select(*TABLE_SCHEMAS[name].names) for name, table in tables.items()
    }


def summarize_models(models: DataFrame, features: DataFrame) -> DataFrame:
    """Summarize each model folder's completeness and, if complete, its features and top neighbourhoods by effect."""
    counts = features.groupBy("model_id").agg(
        expr("count(*) AS feature_count"),
        expr("count_if(startswith(feature, 'district_')) AS district_effect_count"),
        expr(
            "count_if(startswith(feature, 'neighborhood_')) AS neighborhood_effect_count"
        ),
    )
    rank = row_number().over(
        Window.partitionBy("model_id").orderBy(desc("effect"), "feature")
    )
    top_neighborhoods = (
        features.where("startswith(feature, 'neighborhood_')")
        .select(
            "model_id",
            rank.alias("rank_no"),
            expr("substr(feature, instr(feature, '_') + 1) AS level"),
        )
        .where(f"rank_no <= {_NUM_TOP_NEIGHBORHOODS}")
        .groupBy("model_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank_no, level))).level AS top_neighborhoods"
            )
        )
    )
    checks = registry.folder_checks(models)
    details = (
        checks.where("is_complete")
        .select("model_id")
        .join(models.select("model_id", "model_name", "intercept"), "model_id")
        .join(counts, "model_id", "left")
        .join(
            registry.find_feature_mismatches(models, features).select(
                "model_id", "missing_in_requests"
            ),
            "model_id",
        )
        .join(top_neighborhoods, "model_id", "left")
        .withColumn("top_neighborhoods", expr("coalesce(top_neighborhoods, array())"))
    )
    statuses = checks.select(
        "model_id", "folder_name", "missing_artifacts", "is_complete", "is_latest"
    )
    return statuses.join(details, "model_id", "left").drop("model_id")
