"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from hearthmark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hearthmark-"))
    return sc.getCheckpointDir()


def create_working_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    location = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, location)
    return location


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to materialize the result and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to ``rows`` as observed metrics, collected during the next action."""
    observation = Observation()
    metric_exprs = [expr(sql).alias(name) for name, sql in aggregates.items()]
    return rows.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return checkpointed(observed_df), observation.get


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet, for large tables whose later scans benefit from column pruning."""
    spark = rows.sparkSession
    location = f"{create_working_folder(spark, 'stage')}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
