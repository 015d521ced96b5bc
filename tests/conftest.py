"""Shared pytest fixtures for the Spark session and test datasets."""

import pytest
from pyspark.sql import SparkSession

from hearthmark.session import build_session
from tests import awkward_tables
from tests.support import LOW_MEMORY_SETTINGS, settings, table_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=[{}, LOW_MEMORY_SETTINGS], ids=["roomy", "cramped"])
def any_limits(request, spark):
    """Run a test with the default size limits, then with limits low enough that every input exceeds them."""
    with settings(spark, request.param):
        yield


@pytest.fixture
def cramped(spark):
    with settings(spark, LOW_MEMORY_SETTINGS):
        yield


@pytest.fixture(scope="session")
def supplied() -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_tables.build(
        table_folder("sf0.001"), tmp_path_factory.mktemp("awkward")
    )
