"""Saving models to timestamped directories and loading the latest version."""

import re
import shutil
from pathlib import Path

import pytest
from hearthmark.models.families import Candidate
from hearthmark.plans.monitoring import run_catalog
from hearthmark.plans.serving import run_serving
from hearthmark.queries import serving, serving_sql
from hearthmark.sources.tables import load
from hearthmark.streaming.jobs import quote_arrivals
from tests.support import run_sql

RIDGE = Candidate.of("ridge")
BOOSTED = Candidate.of("boosting_a", trees=2)


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_empty_store_has_empty_catalog(spark, tmp_path):
    (tmp_path / "store").mkdir()
    assert run_catalog(spark, f"{tmp_path}/store", f"{tmp_path}/tables").isEmpty()


def test_newly_trained_model_quotes_plausible_prices_for_all_valid_requests(
    spark, supplied
):
    quotes = serving.train_and_quote_requests(spark, supplied).toPandas()
    validated = run_sql(serving_sql.VALIDATE_REQUESTS, supplied).to_pandas()
    [median_price] = run_sql(
        "SELECT median(house_price) AS price FROM listings", supplied
    )["price"].to_pylist()
    assert sorted(quotes.request_id) == sorted(validated.request_id[validated.is_valid])
    assert quotes.price.median() == pytest.approx(median_price, rel=0.25)
