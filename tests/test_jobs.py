"""End-to-end CLI tests for the batch jobs: published outputs, failure handling and reruns."""

import json

import pandas as pd
import pytest

from hearthmark import cli
from hearthmark.models.families import FAMILIES
from hearthmark.operators import places
from hearthmark.plans.exploration import CHART_TABLES
from hearthmark.queries import cleaning_sql, evaluation, fitting, serving_sql
from hearthmark.schema import RAW_TEXT_COLUMNS
from hearthmark.sources.tables import load, publish, read_table, table_path
from tests.support import assert_same_rows, get_latest_working_folder, read_csv, run_sql


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def clean_rows(supplied):
    return run_sql(cleaning_sql.CLEAN_LISTINGS, supplied)


@pytest.mark.parametrize(
    "job", ["ingest", "profile", "clean", "explore", "train", "places", "stream-merge"]
)
def test_missing_input_logs_error_and_writes_nothing(spark, tmp_path, caplog, job):
    assert run(job, tmp_path / "absent", tmp_path / "output") == 1
    assert "Input not found" in caplog.text and not (tmp_path / "output").exists()


def test_read_table_returns_latest_committed_version(spark, tmp_path):
    location = str(tmp_path / "table")
    publish(spark.range(3), location)
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(9).where("assert_true(id < 8, 'stopped') IS NULL"), location
        )
    assert read_table(spark, location).count() == 3
    publish(spark.range(5), location)
    assert read_table(spark, location).count() == 5


@pytest.mark.parametrize(
    "options", [[], ["--large-files"]], ids=["whole texts", "large files"]
)
def test_listings_round_trip_through_csv_ingest(spark, awkward, tmp_path, options):
    columns = [name for name in reversed(RAW_TEXT_COLUMNS) if name != "exchange"]
    listings = pd.read_parquet(table_path(awkward, "raw_listings"))[columns].replace(
        "", None
    )
    (tmp_path / "files").mkdir()
    listings[:900].to_csv(tmp_path / "files" / "a.csv", index=False)
    # Append a synthetic record that is missing most of its fields.
    (tmp_path / "files" / "b.csv").write_text(
        listings[900:].to_csv(index=False) + "cut,short\n", newline=""
    )

    assert run("ingest", tmp_path / "files", tmp_path, *options) == 0
    raw = read_table(spark, f"{tmp_path}/raw_listings").toPandas().sort_values("row_id")
    assert (
        raw[columns].values.tolist() == listings.values.tolist()
        and raw.exchange.isna().all()
    )
    [malformed] = read_table(spark, f"{tmp_path}/broken_records").collect()
    assert malformed[:3] == (2, len(listings) - 899, "field_count")


def test_profiling_publishes_reports(spark, supplied, tmp_path):
    assert run("profile", table_path(supplied, "raw_listings"), tmp_path) == 0
    assert read_table(spark, f"{tmp_path}/column_profile").count() == len(
        RAW_TEXT_COLUMNS
    )
    actions_df = (
        read_table(spark, f"{tmp_path}/spelling_counts")
        .select("rule_action")
        .distinct()
    )
    assert {action for [action] in actions_df.collect()} == {"block", "recode", "none"}


def test_cleaning_publishes_table_quarantine_and_audit(
    spark, supplied, clean_rows, tmp_path, capsys
):
    publish(spark.range(3), f"{tmp_path}/clean_listings")
    assert run("clean", table_path(supplied, "raw_listings"), tmp_path, "--csv") == 0

    assert_same_rows(read_table(spark, f"{tmp_path}/clean_listings"), clean_rows)
    reports = {
        "quarantine": cleaning_sql.QUARANTINE_UNREADABLE_CELLS,
        "stage_audit": cleaning_sql.CLEAN_STAGE_AUDIT,
    }
    for name, sql in reports.items():
        assert_same_rows(
            read_table(spark, f"{tmp_path}/{name}"), run_sql(sql, supplied)
        )
    exported = read_csv(tmp_path / "clean_listings_csv")
    assert sorted(exported.row_id) == sorted(clean_rows["row_id"].to_pylist())
    assert "neighborhood_ranking" in capsys.readouterr().out

    assert run("places", tmp_path / "clean_listings", tmp_path) == 0
    assert read_table(
        spark, f"{tmp_path}/place_options"
    ).toPandas().listing_count.sum() == len(clean_rows)


def test_outlier_reports_use_first_column_as_key(spark, awkward, tmp_path):
    publish(
        load(spark, awkward, "listings").withColumnRenamed("listing_id", "row_id"),
        f"{tmp_path}/typed",
    )
    assert run("outliers", tmp_path / "typed", tmp_path) == 0
    scored_count = read_table(spark, f"{tmp_path}/score_curve").count()
    assert (
        read_table(spark, f"{tmp_path}/score_histogram").toPandas().listing_count.sum()
        == scored_count
    )
    assert (
        read_table(spark, f"{tmp_path}/score_box").first().value_count == scored_count
    )
    assert read_table(spark, f"{tmp_path}/parameter_sweep").count() == 30
    overall = (
        read_table(spark, f"{tmp_path}/removal_summary")
        .where("scope = 'overall'")
        .first()
    )
    assert (
        overall.rows_removed
        == read_table(spark, f"{tmp_path}/fence_audit").toPandas().rows_removed.sum()
    )


def test_chart_table_counts_match_clean_row_count(
    spark, supplied, clean_rows, tmp_path
):
    assert run("explore", table_path(supplied, "raw_listings"), tmp_path) == 0
    tables = {
        name: read_table(spark, f"{tmp_path}/{name}").toPandas()
        for name in CHART_TABLES
    }
    assert not any(table.empty for table in tables.values())
    for name in (
        "district_overview",
        "price_histogram",
        "price_area_scatter",
        "age_district_price_pivot",
    ):
        assert tables[name].listing_count.sum() == len(clean_rows)


def test_long_district_menus_are_paginated(spark, awkward):
    options = places.place_options(load(spark, awkward, "listings"))
    pages = (
        places.district_menus(options, page_size=2)
        .orderBy("district", "page_no")
        .collect()
    )
    assert max(len(page.neighborhoods) for page in pages) == 2
    actual = [
        (page.district, name, page.mean_prices[name])
        for page in pages
        for name in page.neighborhoods
    ]
    assert (
        actual
        == options.select("district", "neighborhood", "mean_price")
        .orderBy(*places.PLACE_KEYS)
        .collect()
    )


def test_trained_model_is_saved_with_reports_and_serves_requests(
    spark, supplied, tmp_path
):
    store = tmp_path / "store"
    requests_path = table_path(supplied, "price_requests")
    assert run("serve", store, requests_path, tmp_path) == 1

    options = [
        "--trials",
        2,
        "--drawn-trees",
        1,
        2,
        "--untuned-trees",
        1,
        "--for-requests",
    ]
    assert run("train", table_path(supplied, "raw_listings"), store, *options) == 0
    [model_dir] = store.iterdir()
    comparison = read_csv(model_dir / "model_comparison").set_index("model_name")
    [summary] = (
        json.loads(path.read_text())
        for path in (model_dir / "feature_info/summary").glob("*.json")
    )
    assert (
        set(comparison.index) == set(FAMILIES)
        and summary["family"] == comparison.rank_no.idxmin()
    )
    assert summary["performance"]["test_r2"] == pytest.approx(
        comparison.test_r2[summary["family"]]
    )
    assert summary["performance"]["test_r2"] > 0.75
    trials = read_csv(model_dir / "reports/trials")
    assert (
        dict(trials[trials.is_best][["model_name", "settings"]].values)
        == comparison.settings.to_dict()
    )
    assert len(trials) == 22 and set(comparison.trial_count) == {2}
    for row in comparison.itertuples():
        assert row.cv_mean == pytest.approx(sum(json.loads(row.fold_scores)) / 10)
        assert row.overfit_ratio == pytest.approx(row.train_tpr2 / row.test_tpr2)
        assert row.train_cv_gap == pytest.approx(row.train_tpr2 - row.cv_mean)
    assert (
        len(read_csv(model_dir / "reports/error_percentiles"))
        == len(read_csv(model_dir / "reports/price_ranges"))
        == 2
    )
    assert len(read_csv(model_dir / "reports/examples")) == 10
    assert sorted(read_csv(model_dir / "reports/metrics").split_name) == [
        "test",
        "train",
    ]

    assert run("serve", store, requests_path, tmp_path) == 0
    validated = run_sql(serving_sql.VALIDATE_REQUESTS, supplied).to_pandas()
    for name, is_valid in (("quotes", True), ("rejected_requests", False)):
        request_ids = read_table(spark, f"{tmp_path}/{name}").toPandas().request_id
        assert sorted(request_ids) == sorted(
            validated.request_id[validated.is_valid == is_valid]
        )
    assert read_table(spark, f"{tmp_path}/unsupplied_features").isEmpty()

    assert run("evaluate", table_path(supplied, "raw_listings"), store, tmp_path) == 0
    overall = (
        read_table(spark, f"{tmp_path}/model_errors").where("scope = 'all'").first()
    )
    split_metrics = read_csv(model_dir / "reports/metrics")
    assert (overall.folder_name, overall.row_count) == (
        model_dir.name,
        split_metrics.row_count.sum(),
    )
    assert overall.mae == pytest.approx(
        split_metrics.mae @ split_metrics.row_count / overall.row_count
    )


def test_incomplete_model_is_reported_and_not_evaluated(spark, awkward, tmp_path):
    (tmp_path / "store/model_20250101_000000/model").mkdir(parents=True)
    run("evaluate", table_path(awkward, "raw_listings"), tmp_path / "store", tmp_path)
    assert read_table(spark, f"{tmp_path}/model_errors").isEmpty()
    assert (
        "lacks: scaler, feature_info, encoder"
        in read_table(spark, f"{tmp_path}/model_report").first().problem
    )


def test_cross_validation_reports_fold_metrics_and_summary(spark, awkward):
    rows = fitting.cross_validate_ridge(spark, awkward).toPandas()
    output_dir = get_latest_working_folder(spark, "validation")
    pct_errors = (
        100
        * ((rows.predicted_price - rows.house_price) / (rows.house_price + 1e-10)).abs()
    )
    folds = (
        read_table(spark, f"{output_dir}/fold_metrics")
        .orderBy("repeat_no", "fold_no")
        .toPandas()
    )
    assert folds.mape.tolist() == pytest.approx(
        pct_errors.groupby([rows.repeat_no, rows.fold_no]).mean().tolist()
    )
    summary = read_table(spark, f"{output_dir}/fold_summary").first()
    for name, *stats in (
        ("tpr2_5", summary.cv_mean, summary.cv_std),
        ("mape", summary.cv_mape, summary.cv_mape_std),
        ("rmsle", summary.cv_rmsle, summary.cv_rmsle_std),
    ):
        assert stats == pytest.approx([folds[name].mean(), folds[name].std(ddof=0)])


def test_leaderboard_is_exported_as_csv(spark, supplied):
    leaderboard = (
        evaluation.model_leaderboard(spark, supplied)
        .toPandas()
        .set_index("rank_no")
        .sort_index()
    )
    exported = (
        read_csv(get_latest_working_folder(spark, "leaderboard"))
        .set_index("rank_no")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        exported, leaderboard, check_dtype=False, check_index_type=False
    )
