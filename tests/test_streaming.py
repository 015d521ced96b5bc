"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pytest

from hearthmark.queries import cleaning_sql, serving_sql, streams_sql
from hearthmark.sources.tables import table_path
from hearthmark.streaming import jobs
from hearthmark.streaming.runtime import BATCH_BYTES_SETTING
from hearthmark.streaming.upserts import UpsertTable
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    run_sql,
    settings,
    write_rows,
)

# Each entry is (job, streaming source table, reference SQL). A job is called with the session and
# the static table, streaming input and output directories.
JOBS = {
    "convert": (
        lambda spark, data_dir, *dirs: jobs.convert_arrivals(
            spark, *dirs, value_rules_path(data_dir)
        ),
        "raw_listings",
        streams_sql.STREAM_CONVERT_LISTINGS,
    ),
    "screen": (
        lambda spark, data_dir, input_dir, output_dir: jobs.screen_arrivals(
            spark,
            input_dir,
            table_path(data_dir, "listings"),
            output_dir,
            value_rules_path(data_dir),
        ),
        "raw_listings",
        streams_sql.STREAM_SCREEN_OUTLIERS,
    ),
    "quality": (
        lambda spark, data_dir, *dirs: jobs.track_scrape_quality(
            spark, *dirs, value_rules_path(data_dir)
        ),
        "raw_listings",
        streams_sql.STREAM_DAILY_SCRAPE_QUALITY,
    ),
    "merge": (
        lambda spark, _, *dirs: jobs.merge_first_listings(spark, *dirs),
        "listings",
        streams_sql.STREAM_MERGE_FIRST_LISTINGS,
    ),
    "places": (
        lambda spark, _, *dirs: jobs.track_place_prices(spark, *dirs),
        "listings",
        streams_sql.STREAM_PLACE_PRICES,
    ),
    "quotes": (
        jobs.quote_arrivals,
        "price_requests",
        streams_sql.STREAM_SCORE_REQUESTS,
    ),
}


def value_rules_path(data_dir: str) -> str:
    return table_path(data_dir, "value_rules")


def delete_last_commits(output_dir: Path) -> None:
    """Simulate each stream crashing after writing its last batch but before committing it."""
    commit_dirs = list(output_dir.glob("*/_progress/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for path in commit_dir.iterdir():
            if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
                path.unlink()


@pytest.mark.parametrize(("job", "table", "sql"), JOBS.values(), ids=JOBS)
def test_job_resumes_after_crash(spark, awkward, tmp_path, job, table, sql):
    rows = read_rows(awkward, table)
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    with settings(
        spark, {BATCH_BYTES_SETTING: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        job(
            spark,
            awkward,
            write_rows(input_dir, table, rows[::3], "first"),
            str(output_dir),
        )
        delete_last_commits(output_dir)
        write_rows(input_dir, table, rows[1::3], "second")
        write_rows(input_dir, table, rows[2::3], "third")
        result_df = job(spark, awkward, str(input_dir), str(output_dir))
    assert_same_rows(result_df, run_sql(sql, awkward))


def test_quarantine_of_unparseable_values_matches_batch(spark, awkward, tmp_path):
    jobs.convert_arrivals(
        spark,
        table_path(awkward, "raw_listings"),
        str(tmp_path),
        value_rules_path(awkward),
    )
    expected = run_sql(cleaning_sql.QUARANTINE_UNREADABLE_CELLS, awkward)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_outlier_bounds_stay_fixed_when_listings_change(spark, awkward, tmp_path):
    input_dir = write_rows(tmp_path / "ads", "raw_listings", [], "first")
    output_dir = str(tmp_path / "output")
    jobs.screen_arrivals(
        spark,
        input_dir,
        table_path(awkward, "listings"),
        output_dir,
        value_rules_path(awkward),
    )
    shutil.copy(table_path(awkward, "raw_listings"), input_dir)
    empty_listings_dir = write_rows(tmp_path / "listings", "listings", [])
    screened_df = jobs.screen_arrivals(
        spark, input_dir, empty_listings_dir, output_dir, value_rules_path(awkward)
    )
    assert_same_rows(screened_df, run_sql(streams_sql.STREAM_SCREEN_OUTLIERS, awkward))


def test_requests_are_deferred_until_model_exists(spark, awkward, tmp_path):
    requests_path = table_path(awkward, "price_requests")
    output_dir = str(tmp_path / "output")
    assert jobs.quote_arrivals(
        spark, str(tmp_path / "no_models"), requests_path, output_dir
    ).isEmpty()
    quotes_df = jobs.quote_arrivals(spark, awkward, requests_path, output_dir)
    assert_same_rows(quotes_df, run_sql(streams_sql.STREAM_SCORE_REQUESTS, awkward))

    rejected_df = spark.read.parquet(f"{output_dir}/rejected_requests").select(
        "request_id", "violations"
    )
    invalid_sql = f"SELECT request_id, violations FROM ({serving_sql.VALIDATE_REQUESTS}) WHERE NOT is_valid"
    assert_same_rows(rejected_df, run_sql(invalid_sql, awkward))


def test_upsert_table_handles_replays_and_growth_and_reads_without_shuffle(
    spark, tmp_path, cramped
):
    def make_batch(batch_id: int, num_rows: int = 30):
        return spark.range(20 * batch_id, 20 * batch_id + num_rows).selectExpr(
            "id AS key", f"{batch_id} AS value"
        )

    table = UpsertTable(make_batch(0), str(tmp_path), ["key"])
    expected = {}
    for batch_df in [*map(make_batch, (0, 1, 1, 2, 3, 4)), make_batch(9, num_rows=0)]:
        table.merge(batch_df)
        expected |= dict(batch_df.collect())
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert "Exchange" not in get_physical_plan(table.read())

    files_before = set(table.read().inputFiles())
    table.merge(make_batch(5, num_rows=1))
    assert (
        len(files_before) == 16
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert dict(table.read().collect()) == expected | {100: 5}
