"""Command-line interface: ``python -m hearthmark <job> ...``, also usable through ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hearthmark.functions.draws import DEFAULT_SEED
from hearthmark.models.dataset import NothingToLearnError
from hearthmark.models.search import Effort
from hearthmark.models.store import UnusableModelError
from hearthmark.plans import (
    cleaning,
    exploration,
    ingest,
    monitoring,
    serving,
    training,
)
from hearthmark.session import build_session
from hearthmark.sources.tables import MissingInputError, publish_csv, read_table
from hearthmark.streaming import jobs

log = logging.getLogger(__name__)

_CLI_OPTIONS = {
    "rules": {"help": "table of block and recode rules (default: the built-in rules)"},
    "lenient": {
        "action": "store_true",
        "help": "keep small districts, cheap ads and age ranges",
    },
    "csv": {"action": "store_true", "help": "also publish the clean table as CSV"},
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of split, folds and search",
    },
    "trials": {
        "type": int,
        "default": Effort.trials,
        "help": "settings to try per family",
    },
    "drawn_trees": {
        "type": int,
        "nargs": 2,
        "help": "least and most trees to try (default: 100 to 3,000)",
    },
    "untuned_trees": {
        "type": int,
        "help": "trees of the untuned ensembles (default: each family's own)",
    },
    "for_requests": {
        "action": "store_true",
        "help": "ignore the gross area, which requests lack",
    },
    "large_files": {
        "action": "store_true",
        "help": "files are too large to be read as one text each",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}


def _run_clean(
    spark: SparkSession,
    scrape: str,
    output: str,
    rules: str | None,
    lenient: bool,
    csv: bool,
) -> None:
    """Clean a raw table, publish the result and report on it."""
    policy = cleaning.LENIENT if lenient else cleaning.STRICT
    clean_df = cleaning.run_cleaning(spark, scrape, output, rules, policy)
    if csv:
        publish_csv(clean_df, f"{output}/clean_listings_csv")
    for name, report in cleaning.report_cleaning(clean_df, output).items():
        print(name)
        report.show(len(clean_df.columns))


def _run_train(
    spark: SparkSession,
    scrape: str,
    store: str,
    rules: str | None,
    seed: int,
    trials: int,
    drawn_trees: tuple[int, int] | None,
    untuned_trees: int | None,
    for_requests: bool,
) -> None:
    """Clean a raw table, compare and tune all model families, and save the best model."""
    search_budget = Effort(trials, drawn_trees, untuned_trees)
    result = training.run_training(
        spark, scrape, store, rules, seed, search_budget, for_requests
    )
    print(
        f"Saved {result.model.candidate.family} in {result.folder}: {result.model.performance}"
    )


def _run_serve(spark: SparkSession, store: str, requests: str, output: str) -> None:
    """Price a table of requests with the newest saved model."""
    serving.run_serving(spark, store, requests, output)
    if error_message := read_table(spark, f"{output}/model_report").first().problem:
        raise UnusableModelError(error_message)


# Job name -> (function, positional path arguments, option names).
_JOBS: dict[str, tuple[Callable, Sequence[str], Sequence[str]]] = {
    "ingest": (ingest.run_ingest, ["csv_files", "output"], ["large_files"]),
    "profile": (exploration.run_profiling, ["scrape", "output"], ["rules"]),
    "clean": (_run_clean, ["scrape", "output"], ["rules", "lenient", "csv"]),
    "explore": (exploration.run_exploration, ["scrape", "output"], ["rules"]),
    "outliers": (exploration.run_outlier_reports, ["listings", "output"], []),
    "train": (
        _run_train,
        ["scrape", "store"],
        ["rules", "seed", "trials", "drawn_trees", "untuned_trees", "for_requests"],
    ),
    "serve": (_run_serve, ["store", "requests", "output"], []),
    "catalog": (monitoring.run_catalog, ["store", "output"], []),
    "evaluate": (monitoring.run_evaluation, ["scrape", "store", "output"], ["rules"]),
    "places": (serving.run_place_lookup, ["listings", "output"], []),
    "stream-convert": (jobs.convert_arrivals, ["ads", "output"], ["rules", "every"]),
    "stream-screen": (
        jobs.screen_arrivals,
        ["ads", "listings", "output"],
        ["rules", "every"],
    ),
    "stream-quality": (
        jobs.track_scrape_quality,
        ["ads", "output"],
        ["rules", "every"],
    ),
    "stream-merge": (jobs.merge_first_listings, ["listings", "output"], ["every"]),
    "stream-places": (jobs.track_place_prices, ["listings", "output"], ["every"]),
    "stream-serve": (jobs.quote_arrivals, ["store", "requests", "output"], ["every"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthmark")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, path_args, options) in _JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        for option in options:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_CLI_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 1 if input, training data or a usable model is missing."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthmark").setLevel(logging.INFO)

    job, path_args, options = _JOBS[args["job"]]
    spark = build_session(f"hearthmark {args['job']}")
    try:
        job(
            spark,
            *(args[name] for name in path_args),
            **{name: args[name] for name in options},
        )
    except (MissingInputError, NothingToLearnError, UnusableModelError) as exc:
        log.error("%s", exc)
        return 1
    return 0
