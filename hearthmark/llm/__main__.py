"""Apply one corpus operator to a folder of tables and publish its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm import chat, queries
from hearthmark.llm.stages import table
from hearthmark.session import build_session
from hearthmark.sources.tables import publish


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text with its loss spans."""
    return chat.format_conversations(table(spark, folder, "conversations"))


JOBS = {
    "languages": queries.identify_languages,
    "tokens": queries.count_tokens,
    "toxicity": queries.score_toxicity,
    "top-products": queries.top_inner_products,
    "near-duplicates": queries.jaccard_components,
    "pseudonyms": queries.pseudonymise_documents,
    "quality": queries.score_quality,
    "mix": queries.mix_sources,
    "leaks": queries.find_benchmark_leaks,
    "chats": format_chats,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m hearthmark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "tables", help="folder with the input tables as <name>.parquet"
        )
        subparser.add_argument("output", help="where the result is published")
    args = parser.parse_args(argv)
    publish(JOBS[args.job](build_session(args.job), args.tables), args.output)


if __name__ == "__main__":
    main()
