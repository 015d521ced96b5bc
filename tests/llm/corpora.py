"""Helpers for building small synthetic test corpora."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "size",
    "count",
    "weight",
    "shingles",
    "set_id",
    "n",
    "origin",
    "part",
    "spans",
)


def vocabulary(
    seed: int, size: int = 300, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(size)]


def sample_zipf_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Sample ``count`` words from a Zipf distribution."""
    return rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=count)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("in the way")
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"row": create_map(lit(1), lit(2)), "text.length": lit(0)}
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame with conflicting extra columns. IDs start at 0 unless ``ids`` is given."""
    rows = list(zip(ids or range(len(texts)), texts))
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    )


def labels(spark: SparkSession, values: list[int | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(values)), "doc_id bigint, label int"
    ).coalesce(1)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
