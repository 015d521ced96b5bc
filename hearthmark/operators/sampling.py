"""Deterministic sampling, train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, posexplode, when

from hearthmark.functions.draws import DEFAULT_SEED, draw, seeded_randint

NUM_FOLDS = 5
NUM_REPEATS = 2
TEST_PERCENT = 20


def sample_rows(
    df: DataFrame, sample_size: int, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement; each partition contributes only its local top-k."""
    return df.orderBy(draw("sample", seed, *keys), *keys).limit(sample_size)


def with_train_test_split(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: ``test`` for a random 20% of the rows and ``train`` for the rest."""
    is_test = seeded_randint(100, "split", seed, key) < TEST_PERCENT
    return df.withColumn("split_name", when(is_test, "test").otherwise("train"))


def build_fold_columns(key: str, seed: int = DEFAULT_SEED) -> list[Column]:
    """Build one column per repeat, giving the fold in which the row is held out."""
    return [
        seeded_randint(NUM_FOLDS, f"fold-{repeat}", seed, key).cast("int")
        for repeat in range(NUM_REPEATS)
    ]


def with_folds(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Explode each row into one row per repeat, adding ``repeat_no`` and ``fold_no``."""
    return df.select(
        "*",
        posexplode(array(*build_fold_columns(key, seed))).alias("repeat_no", "fold_no"),
    )
