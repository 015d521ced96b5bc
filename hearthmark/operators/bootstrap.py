"""Bootstrap confidence intervals for group means, without collecting a whole group in one task.

Sampling n of a group's n rows with replacement is a multinomial draw over its value counts.
High-cardinality groups are split into shards. All shards derive the same allocation of the n draws
from the group's seed, then each samples its own share, so together they form one exact resample.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import collect_list, expr, pandas_udf, row_number, struct

from hearthmark.functions.draws import DEFAULT_SEED, draw
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.quantiles import ValueCounts
from hearthmark.session import task_rows

RESAMPLES = 1000
# Each distinct value costs one draw per resample, so a shard holds far fewer values than a task holds rows.
_SHARDS_PER_TASK = 200
# Sampling one value's multinomial count costs about as much as sampling this many individual rows.
_DRAWS_PER_COUNT = 6
_RESAMPLES_PER_BATCH = 25


def _resampled_sums(resamples: int) -> Column:
    """Return an array column with each resample's sum of the values drawn from a shard."""

    def resample_shard(
        seed: int,
        sizes: np.ndarray,
        shard_index: int,
        values: np.ndarray,
        counts: np.ndarray,
    ):
        seed %= 2**64
        draws_per_shard = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), resamples
        )
        rng = np.random.default_rng([seed, shard_index + 1])
        batches = np.array_split(
            draws_per_shard[:, shard_index], math.ceil(resamples / _RESAMPLES_PER_BATCH)
        )
        if len(sizes) == 1 and counts.mean() < _DRAWS_PER_COUNT:
            observations = np.repeat(values, counts)
            return np.concatenate(
                [
                    rng.choice(observations, (len(batch), sizes[0])).sum(1)
                    for batch in batches
                ]
            )
        return np.concatenate(
            [
                rng.multinomial(batch, counts / counts.sum()) @ values
                for batch in batches
            ]
        )

    @pandas_udf("array<double>")
    def resampled_sums_udf(shards: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [resample_shard(*shard) for shard in shards.itertuples(index=False)]
        )

    return resampled_sums_udf(
        struct("seed", "sizes", "place", "entries.value", "entries.count")
    )


def _percentile(sorted_array: str, quantile: float, size: int) -> str:
    position = quantile * (size - 1)
    lower = f"{sorted_array}[{math.floor(position)}]"
    upper = f"{sorted_array}[{math.ceil(position)}]"
    return f"({lower} + {position % 1}D * ({upper} - {lower}))"


def bootstrap_mean_intervals(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    resamples: int = RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each group's ``mean`` with a 95% percentile interval, which is null for single-row groups."""
    spark = df.sparkSession
    value_counts = ValueCounts.of(df, column, keys).table
    values_per_shard = math.ceil(task_rows(spark) / _SHARDS_PER_TASK)
    shard_counts = value_counts.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {values_per_shard}) AS shards")
    )
    group_window = Window.partitionBy(*keys).orderBy("shard")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shards = (
        LookupTable.of(shard_counts)
        .join(value_counts, keys)
        .groupBy(*keys, expr("pmod(xxhash64(value), shards) AS shard"))
        .agg(
            expr(
                "sort_array(collect_list(struct(double(value) AS value, count))) AS entries"
            ),
            expr("sum(count) AS size"),
            expr("sum(double(value) * count) AS total"),
        )
        .withColumns(
            {
                "seed": draw("bootstrap", seed, *keys),
                "sizes": collect_list("size").over(unbounded_window),
                "place": row_number().over(group_window) - 1,
            }
        )
        .repartition(spark.sparkContext.defaultParallelism, *keys, "shard")
    )
    elementwise_sum_sql = f"reduce(parts, array_repeat(0D, {resamples}), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    groups = (
        shards.select(*keys, "size", "total", _resampled_sums(resamples).alias("sums"))
        .groupBy(*keys)
        .agg(
            expr("sum(size) AS size"),
            expr("sum(total) AS total"),
            expr("collect_list(sums) AS parts"),
        )
        .withColumn(
            "sums",
            expr(f"sort_array(if(size(parts) = 1, parts[0], {elementwise_sum_sql}))"),
        )
    )
    return groups.selectExpr(
        *keys,
        "size AS listing_count",
        "total / size AS mean",
        f"if(size > 1, {_percentile('sums', 0.025, resamples)} / size, NULL) AS ci_low",
        f"if(size > 1, {_percentile('sums', 0.975, resamples)} / size, NULL) AS ci_high",
    )
