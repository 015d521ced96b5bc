"""Join helpers that choose a strategy from measured table sizes rather than estimates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from hearthmark.session import get_broadcast_threshold, task_rows
from hearthmark.sources.scratch import checkpoint_with_metrics

_ROW_OVERHEAD_BYTES = 32
# Only the N most frequent keys are salted; any other key holds less than 1/N of the rows.
_MAX_SALTED_KEYS = 100_000
_STREAM_SALT_BUCKETS = 32


def sized(table: DataFrame, row_count: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``table`` is small enough, otherwise a sort-merge hint.

    Use this for joins without hot keys; use ``LookupTable`` when the keys may be skewed.
    """
    return table.hint(
        "broadcast"
        if LookupTable.of_size(table, row_count, row_bytes).is_small
        else "merge"
    )


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, key_counts: DataFrame
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    ``key_counts`` holds the row ``count`` per join key in ``df``. Only the hot-key rows of ``table``
    are replicated, once per salt bucket. Supports inner, left, semi and anti joins.
    """
    max_rows = task_rows(df.sparkSession)
    key_hash = xxhash64(*on)
    top_keys = (
        key_counts.where(col("count") > max_rows)
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys, metrics = checkpoint_with_metrics(
        top_keys.groupBy(key_hash.alias("_hot_key")).agg(
            ceil(F.sum("count") / max_rows).alias("_salts")
        ),
        keys="count(*)",
    )
    if not metrics["keys"]:
        return df.join(table.hint("merge"), list(on), how)

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = side.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
        return joined_df.withColumn("_salt", expr(salt_sql)).drop("_hot_key", "_salts")

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_df = add_salt(table, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _column_size_sql(column: StructField) -> str:
    data_type = column.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 9L * coalesce(array_size(`{column.name}`), 0)"
    if isinstance(data_type, (StringType, ArrayType, MapType, StructType)):
        return f"16 + 2L * coalesce(octet_length(string(`{column.name}`)), 0)"
    return "8"


@dataclass(frozen=True)
class LookupTable:
    """A materialised table of known size with few rows per key, for joining to skewed data."""

    table: DataFrame
    row_count: int
    size_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame, /, **aggregates: str) -> LookupTable:
        """Checkpoint ``table``, computing its size and any SQL ``aggregates`` in the same pass."""
        row_bytes = " + ".join(
            [str(_ROW_OVERHEAD_BYTES), *map(_column_size_sql, table.schema)]
        )
        size_aggregates = {
            "_rows": "count(*)",
            "_bytes": f"coalesce(sum({row_bytes}), 0)",
        }
        checkpointed_df, metrics = checkpoint_with_metrics(
            table, **size_aggregates, **aggregates
        )
        return cls(
            checkpointed_df, metrics.pop("_rows"), metrics.pop("_bytes"), metrics
        )

    @classmethod
    def of_size(cls, table: DataFrame, row_count: int, row_bytes: int) -> LookupTable:
        """Wrap an already materialised table with a known row count and fixed-width rows."""
        return cls(table, row_count, row_count * (row_bytes + _ROW_OVERHEAD_BYTES))

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.size_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def select(self, *columns: Column | str) -> LookupTable:
        """Return the lookup table with its columns pruned or renamed."""
        return replace(self, table=self.table.select(*columns))

    def where(self, condition: str) -> LookupTable:
        """Filter the lookup table, keeping its measured size as an upper bound."""
        return replace(self, table=self.table.where(condition))

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) to this table with an inner, left, semi or anti join.

        A small table is broadcast to avoid shuffling ``df``. For a large table, ``df`` is first
        counted by join key so that hot keys can be salted. Streams cannot be counted in advance,
        so every streaming key is salted into a fixed number of buckets.
        """
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        if not df.isStreaming:
            return salted_join(df, self.table, on, how, df.groupBy(*on).count())
        replicated_df = self.table.withColumn(
            "_salt", expr(f"explode(sequence(0, {_STREAM_SALT_BUCKETS - 1}))")
        )
        salted_df = df.withColumn("_salt", spark_partition_id() % _STREAM_SALT_BUCKETS)
        return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )


def build_group_join_key(keys: Sequence[str]) -> Column:
    """Build a single null-safe join key from ``keys``. With no keys, all rows form one group."""
    if keys:
        return struct(*keys)
    # The optimiser would constant-fold a literal key and turn the equi-join into a nested loop join.
    return explode(array(lit(0)))
