"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log2,
    max_by,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.llm.words import preaggregate_by_key, iter_text_slices
from hearthmark.operators.joins import build_group_join_key, sized
from hearthmark.sources.scratch import observe_metrics, stage_as_parquet
from hearthmark.sources.shipping import distribute_package

Batches = Iterator[pa.RecordBatch]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), func)[0]


def stored(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``df`` to shared storage and return it with the row count observed during the write."""
    observed_df, observation = observe_metrics(df, rows="count(*)")
    return stage_as_parquet(observed_df), observation.get["rows"]


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow numeric table on ``doc_id``, broadcasting it if small to avoid shuffling the texts."""
    lookup_df, row_count = stored(lookup_df)
    return docs.join(
        sized(lookup_df, row_count, 16 * len(lookup_df.columns)), "doc_id", how
    )


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text`` and binary ``label`` of each labelled document.

    Nulls and values other than 0 or 1 are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    return join_by_id(
        docs.select("doc_id", "text"),
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
    )


def quote_columns(*names: str) -> list[Column]:
    """Return quoted column references for names that may contain dots or backticks."""
    return [col(f"`{name.replace('`', '``')}`") for name in names]


def deduplicate_by_id(docs: DataFrame, *names: str) -> DataFrame:
    """Select ``doc_id`` and the named columns, dropping null IDs and deduplicating by ID.

    Among duplicates, keep the row whose column values are greatest when compared as strings.
    """
    columns = quote_columns(*names)
    df = docs.select("doc_id", *columns).where("doc_id IS NOT NULL")
    if df.selectExpr("count(*) = count(DISTINCT doc_id)").first()[0]:
        return df
    max_row = max_by(
        struct(*columns), struct(*(column.cast("string") for column in columns))
    )
    return df.groupBy("doc_id").agg(max_row.alias("row")).select("doc_id", "row.*")


def highest(df: DataFrame, score: Column, k: int, tie_breaker: str) -> DataFrame:
    """Return the top ``k`` rows by positive ``score``. The input is scanned twice.

    A naive top-k would send ``k`` rows from every partition to a single task. A log-scale histogram
    of the scores is used to prune nearly all non-qualifying rows first.
    """
    bucket = floor(16 * log2(score)).alias("band")
    min_bucket, cumulative_count = 0, 0
    for min_bucket, row_count in sorted(
        df.groupBy(bucket).count().dropna().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + row_count) >= k:
            break
    return df.where(bucket >= min_bucket).orderBy(score.desc(), tie_breaker).limit(k)


def sample_by_id(df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``sample_size`` rows deterministically by hashing ``doc_id``."""
    id_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1) + 1.0
    return highest(df, 1 / id_hash, sample_size, "doc_id")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, distributing this package to the executors.

    Python workers are reused across tasks, so unused Arrow memory is released after each partition.
    """

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    distribute_package(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def aggregate_text_counts(
    df: DataFrame,
    count_func: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    key_ddl: str,
    value_ddl: str,
) -> DataFrame:
    """Apply ``count_func`` to each text slice and sum the resulting value columns by key."""
    key_names, value_names = (
        StructType.fromDDL(ddl).names for ddl in (key_ddl, value_ddl)
    )

    def aggregate_partition(batches: Batches) -> Batches:
        return preaggregate_by_key(
            chain.from_iterable(map(count_func, iter_text_slices(batches))), key_names
        )

    partial_counts = map_batches(df, aggregate_partition, f"{key_ddl}, {value_ddl}")
    return partial_counts.groupBy(*key_names).agg(
        *(F.sum(name).alias(name) for name in value_names)
    )


def map_texts(
    docs: DataFrame,
    keep_cols: Sequence[str],
    new_cols_ddl: str,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
) -> DataFrame:
    """Apply ``func`` per text slice, returning one row per document with ``keep_cols`` and the new columns."""
    new_schema = StructType.fromDDL(new_cols_ddl)
    arrow_schema = to_arrow_schema(new_schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            values = func(batch)
            new_cols = {
                field.name: pa.array(values[field.name], field.type)
                for field in arrow_schema
            }
            yield pa.record_batch({name: batch[name] for name in keep_cols} | new_cols)

    return map_batches(
        docs,
        process_partition,
        StructType([*docs.select(*keep_cols).schema, *new_schema]),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Column,
    value_col: str,
    group_size: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows in each group.

    Rows are put in deterministic pseudo-random order by a hash of ``row_key``, which must be unique
    within the group. Each group is split into about ``sqrt(group_size)`` hash ranges, so no window
    partition holds much more than ``sqrt(group_size)`` rows.
    """
    row_hash = xxhash64(row_key)
    bucketed_df = df.withColumns(
        {
            "_group": build_group_join_key(keys),
            "_range": floor((row_hash / 2.0**64 + 0.5) * sqrt(group_size)),
        }
    )
    range_offsets = (
        bucketed_df.groupBy("_group", "_range")
        .agg(F.sum(value_col).alias("size"))
        .selectExpr(
            "_group",
            "_range",
            "sum(size) OVER (PARTITION BY _group ORDER BY _range) - size AS _start",
        )
    )
    window = Window.partitionBy("_group", "_range").orderBy(row_hash, row_key)
    local_offset = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)
    offsets_df = bucketed_df.withColumn("_within", local_offset).join(
        range_offsets, ["_group", "_range"]
    )
    return offsets_df.select(
        *df.columns, (col("_start") + col("_within")).alias(output_col)
    )
