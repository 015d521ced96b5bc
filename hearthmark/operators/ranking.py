"""Distributed row numbering that avoids sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hearthmark.operators.joins import LookupTable, build_group_join_key
from hearthmark.session import task_rows
from hearthmark.sources.scratch import checkpointed, checkpoint_with_metrics

# Up to this many rows, a distributed sort is not worth the overhead.
_MAX_WINDOW_ROWS = 20_000


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    kind: str = "bigint",
) -> DataFrame:
    """Add ``output_col``, which numbers each group's rows from ``start``, sorted by ``order_by``.

    Equivalent to ``row_number`` over a window, but scales to groups of any size. ``order_by`` must
    leave no ties within a group.
    """
    keyed_df, metrics = checkpoint_with_metrics(
        df.withColumn("_group", build_group_join_key(keys)), rows="count(*)"
    )
    if metrics["rows"] <= min(_MAX_WINDOW_ROWS, task_rows(df.sparkSession)):
        window = Window.partitionBy("_group").orderBy(*order_by)
        indexed_df = keyed_df.withColumn("_index", row_number().over(window) - 1)
    else:
        indexed_df = _index_across_partitions(keyed_df, [*keys, *order_by])
    return indexed_df.select(
        *df.columns, (col("_index") + start).cast(kind).alias(output_col)
    )


def _index_across_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Index rows using range partitioning and per-partition offsets; the window runs only on row counts."""
    sorted_df = checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    preceding_row_count = "sum(size) OVER (PARTITION BY _group ORDER BY _part) - size"
    offsets_df = (
        sorted_df.groupBy("_group", "_part")
        .agg(count("*").alias("size"), F.min("_place").alias("first_place"))
        .selectExpr("_group", "_part", f"{preceding_row_count} - first_place AS _shift")
    )
    joined_df = LookupTable.of(offsets_df).join(sorted_df, ["_group", "_part"])
    return joined_df.withColumn("_index", col("_place") + col("_shift"))
