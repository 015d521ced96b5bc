"""Deduplication by key. Partial aggregation collapses any number of duplicates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from hearthmark.schema import HOME_KEY_COLUMNS


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, with the key's row count in ``copies``.

    Null keys compare equal. Unlike ``dropDuplicates``, the retained row is deterministic.
    """
    value_columns = [name for name in df.columns if name not in keys]
    row_count = count("*").alias("copies")
    if isinstance(order_by, str) and value_columns == [order_by]:
        # A plain min allows hash aggregation; aggregating a whole row requires a sort.
        return (
            df.groupBy(*keys)
            .agg(F.min(order_by).alias(order_by), row_count)
            .select(*df.columns, "copies")
        )
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), order_by).alias("_first"), row_count
    )
    return first_rows.select(*keys, "_first.*", "copies").select(*df.columns, "copies")


def deduplicate_homes(listings: DataFrame, id_column: str) -> DataFrame:
    """Return distinct homes, each with the ``id_column`` of its first ad but without the ad's text columns."""
    return keep_first(
        listings.select(id_column, *HOME_KEY_COLUMNS), HOME_KEY_COLUMNS, id_column
    ).drop("copies")
