"""Read tables as streams and run streaming queries with checkpointed sinks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.sources import files
from hearthmark.sources.tables import resolve_input_path

BATCH_BYTES_SETTING = "spark.hearthmark.streamBatchBytes"

# Arbitrarily late data is accepted, so state is never evicted. RocksDB keeps it off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``location`` as a stream, using the declared schema of ``table_name``."""
    location = resolve_input_path(spark, location)
    if files.is_file(spark, location):
        # The file source only accepts folders and globs, so wrap a single file name in a glob.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(256 << 30))
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(location)


class AppendTable:
    """An append-only Parquet table written by a stream. The file sink commits each batch exactly once."""

    def __init__(self, stream_df: DataFrame, location: str):
        self._stream, self._location = stream_df, location

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that appends to the table and resumes from its checkpoint."""
        return self._stream.writeStream.format("parquet").options(
            path=self._location, checkpointLocation=f"{self._location}/_progress"
        )

    def read(self) -> DataFrame:
        """Return the committed rows."""
        spark = self._stream.sparkSession
        paths = [self._location] if files.exists(spark, self._location) else []
        return spark.read.schema(self._stream.schema).parquet(*paths)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> None:
    """Process all available data and return, or run until stopped if ``every`` sets a trigger interval.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    started_queries = []
    try:
        with _use_state_store_defaults(spark):
            for writer in writers:
                started_queries.append(writer.trigger(**trigger).start())
        active_queries = started_queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in started_queries:
            query.stop()
