"""A streaming upsert sink that keeps one row per key in plain Parquet."""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from hearthmark.operators.dedup import keep_first
from hearthmark.session import task_rows
from hearthmark.sources import files
from hearthmark.sources.scratch import checkpoint_with_metrics, observe_metrics

# When the buckets are full, the bucket count is multiplied by this factor until the rows fit.
_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot listing each bucket's partition path, or ``None`` for an empty bucket."""

    version: int = 0
    row_count: int = 0
    parts: list[str | None] = field(default_factory=lambda: [None])


class UpsertTable:
    """A Parquet table hash-bucketed by key, where each micro-batch rewrites only the affected buckets.

    For each key, the row with the lowest ``prefer`` value is kept, or the row from the latest batch if
    ``prefer`` is unset. The latest manifest lists the active partitions, so reading is a plain scan.
    A batch becomes visible when its manifest is committed, and replaying a batch is idempotent.
    Superseded partitions are not deleted automatically; the table's owner must clean them up.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        location: str,
        keys: Sequence[str],
        prefer: str | None = None,
    ):
        self._stream = stream_df
        self._location = location
        self._keys = keys
        self._prefer = prefer

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that upserts into the table and resumes from its checkpoint."""
        writer = self._stream.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.merge(df)
        )
        return writer.option("checkpointLocation", f"{self._location}/_progress")

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch into the table."""
        spark = batch_df.sparkSession
        manifest, (batch_df, metrics) = self._manifest(spark), checkpoint_with_metrics(
            batch_df, rows="count(*)"
        )
        if not metrics["rows"]:
            return
        num_buckets = len(manifest.parts)
        while manifest.row_count + metrics["rows"] > num_buckets * task_rows(spark):
            num_buckets *= _GROWTH_FACTOR
        bucket_col = pmod(xxhash64(*self._keys), lit(num_buckets)).alias("_bucket")
        affected_buckets = range(num_buckets)
        if num_buckets == len(manifest.parts) > 1:
            affected_buckets = {
                bucket_id
                for [bucket_id] in batch_df.select(bucket_col).distinct().collect()
            }

        existing_df = self._rows(
            spark,
            (path for i, path in enumerate(manifest.parts) if i in affected_buckets),
        )
        union_df = batch_df.withColumn("_age", lit(0)).unionByName(
            existing_df.withColumn("_age", lit(1))
        )
        deduped_df = keep_first(
            union_df.drop("_age") if self._prefer else union_df,
            self._keys,
            self._prefer or "_age",
        )
        bucketed_df = deduped_df.select(*batch_df.columns, bucket_col).repartition(
            len(affected_buckets), "_bucket"
        )
        output_df, observation = observe_metrics(bucketed_df, rows="count(*)")
        folder = f"parts/{uuid.uuid4().hex}"
        output_df.write.partitionBy("_bucket").parquet(f"{self._location}/{folder}")

        partition_paths = [
            None if i in affected_buckets else manifest.parts[i]
            for i in range(num_buckets)
        ]
        for name in files.list_folders(
            spark, f"{self._location}/{folder}", "_bucket=*"
        ):
            partition_paths[int(name.removeprefix("_bucket="))] = f"{folder}/{name}"
        row_count = manifest.row_count - existing_df.count() + observation.get["rows"]
        self._commit(spark, _Manifest(manifest.version + 1, row_count, partition_paths))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        spark = self._stream.sparkSession
        return self._rows(spark, self._manifest(spark).parts)

    def _rows(
        self, spark: SparkSession, partition_paths: Iterable[str | None]
    ) -> DataFrame:
        return spark.read.schema(self._stream.schema).parquet(
            *(f"{self._location}/{path}" for path in partition_paths if path)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self._location}/manifests/{version}.json"

    def _manifest(self, spark: SparkSession) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a file listing."""
        version, step = 0, 1
        while files.exists(spark, self._manifest_path(step)):
            version, step = step, 2 * step
        while step := step // 2:
            version += step * files.exists(spark, self._manifest_path(version + step))
        if not version:
            return _Manifest()
        return _Manifest(
            **json.loads(files.read_bytes(spark, self._manifest_path(version)))
        )

    def _commit(self, spark: SparkSession, manifest: _Manifest) -> None:
        temp_path = f"{self._location}/manifests/draft_{uuid.uuid4().hex}"
        files.write_bytes(spark, temp_path, json.dumps(asdict(manifest)).encode())
        files.rename(spark, temp_path, self._manifest_path(manifest.version))
