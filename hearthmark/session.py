"""SparkSession setup, configurable size limits and helpers for running Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.hearthmark.taskRows"
BROADCAST_BYTES_SETTING = "spark.hearthmark.broadcastBytes"
CONCURRENT_JOBS_SETTING = "spark.hearthmark.concurrentJobs"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep generated methods small enough to JIT-compile, and cache them across folds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "hearthmark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project's tuned defaults, overridden by ``settings``."""
    options = SESSION_DEFAULTS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in a single task; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "500000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, in bytes; larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 << 20)))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitions.

    Spark fuses adjacent operators into one Java method, and the JVM interprets methods over 8,000
    bytes instead of JIT-compiling them, which is several times slower. A ``coalesce`` above the
    current partition count moves no data but starts a new method.
    """
    return df.coalesce(2**31 - 1)


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_JOBS_SETTING, "8"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda func: func(), funcs)
