"""Read Parquet tables and publish versioned results.

A published table is a folder of numbered versions (``v000001``, ``v000002``, ...). Readers see the
latest complete version, so a rerun replaces the table atomically, an interrupted run has no visible
effect, and no job ever deletes earlier output.
"""

import logging
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.session import map_concurrently
from hearthmark.sources import files

log = logging.getLogger(__name__)

_VERSION_GLOB = "v" + "[0-9]" * 6


class MissingInputError(FileNotFoundError):
    """Raised when a job's input path does not exist."""


def get_latest_version(spark: SparkSession, location: str) -> str | None:
    """Return the path of a published table's latest version with a ``_SUCCESS`` marker, if any."""
    for version in reversed(files.list_folders(spark, location, _VERSION_GLOB)):
        if files.exists(spark, f"{location}/{version}/_SUCCESS"):
            return f"{location}/{version}"
    return None


def resolve_input_path(spark: SparkSession, location: str) -> str:
    """Return the path to the data files of an unversioned or published table."""
    if not files.exists(spark, location):
        raise MissingInputError(f"Input not found: {location}")
    return get_latest_version(spark, location) or location


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, a folder of Parquet files, or a published table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(resolve_input_path(spark, location))


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from ``folder`` using its schema in ``TABLE_SCHEMAS``."""
    return read_table(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def create_small_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a DDL schema and a few records, such as tuning results."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def _write_version(spark: SparkSession, writer: DataFrameWriter, location: str) -> str:
    versions = files.list_folders(spark, location, _VERSION_GLOB)
    next_version = int(versions[-1][1:]) + 1 if versions else 1
    version_path = f"{location}/v{next_version:06d}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
        version_path
    )
    log.info("Published %s", version_path)
    return version_path


def publish(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as the table's next version and return a DataFrame that reads it back."""
    spark = df.sparkSession
    version_path = _write_version(spark, df.write.format("parquet"), location)
    return spark.read.schema(df.schema).parquet(version_path)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for standard CSV with a header, doubled quotes, untrimmed values and arrays as JSON."""
    json_columns = {
        name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    return (
        df.withColumns(json_columns)
        .write.format("csv")
        .options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def publish_csv(df: DataFrame, location: str) -> str:
    """Write ``df`` as the next version of a CSV table and return that version's path."""
    return _write_version(df.sparkSession, csv_writer(df), location)


def publish_all(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each under its name in ``output``."""
    spark = next(iter(tables.values())).sparkSession
    published_dfs = map_concurrently(
        spark, lambda name: publish(tables[name], f"{output}/{name}"), tables
    )
    return dict(zip(tables, published_dfs))
