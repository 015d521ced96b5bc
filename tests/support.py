"""Shared test helpers for locating test data, running DuckDB queries and comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from hearthmark.sources.scratch import get_shared_folder

# Low limits force small tables through the code paths for oversized groups and lookups too large to broadcast.
LOW_MEMORY_SETTINGS = {TASK_ROWS_SETTING: "24", BROADCAST_BYTES_SETTING: "0"}


def table_folder(scale_factor: str) -> str:
    """Return the test data folder for the given scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root) / scale_factor)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table from a folder as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def read_csv(folder: Path) -> pd.DataFrame:
    """Recursively read all CSV files under a folder into one pandas DataFrame."""
    return pd.concat(pd.read_csv(path) for path in folder.rglob("*.csv"))


def get_latest_working_folder(spark: SparkSession, prefix: str) -> Path:
    """Return the most recently modified folder of auxiliary query output with the given prefix."""
    folders = Path(get_shared_folder(spark).removeprefix("file:")).glob(f"{prefix}-*")
    return max(folders, key=lambda folder: folder.stat().st_mtime_ns)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema, filling missing fields with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_rows(
    folder: Path, table_name: str, rows: list[dict], file_name: str | None = None
) -> str:
    """Write rows to a Parquet file in the given folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        folder / f"{file_name or table_name}.parquet",
        row_group_size=300,
    )
    return str(folder)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_reference_sql(query: Callable) -> str | None:
    """Return a public query's reference SQL, if any, by its uppercased name in the sibling `_sql` module."""
    sql_module = import_module(f"{query.__module__}_sql")
    return (
        None
        if query.__name__.startswith("_")
        else getattr(sql_module, query.__name__.upper(), None)
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a folder."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name for field in table.schema if "double" not in str(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [repr(row[column]) for column in sort_columns],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for column in actual_row:
            # Density values are all near zero, so an absolute tolerance would hide real differences.
            tolerance = 0 if column == "density" else 1e-10
            assert _values_match(
                actual_row[column], expected_row[column], tolerance
            ), f"{column} differs:\n{actual_row}\n{expected_row}"
