"""Distribute this package to the executors so it only needs to be installed where jobs are submitted."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from hearthmark.sources import files
from hearthmark.sources.scratch import create_working_folder

_PACKAGE = "hearthmark"
_ARCHIVE = f"{_PACKAGE}-tasks.zip"
_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on executors. Later calls in the same application are no-ops."""
    with _lock:
        if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources_to_archive(archive, resources.files(_PACKAGE), _PACKAGE)
        location = f"{create_working_folder(spark, 'code')}/{_ARCHIVE}"
        files.write_bytes(spark, location, buffer.getvalue())
        spark.sparkContext.addPyFile(location)


def _add_sources_to_archive(
    archive: zipfile.ZipFile, folder: Traversable, prefix: str
) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources_to_archive(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
