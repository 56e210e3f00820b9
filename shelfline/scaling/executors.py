"""Helpers for Python code that runs on executors: distributing this library and accessing shared storage."""

import functools
import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyarrow import fs
from pyspark.sql import SparkSession

from shelfline import filesystem
from shelfline.scaling.workspace import new_temp_path


def reach(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `filesystem.get_qualified_uri` to a PyArrow file system and path for use in a task."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so current and future executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("shelfline"), "shelfline"
        ):
            archive.writestr(name, source)
    zip_path = f"{new_temp_path(spark, 'library')}.zip"
    filesystem.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.get_qualified_uri(spark, zip_path))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
