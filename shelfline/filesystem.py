"""Helpers for listing directories and managing small control files on any file system configured for the cluster."""

import json
import uuid
from typing import Any
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme, as Spark formats it."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `path`, `modificationTime` and `length` of all non-hidden, non-empty files."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden, or [] if it doesn't exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def find_data_file_suffix(spark: SparkSession, path: str) -> str | None:
    """Return the suffix to append to `path` to reach a data file: '' if `path` is a file, None if it contains none."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no dataset at {path}")
    if fs.getFileStatus(hadoop_path).isFile():
        return ""
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if (
            not _is_hidden(name)
            and (suffix := find_data_file_suffix(spark, f"{path}/{name}")) is not None
        ):
            return f"/{name}{suffix}"
    return None


def is_parquet_dataset(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset at `path` can be read as Parquet. An empty directory counts as Parquet."""
    suffix = find_data_file_suffix(spark, path)
    return suffix is None or (path + suffix).endswith(".parquet")


def check_not_overwriting_input(df: DataFrame, target: str) -> None:
    """Raise ValueError if `df` reads from `target`, since an overwrite would delete the input before it is read."""
    if not exists(df.sparkSession, target):
        return
    target_prefix = _get_host_and_path(get_qualified_uri(df.sparkSession, target))
    if any(
        _get_host_and_path(file).startswith(target_prefix) for file in df.inputFiles()
    ):
        raise ValueError(
            f"{target} is an input of this job, so it cannot also be its output"
        )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Raise FileExistsError if `target` already exists."""
    fs, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create or overwrite a small JSON file."""
    write_bytes(spark, path, json.dumps(content, ensure_ascii=False, indent=2).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_atomic(
    spark: SparkSession, folder: str, name: str, content: Any
) -> None:
    """Atomically create a JSON file. Raise FileExistsError if it already exists."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    rename(spark, temp_path, f"{folder}/{name}")


def _get_host_and_path(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.netloc}{unquote(parts.path)}/"


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
