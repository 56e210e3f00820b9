"""Back up the warehouse's datasets to a timestamped folder.

Tasks copy files byte for byte and preserve their names, so any dataset layout is supported: a partitioned table,
files with different schemas, a folder of reports, or a versioned warehouse with its history. Files are streamed
when PyArrow can access the storage; otherwise each file is copied in one piece through Spark's file APIs.

See `plans.recovery` for incremental backups of the star schema.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr, when, zeroifnull

from shelfline import filesystem
from shelfline.plans.results import JobResult, ReconciliationError, finish_job
from shelfline.scaling.executors import reach, ship_library
from shelfline.scaling.workspace import run_concurrently
from shelfline.schemas import BOOLEAN, LONG, STRING, struct
from shelfline.sources.raw_files import read_files, write_files
from shelfline.sources.versions import VersionedTables, is_versioned

_REPORT = struct(
    dataset=STRING,
    status=STRING,
    source_rows=LONG,
    backup_rows=LONG,
    backup_path=STRING,
    cause=STRING,
)
_COPIED = struct(name=STRING, source_rows=LONG, backup_rows=LONG, same_content=BOOLEAN)
_BLOCK_BYTES = 8 * 1024 * 1024


class BackupResult(NamedTuple):
    """The outcome of backing up one dataset."""

    dataset: str
    status: str
    source_rows: int | None = None
    backup_rows: int | None = None
    backup_path: str | None = None
    cause: str | None = None


def backup_warehouse(
    spark: SparkSession, datasets: Mapping[str, str], backup_root: str
) -> JobResult:
    """Recursively copy the named datasets to a new backup folder. A failed dataset does not stop the others.

    A backup succeeds only if it contains every source data file with a matching SHA-256 checksum. For non-Parquet
    files, the row count is the number of lines.
    """
    ship_library(spark)
    folder = (
        f"{backup_root}/backup_{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    tasks = {
        name: partial(_try_backup_dataset, spark, name, path, f"{folder}/{name}")
        for name, path in datasets.items()
    }
    results = run_concurrently(spark, tasks).values()
    filesystem.write_json(
        spark, f"{folder}/report.json", [result._asdict() for result in results]
    )
    failures = {
        result.dataset: result.cause for result in results if result.status == "failed"
    }
    report = spark.read.json(f"{folder}/report.json", _REPORT, multiLine=True)
    return finish_job(
        report, folder, folder=folder, succeeded=not failures, failures=failures
    )


def _try_backup_dataset(
    spark: SparkSession, name: str, source: str, target: str
) -> BackupResult:
    try:
        row_counts = [_copy_dataset(spark, source, target)]
        if is_versioned(spark, target):
            VersionedTables(spark, target, {}).take_in_adopted(
                lambda *paths: row_counts.append(_copy_dataset(spark, *paths))
            )
    except (
        OSError,
        ValueError,
        Py4JJavaError,
        PySparkException,
        ReconciliationError,
    ) as error:
        lines = [
            line.strip()
            for line in str(error).splitlines()
            if line.strip() and not line.startswith("\t")
        ]
        return BackupResult(
            name, "failed", cause=" ".join(dict.fromkeys(lines[:1] + lines[-1:]))
        )
    return BackupResult(
        name, "success", *map(sum, zip(*row_counts)), backup_path=target
    )


def _copy_dataset(spark: SparkSession, source: str, target: str) -> list[int]:
    """Copy a folder's files, or a single file, into `target` and return the source and backup row counts."""
    is_file = filesystem.find_data_file_suffix(spark, source) == ""
    base = (
        filesystem.get_qualified_path(spark, source).rpartition("/")[0]
        if is_file
        else source
    )
    filesystem.make_directory(spark, target)
    if not all(_can_stream_with_pyarrow(spark, folder) for folder in (base, target)):
        return _copy_with_spark(spark, source, base, target)
    copy_fn = partial(
        _copy_files,
        source=filesystem.get_qualified_uri(spark, base),
        target=filesystem.get_qualified_uri(spark, target),
    )
    file_results = _list_relative_files(spark, source, base).mapInArrow(
        copy_fn, _COPIED
    )
    totals = (zeroifnull(F.sum(name)) for name in ("source_rows", "backup_rows"))
    *row_counts, mismatched_file = file_results.agg(
        *totals, F.min(when(~col("same_content"), col("name")))
    ).first()
    if mismatched_file:
        raise ReconciliationError(f"{base}{mismatched_file} differs from its copy")
    if (
        missing_file := _list_relative_files(spark, source, base)
        .subtract(_list_relative_files(spark, target, target))
        .first()
    ):
        raise ReconciliationError(f"{base}{missing_file.name} has no whole copy")
    return row_counts


def _can_stream_with_pyarrow(spark: SparkSession, folder: str) -> bool:
    """Check whether PyArrow can access `folder`. It lacks some Hadoop file systems and the session's credentials."""
    try:
        arrow_fs, path = reach(filesystem.get_qualified_uri(spark, folder))
        return arrow_fs.get_file_info(path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _copy_with_spark(
    spark: SparkSession, source: str, base: str, target: str
) -> list[int]:
    def count_rows(path: str) -> int:
        parquet_df = spark.read.load(
            path,
            "parquet",
            "unused int",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        return (
            parquet_df.count()
            + text_df.filter(~col("_metadata.file_name").endswith(".parquet")).count()
        )

    source_files = read_files(spark, [source], base)
    write_files(source_files, target)
    if (
        mismatched_file := source_files.drop("content")
        .subtract(read_files(spark, [target], target).drop("content"))
        .first()
    ):
        raise ReconciliationError(
            f"{base}/{mismatched_file.path} differs from its copy"
        )
    return [count_rows(source), count_rows(target)]


def _list_relative_files(spark: SparkSession, path: str, base: str) -> DataFrame:
    relative_path = substr(
        "path", lit(len(filesystem.get_qualified_path(spark, base)) + 1)
    )
    return filesystem.list_data_files(spark, path).select(
        relative_path.alias("name"), "length"
    )


def _copy_files(
    batches: Iterable[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_folder), (target_fs, target_folder) = reach(source), reach(
        target
    )
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        source_path = source_folder + name
        target_path = target_folder + name
        parent = target_path.rpartition("/")[0]
        # Write to a hidden temp file and rename it when complete, so a failed or retried task leaves no partial copy.
        temp_path = f"{parent}/_{uuid.uuid4().hex}"
        target_fs.create_dir(parent)
        source_hash = hashlib.sha256()
        with target_fs.open_output_stream(temp_path, compression=None) as sink:
            for block in _blocks(source_fs, source_path):
                source_hash.update(block)
                sink.write(block)
        target_fs.move(temp_path, target_path)
        row_counts = _rows(source_fs, source_path), _rows(target_fs, target_path)
        result_row = (
            name,
            *row_counts,
            source_hash.digest() == _file_sha256(target_fs, target_path),
        )
        yield pa.record_batch([[value] for value in result_row], _COPIED.names)


def _file_sha256(arrow_fs: fs.FileSystem, path: str) -> bytes:
    with arrow_fs.open_input_stream(path, compression=None) as stream:
        return hashlib.file_digest(stream, "sha256").digest()


def _blocks(arrow_fs: fs.FileSystem, path: str) -> Iterator[bytes]:
    with arrow_fs.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, _BLOCK_BYTES), b"")


def _rows(arrow_fs: fs.FileSystem, path: str) -> int:
    if path.endswith(".parquet"):
        return pq.read_metadata(path, filesystem=arrow_fs).num_rows
    line_count, block = 0, b"\n"
    for block in _blocks(arrow_fs, path):
        line_count += block.count(b"\n")
    return line_count + (not block.endswith(b"\n"))
