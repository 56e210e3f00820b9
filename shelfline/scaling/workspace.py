"""Stage intermediate results in the cluster's shared storage so that they survive executor loss."""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from shelfline import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Per-task buffer budget, shared by all open Parquet writers. By default a single writer uses twice this amount.
_FILE_WRITERS_BUDGET_BYTES = 64 * 1024 * 1024
_MAX_CONCURRENT_ACTIONS = 8
# Spark's minimum file split size is 4 MB, so below the first threshold most cores would be idle. Below the second,
# a task is not worth its scheduling overhead.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 2 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shelfline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def make_unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for intermediate results and delete it on exit."""
    folder = new_temp_path(spark, "staging")
    try:
        yield folder
    finally:
        fs, hadoop_path = filesystem.locate(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily delete shuffle files as soon as each query ends, instead of waiting for garbage collection.

    Use this for pipelines in which every step calls `materialize`, since no later step can reuse those files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def fixed_splits(spark: SparkSession, per_core: int = 1) -> Iterator[None]:
    """Temporarily pin the minimum partition count so that file splits stay the same if executors are added or lost."""
    previous_value = spark.conf.get(_MIN_PARTITIONS_SETTING, None)
    spark.conf.set(
        _MIN_PARTITIONS_SETTING,
        previous_value or per_core * spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MIN_PARTITIONS_SETTING)


def materialize(
    rows: DataFrame, staging: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet under `staging` or the shared folder and read it back, truncating its lineage.

    Unlike a checkpoint, this allows column pruning downstream and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{staging or get_shared_folder(spark)}/{make_unique_name('rows')}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged_by(
    rows: DataFrame, column: str, values: Sequence[str]
) -> Iterator[DataFrame]:
    """Stage the rows matching a small set of `values`, partitioned by `column` to enable partition pruning.

    Each task keeps one writer open per value, so no shuffle or sort is needed, regardless of skew. Inside the context,
    files are not packed together into tasks, so no task reads more rows for a value than one input split contained.
    """
    spark = rows.sparkSession
    writer = rows.filter(col(column).isin(*values)).write.partitionBy(column)
    with staging_folder(spark) as folder:
        # Spark falls back to a sort-based write as soon as the number of open writers reaches this limit.
        with _override_setting(spark, _MAX_FILE_WRITERS_SETTING, len(values) + 1):
            writer.option(
                "parquet.block.size", _FILE_WRITERS_BUDGET_BYTES // len(values)
            ).parquet(folder, compression="zstd")
        with _override_setting(
            spark, _OPEN_COST_SETTING, spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
        ):
            yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for the DataFrame. For file sources, this is the size on disk."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by `key` to parallelize expensive per-row work. Large inputs are returned unchanged."""
    size = estimate_size_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks, key)
        if num_tasks > 1 and size < cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        else rows
    )


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so that downstream filters don't recompute them.

    Spark pushes a filter below a projection by inlining the expression, but never below a generator.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(struct_col)))


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
