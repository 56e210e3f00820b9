"""Incremental backup, integrity verification and restore for the warehouse.

The unit of backup is a partition: one category's products, or any other table as a whole. A run copies the partitions
whose rows changed and references earlier copies for the rest. Its folder holds the new copies, a `files` manifest with
the SHA-256 digest of every file it needs, and the `run.json` manifest, which lists its partitions and is written last.

All data goes through Spark's own readers and writers, so any storage the session can access is supported.
"""

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    split_part,
    when,
    xxhash64,
)

from shelfline import filesystem
from shelfline.functions.numbers import to_wide_decimal
from shelfline.plans.results import (
    JobResult,
    ReconciliationError,
    finish_job,
    reconcile_counts,
)
from shelfline.scaling.joins import union_all
from shelfline.scaling.workspace import materialize, run_concurrently
from shelfline.schemas import (
    FACT_PARTITION_COLUMN,
    BOOLEAN,
    LONG,
    STAR_SCHEMAS,
    STRING,
    struct,
)
from shelfline.sources.inputs import StarInput, load_star
from shelfline.sources.layouts import Unpartitioned
from shelfline.sources.parquet import build_overwrite_writer, write_parquet
from shelfline.sources.raw_files import read_files
from shelfline.sources.versions import VersionedTables, is_versioned
from shelfline.sources.warehouse import (
    CATEGORY_LAYOUT,
    HANDLED_EDITS,
    TABLES,
    open_warehouse,
    get_product_folders,
)

# Each file is hashed as a single value, so cap the number of rows per backup file.
MAX_ROWS_PER_FILE = 500_000

_BACKUP_TABLES = (*STAR_SCHEMAS, HANDLED_EDITS)
_RUN_NAME_PATTERN = re.compile(r"run_(\d+)_\d{8}_\d{6}_\w+")
_RUN_MANIFEST_FILE = "run.json"
_FILES_SCHEMA = struct(path=STRING, length=LONG, sha256=STRING)
_PARTITIONS_SCHEMA = struct(
    run=STRING,
    table_name=STRING,
    category_id=LONG,
    num_rows=LONG,
    folder=STRING,
    copied=BOOLEAN,
    intact=BOOLEAN,
)

# (table name, category id). The category id is None for every table except products.
PartitionKey = tuple[str, int | None]


class Content(NamedTuple):
    """A partition's checksum: its row count and an order-independent 128-bit sum of its row hashes."""

    num_rows: int
    fingerprint: str

    @classmethod
    def of(cls, num_rows: int, high: int, low: int) -> "Content":
        """Build a checksum from the sums of the high and low 64-bit halves of the row hashes."""
        return cls(num_rows, f"{high % 2**64:016x}{low % 2**64:016x}")

    def plus(self, other: "Content") -> "Content":
        """Return the checksum of both sets of rows combined."""
        highs, lows = zip(
            *(
                divmod(int(checksum.fingerprint, 16), 2**64)
                for checksum in (self, other)
            )
        )
        return Content.of(self.num_rows + other.num_rows, sum(highs), sum(lows))


class BackupPartition(NamedTuple):
    """A partition of a backup run, stored as `num_files` files in `folder`, which is relative to the backup root.

    `origin` lists its immutable source folders if it came from a versioned warehouse.
    """

    table_name: str
    category_id: int | None
    num_rows: int
    fingerprint: str
    folder: str
    num_files: int
    origin: list[str] | None

    @property
    def key(self) -> PartitionKey:
        """The table name and category id that identify this partition."""
        return self.table_name, self.category_id

    @property
    def content(self) -> Content:
        """The row count and fingerprint of this partition."""
        return Content(self.num_rows, self.fingerprint)


def back_up_changes(
    spark: SparkSession, warehouse: StarInput, backups: str, full: bool = False
) -> JobResult:
    """Create a backup run that copies the partitions changed since the last run, or all partitions if `full` is set.

    Earlier runs are never modified. For a versioned warehouse, the handled edits are backed up too, partitions with
    unchanged folders are not read, and partitions that only gained folders are compared by reading just the new ones.
    Every copy is read back and verified. Returns the run's partitions.
    """
    runs = list_runs(spark, backups)
    previous = {
        partition.key: partition
        for run in runs[-1:]
        if not full
        for partition in _read_run_manifest(spark, backups, run) or []
    }
    tables, origins, checksums = _load_backup_source(
        spark, warehouse, previous.values()
    )
    changed = dict(
        checksums.items()
        - {(key, partition.content) for key, partition in previous.items()}
    )

    run_number = int(_RUN_NAME_PATTERN.fullmatch(runs[-1])[1]) + 1 if runs else 1
    run = (
        f"run_{run_number:06d}_{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    partitions = [previous[key] for key in checksums if key not in changed]
    reused_files = _read_file_manifests(
        spark, backups, runs[-1:] if partitions else []
    ).filter(_folder().isin(_get_partition_folders(partitions)))
    copied, digests = _copy_partitions(tables, changed, backups, run)
    partitions = [
        partition._replace(origin=origins.get(partition.key))
        for partition in partitions + copied
    ]

    files = write_parquet(
        reused_files.drop("run").unionByName(digests), f"{backups}/{run}/files"
    )
    reconcile_counts(
        listed_files=files.count(),
        needed_files=sum(partition.num_files for partition in partitions),
    )
    filesystem.write_json_atomic(
        spark,
        f"{backups}/{run}",
        _RUN_MANIFEST_FILE,
        [partition._asdict() for partition in partitions],
    )
    report = _build_partition_report(spark, {run: partitions}, damaged=set()).drop(
        "intact"
    )
    return finish_job(
        report, None, run=run, copied=len(copied), reused=len(partitions) - len(copied)
    )


def verify_backups(spark: SparkSession, backups: str) -> JobResult:
    """Verify every file of every run, reading each file once. Return each run's partitions with an `intact` flag.

    The summary reports every corrupt file as 'altered', 'missing' or 'unlisted'. A run with a corrupt run manifest has
    no rows. If corruption is found, take a `full` backup, since later runs would keep referencing the corrupt copies.
    """
    runs = {
        run: _read_run_manifest(spark, backups, run)
        for run in _require_runs(spark, backups)
    }
    damaged, file_errors = _find_corruption(spark, backups, runs)
    corrupt_runs = {run for run, _ in damaged} | {
        run for run, partitions in runs.items() if partitions is None
    }
    summary = {
        "intact_runs": [run for run in runs if run not in corrupt_runs],
        "damaged_files": file_errors,
    }
    return finish_job(
        _build_partition_report(spark, runs, damaged),
        None,
        succeeded=not corrupt_runs,
        **summary,
    )


def restore_warehouse(
    spark: SparkSession, backups: str, target: str, run: str | None = None
) -> JobResult:
    """Restore the given run, or by default the latest intact run, as the next version of the warehouse in `target`.

    Only the backups are needed. If the run is missing or corrupt, or no run is intact, this fails without writing.
    Returns the row count of each partition in the restored tables.
    """
    runs = _require_runs(spark, backups)
    skipped_runs = []
    file_errors = {}
    if run and run not in runs:
        raise FileNotFoundError(f"no run {run} in {backups}")
    for candidate in [run] if run else reversed(runs):
        partitions = _read_run_manifest(spark, backups, candidate)
        damaged, run_errors = _find_corruption(spark, backups, {candidate: partitions})
        if partitions is not None and not damaged:
            break
        skipped_runs.append(candidate)
        file_errors |= run_errors
    else:
        raise ValueError(f"none of the runs {skipped_runs} is intact: {file_errors}")

    restored_checksums = _compute_checksums(
        open_warehouse(spark, target).commit(
            replace=_read_backup_tables(spark, backups, partitions)
        )
    )
    _require_matching_checksums(
        restored_checksums,
        {partition.key: partition.content for partition in partitions},
    )
    counts = [(*key, checksum.num_rows) for key, checksum in restored_checksums.items()]
    counts_df = spark.createDataFrame(
        counts, struct(table_name=STRING, category_id=LONG, num_rows=LONG)
    )
    return finish_job(
        counts_df,
        target,
        run=candidate,
        passed_over=skipped_runs,
        damaged_files=file_errors,
    )


def list_runs(spark: SparkSession, backups: str) -> list[str]:
    """List the completed backup runs, oldest first."""
    names = (
        name
        for name in filesystem.list_names(spark, backups)
        if _RUN_NAME_PATTERN.fullmatch(name)
    )
    return [
        name
        for name in names
        if filesystem.exists(spark, f"{backups}/{name}/{_RUN_MANIFEST_FILE}")
    ]


def _require_runs(spark: SparkSession, backups: str) -> list[str]:
    if not (runs := list_runs(spark, backups)):
        raise FileNotFoundError(f"no finished backup in {backups}")
    return runs


def _read_run_manifest(
    spark: SparkSession, backups: str, run: str
) -> list[BackupPartition] | None:
    """Return the run's partitions, or None if its manifest is unreadable."""
    try:
        return [
            BackupPartition(**entry)
            for entry in filesystem.read_json(
                spark, f"{backups}/{run}/{_RUN_MANIFEST_FILE}"
            )
        ]
    except (json.JSONDecodeError, UnicodeDecodeError, TypeError, Py4JJavaError):
        return None


def _load_backup_source(
    spark: SparkSession, warehouse: StarInput, previous: Iterable[BackupPartition]
) -> tuple[
    Mapping[str, DataFrame], dict[PartitionKey, list[str]], dict[PartitionKey, Content]
]:
    """Return the tables to back up, each partition's source folders where known, and each partition's checksum."""
    if not (isinstance(warehouse, str) and is_versioned(spark, warehouse)):
        star = load_star(spark, warehouse)
        return star, {}, _compute_checksums(star)
    tables = open_warehouse(spark, warehouse)
    folders_by_category, mixed_folders = get_product_folders(tables)
    origins = {
        (name, None): tables.folders(name)
        for name in _BACKUP_TABLES
        if name != "products"
    }
    origins |= (
        {}
        if mixed_folders
        else {
            ("products", category): folders
            for category, folders in folders_by_category.items()
        }
    )
    reusable = [
        partition
        for partition in previous
        if partition.origin and {*partition.origin} <= {*origins.get(partition.key, ())}
    ]
    return (
        tables.read(*_BACKUP_TABLES),
        origins,
        _compute_incremental_checksums(tables, reusable),
    )


def _compute_incremental_checksums(
    tables: VersionedTables, reusable: Sequence[BackupPartition]
) -> dict[PartitionKey, Content]:
    """Compute every partition's checksum. The folders of `reusable` partitions are all still in use and are not read."""
    known_folders = {
        (partition.table_name, folder)
        for partition in reusable
        for folder in partition.origin
    }
    new_folders = {
        name: [
            folder
            for folder in tables.folders(name)
            if (name, folder) not in known_folders
        ]
        for name in _BACKUP_TABLES
    }
    checksums = _compute_checksums(
        {
            name: tables.read_folders(name, folders)
            for name, folders in new_folders.items()
        }
    )
    for partition in reusable:
        checksums[partition.key] = (
            partition.content.plus(checksums[partition.key])
            if partition.key in checksums
            else partition.content
        )
    return checksums


def _partition_column(table: str) -> Column:
    return col(FACT_PARTITION_COLUMN) if table == "products" else lit(None).cast("long")


def _in_partitions(table: str, keys: Iterable[PartitionKey]) -> Column:
    """Build a predicate that matches the table's rows in the given partitions."""
    category, category_ids = _partition_column(table), [
        category for name, category in keys if name == table
    ]
    return when(category.isNull(), None in category_ids).otherwise(
        category.isin([value for value in category_ids if value is not None])
    )


def _compute_checksums(tables: Mapping[str, DataFrame]) -> dict[PartitionKey, Content]:
    def hash_rows(name: str, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        values = [*TABLES[name].names, *map(isnull, TABLES[name].names)]
        hash_halves = (to_wide_decimal(xxhash64(lit(seed), *values)) for seed in (1, 2))
        return df.select(lit(name), _partition_column(name), *hash_halves).toDF(
            "table", "category", "high", "low"
        )

    by_partition = union_all(
        hash_rows(name, df) for name, df in tables.items()
    ).groupBy("table", "category")
    sums = by_partition.agg(F.count("*"), F.sum("high"), F.sum("low")).collect()
    return {
        (table, category): Content(
            count, f"{int(high) % 2**64:016x}{int(low) % 2**64:016x}"
        )
        for table, category, count, high, low in sums
    }


def _require_matching_checksums(
    actual: Mapping[PartitionKey, Content], expected: Mapping[PartitionKey, Content]
) -> None:
    if mismatched := [
        key for key in {*actual, *expected} if actual.get(key) != expected.get(key)
    ]:
        raise ReconciliationError(
            f"these pieces read back with other rows: {mismatched}"
        )


def _copy_partitions(
    tables: Mapping[str, DataFrame],
    changed: Mapping[PartitionKey, Content],
    backups: str,
    run: str,
) -> tuple[list[BackupPartition], DataFrame]:
    """Copy the changed partitions into the run's folder. Return the copied partitions and their file digests."""
    spark = tables["products"].sparkSession

    def write_table(name: str) -> None:
        df = (
            tables[name]
            .filter(_in_partitions(name, changed))
            .select(*TABLES[name].names)
        )
        writer = (
            build_overwrite_writer(df, FACT_PARTITION_COLUMN)
            if name == "products"
            else df.write
        )
        writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
            f"{backups}/{run}/{name}", "error"
        )

    def get_backup_folder(name: str, category: int | None) -> str:
        return (
            f"{run}/{name}/{CATEGORY_LAYOUT.name_of(category)}"
            if name == "products"
            else f"{run}/{name}"
        )

    run_concurrently(spark, {name: partial(write_table, name) for name, _ in changed})
    partitions = [
        BackupPartition(*key, *checksum, get_backup_folder(*key), 0, None)
        for key, checksum in changed.items()
    ]
    checks = {
        "rows": lambda: _require_matching_checksums(
            _compute_checksums(_read_backup_tables(spark, backups, partitions)), changed
        ),
        "files": lambda: materialize(
            _compute_file_digests(spark, backups, _get_partition_folders(partitions))
        ),
    }
    digests = run_concurrently(spark, checks)["files"]
    file_counts = dict(digests.groupBy(_folder()).count().collect())
    return [
        partition._replace(num_files=file_counts[partition.folder])
        for partition in partitions
    ], digests


def _read_backup_tables(
    spark: SparkSession, backups: str, partitions: Sequence[BackupPartition]
) -> dict[str, DataFrame]:
    def read_table(name: str) -> DataFrame:
        folders = [
            f"{backups}/{partition.folder}"
            for partition in partitions
            if partition.table_name == name
        ]
        layout = CATEGORY_LAYOUT if name == "products" and folders else Unpartitioned()
        return union_all(layout.read(spark, folders, TABLES[name]))

    return {name: read_table(name) for name in _BACKUP_TABLES}


def _folder() -> Column:
    return regexp_replace("path", r"/[^/]*\z", "").alias("folder")


def _get_partition_folders(partitions: Iterable[BackupPartition]) -> list[str]:
    return sorted({partition.folder for partition in partitions})


def _compute_file_digests(
    spark: SparkSession, backups: str, folders: Iterable[str], **options: bool
) -> DataFrame:
    existing_paths = [
        path
        for folder in folders
        if filesystem.exists(spark, path := f"{backups}/{folder}")
    ]
    return read_files(spark, existing_paths, backups, **options).drop("content")


def _read_file_manifests(
    spark: SparkSession, backups: str, runs: Iterable[str], **options: bool
) -> DataFrame:
    existing_paths = [
        path
        for run in runs
        if filesystem.exists(spark, path := f"{backups}/{run}/files")
    ]
    run = split_part("_metadata.file_path", lit("/"), lit(-3))
    return spark.read.load(
        existing_paths, "parquet", _FILES_SCHEMA, **options
    ).withColumn("run", run)


def _find_corruption(
    spark: SparkSession, backups: str, runs: Mapping[str, list[BackupPartition] | None]
) -> tuple[set[tuple[str, str]], dict[str, str]]:
    """Return the (run, folder) of every corrupt partition, and the error type of every corrupt file.

    A file that the storage layer fails to read, for example after a checksum error, counts as altered.
    """
    folders = _get_partition_folders(
        partition for partitions in runs.values() for partition in partitions or []
    )
    digests = _compute_file_digests(spark, backups, folders, ignoreCorruptFiles=True)
    expected = _read_file_manifests(spark, backups, runs, ignoreCorruptFiles=True)
    actual = (
        digests.select("path")
        .join(digests, "path", "left")
        .select("path", F.struct("sha256").alias("found"))
    )
    digest_mismatch = ~equal_null("sha256", "found.sha256")
    error_type = (
        when(isnull("run"), "unlisted")
        .when(isnull("found"), "missing")
        .when(digest_mismatch, "altered")
    )
    files = materialize(
        expected.join(actual, "path", "full").select(
            "run", _folder(), "path", error_type.alias("fault")
        )
    )

    file_errors = dict(
        sorted(
            files.filter(isnotnull("fault"))
            .select("path", "fault")
            .distinct()
            .collect()
        )
    )
    corrupt_folders = {path.rpartition("/")[0] for path in file_errors}
    valid_file_counts = {
        tuple(row)
        for row in files.filter(isnull("fault"))
        .groupBy("run", "folder")
        .count()
        .collect()
    }
    damaged = {
        (run, partition.folder)
        for run, partitions in runs.items()
        for partition in partitions or []
        if partition.folder in corrupt_folders
        or (run, partition.folder, partition.num_files) not in valid_file_counts
    }
    corrupt_manifests = {
        f"{run}/files" for run, folder in damaged if folder not in corrupt_folders
    }
    corrupt_manifests |= {
        f"{run}/{_RUN_MANIFEST_FILE}"
        for run, partitions in runs.items()
        if partitions is None
    }
    return damaged, file_errors | dict.fromkeys(sorted(corrupt_manifests), "altered")


def _build_partition_report(
    spark: SparkSession,
    runs: Mapping[str, list[BackupPartition] | None],
    damaged: set[tuple[str, str]],
) -> DataFrame:
    rows = [
        (
            run,
            *partition.key,
            partition.num_rows,
            partition.folder,
            partition.folder.startswith(run),
            (run, partition.folder) not in damaged,
        )
        for run, partitions in runs.items()
        for partition in partitions or []
    ]
    return spark.createDataFrame(rows, _PARTITIONS_SCHEMA)
