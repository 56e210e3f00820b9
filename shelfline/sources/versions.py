"""Versioned Parquet tables with atomic commits: data files are written first, then published through a manifest."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.scaling.joins import can_broadcast, union_all
from shelfline.scaling.workspace import (
    estimate_size_bytes,
    run_concurrently,
    make_unique_name,
)
from shelfline.sources.layouts import Unpartitioned
from shelfline.sources.parquet import read_max_from_footers

MAX_PARTS = 16
# Prefix of managed paths. They are relative to the root, so the whole root can be copied elsewhere.
_OWN = "./"


def is_versioned(spark: SparkSession, root: str) -> bool:
    """Return whether the path contains `VersionedTables`."""
    return bool(filesystem.list_names(spark, f"{root}/versions"))


def is_own(folder: str) -> bool:
    """Return whether a manifest entry is managed (written by a commit) rather than external (added by `adopt`)."""
    return folder.startswith(_OWN)


def to_manifest_path(uri: str) -> str:
    """Convert the URI of a committed data file to its root-relative manifest path."""
    return f"{_OWN}data/{uri.rpartition('/data/')[2]}"


def _get_parent_folder(path: str) -> str:
    parent, _, name = path.rpartition("/")
    return parent if is_own(path) and name.startswith("part-") else path


class VersionedTables:
    """A group of tables committed atomically. A run that fails before committing leaves the latest version intact.

    The manifest `<root>/versions/<number>.json` lists each table's folders in that version. If some of a folder's files
    were dropped, the remaining files are listed individually. Data is never deleted, so readers of older versions are
    unaffected. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType],
        layouts: Mapping[str, Unpartitioned] | None = None,
        version: int | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._schemas = schemas
        self._layouts = dict.fromkeys(schemas, Unpartitioned()) | dict(layouts or {})
        manifests = filesystem.list_names(spark, f"{root}/versions")
        latest_version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        if version is not None and not 1 <= version <= latest_version:
            raise FileNotFoundError(f"{root} has no version {version}")
        self.version = version or latest_version
        self._folders: dict[str, list[str]] = {table: [] for table in schemas}
        if self.version:
            self._folders |= filesystem.read_json(spark, self._manifest(self.version))

    def read(self, *tables: str) -> dict[str, DataFrame]:
        """Read the given tables (default: all) as of this version. A table is empty until its first commit."""
        return {
            table: self.read_folders(table, self._folders[table])
            for table in tables or self._schemas
        }

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read a subset of a table's folders."""
        return union_all(self._read_apart(table, folders))

    def read_apart(self, table: str) -> list[DataFrame]:
        """Read a table as the separate DataFrames its layout produces. A union would hide the bucketing from Spark."""
        return self._read_apart(table, self._folders[table])

    def highest_key(self, table: str, key: str) -> int:
        """Return the maximum of a non-null long column, or 0 if the table is empty.

        For a large table, only external folders are scanned, since their files may lack footer statistics.
        """
        folders = self._folders[table]
        df = self.read(table)[table]
        managed_paths = (
            []
            if can_broadcast(df)
            else [self._resolve(path) for path in folders if is_own(path)]
        )
        max_values = []
        if managed_paths:
            max_values += read_max_from_footers(self._spark, managed_paths, key).first()
            df = self.read_folders(
                table, [path for path in folders if not is_own(path)]
            )
        max_values += df.agg(F.max(key)).first()
        return max((value for value in max_values if value is not None), default=0)

    def folders(self, table: str, without: Collection[str] = ()) -> list[str]:
        """List a table's immutable folders, oldest first, excluding the folders or files in `without`."""
        excluded = set(without)
        folders_to_expand, paths = {
            _get_parent_folder(path) for path in excluded
        } - excluded, []
        for folder in self._folders[table]:
            if folder in folders_to_expand:
                paths += [
                    f"{folder}/{name}"
                    for name in filesystem.list_names(
                        self._spark, self._resolve(folder)
                    )
                ]
            else:
                paths.append(folder)
        return [
            path
            for path in paths
            if excluded.isdisjoint((path, _get_parent_folder(path)))
        ]

    def due_for_merging(self, table: str, folders: Sequence[str]) -> list[str]:
        """Return the recent folders the next write should compact, once `folders` spans at least `MAX_PARTS` writes.

        A part over twice the size of all later parts combined is skipped, so small changes don't rewrite a large part.
        """
        parts = [list(paths) for _, paths in groupby(folders, _get_parent_folder)]
        if len(parts) < MAX_PARTS:
            return []
        sizes = [estimate_size_bytes(self.read_folders(table, part)) for part in parts]
        start = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
            MAX_PARTS - 1,
        )
        return [path for part in parts[start:] for path in part]

    def parts(self, table: str) -> int:
        """Return the number of folders in a table."""
        return len(self._folders[table])

    def is_fresh(self, table: str) -> bool:
        """Return whether the commit that created this version wrote to the table."""
        return self.last_written(table) == self.version

    def last_written(self, table: str) -> int | None:
        """Return the version that wrote the table's newest folder, or None if no commit wrote any of its folders."""
        prefix = f"{_OWN}data/v"
        suffixes = (
            folder.removeprefix(prefix)
            for folder in self._folders[table]
            if folder.startswith(prefix)
        )
        return max((int(suffix.partition("_")[0]) for suffix in suffixes), default=None)

    def still_has(self, version: int) -> bool:
        """Return whether an earlier version is still readable, i.e. no retention policy has deleted part of it."""
        if not filesystem.exists(self._spark, self._manifest(version)):
            return False
        manifest = filesystem.read_json(self._spark, self._manifest(version))
        superseded_folders = {*chain(*manifest.values())} - {
            *chain(*self._folders.values())
        }
        return all(
            filesystem.exists(self._spark, self._resolve(folder))
            for folder in superseded_folders
        )

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Register external Parquet datasets as the next version without copying. They must not change afterwards."""
        if missing := [
            path for path in paths.values() if not filesystem.exists(self._spark, path)
        ]:
            raise FileNotFoundError(f"no dataset at {missing[0]}")
        full_paths = {
            table: filesystem.get_qualified_path(self._spark, path)
            for table, path in paths.items()
        }
        self._publish(
            {table: self._pieces(table, path) for table, path in full_paths.items()}
        )

    def take_in_adopted(self, copy_fn: Callable[[str, str], object]) -> None:
        """Copy the external datasets still in use under the root, and publish a version that points to the copies."""
        external = {
            folder
            for folders in self._folders.values()
            for folder in folders
            if not is_own(folder)
        }
        copies = {
            folder: f"{_OWN}data/{make_unique_name('adopted')}/{folder.rpartition('/')[2]}"
            for folder in external
        }
        for folder, destination in copies.items():
            copy_fn(folder, self._resolve(destination))
        if copies:
            self._publish(
                {
                    table: [copies.get(path, path) for path in paths]
                    for table, paths in self._folders.items()
                }
            )

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        drop: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Atomically overwrite some tables and append to others, removing the `drop` folders or files from the latter.

        Returns the newly written rows, read back from storage. They may include audit columns, which `read` omits.
        """
        retained_folders = {
            table: self.folders(table, without=drop) for table in append or {}
        }
        return self._write({**(replace or {}), **(append or {})}, retained_folders)

    def compact(
        self, table: str, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact a table's recent parts into one once it has more than `MAX_PARTS` parts.

        A part larger than all later parts combined is skipped, so small appends don't rewrite a large table.
        """
        folders = self._folders[table]
        if len(folders) <= MAX_PARTS:
            return
        sizes = [
            estimate_size_bytes(self.read_folders(table, [folder]))
            for folder in folders
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            MAX_PARTS - 1,
        )
        self._write(
            {table: merge_fn(self.read_folders(table, folders[start:]))},
            kept={table: folders[:start]},
        )

    def _manifest(self, version: int) -> str:
        return f"{self._root}/versions/{version:010d}.json"

    def _resolve(self, folder: str) -> str:
        return (
            f"{self._root}/{folder.removeprefix(_OWN)}"
            if folder.startswith(_OWN)
            else folder
        )

    def _pieces(self, table: str, folder: str) -> list[str]:
        return [
            folder + suffix
            for suffix in self._layouts[table].pieces(
                self._spark, self._resolve(folder)
            )
        ]

    def _read_apart(self, table: str, folders: Sequence[str]) -> list[DataFrame]:
        layout = self._layouts[table] if folders else Unpartitioned()
        return layout.read(
            self._spark,
            [self._resolve(folder) for folder in folders],
            self._schemas[table],
        )

    def _write(
        self, changes: Mapping[str, DataFrame], kept: Mapping[str, list[str]]
    ) -> dict[str, DataFrame]:
        folder = f"{_OWN}data/{make_unique_name(f'v{self.version + 1}')}"
        write_tasks = {
            table: partial(
                self._layouts[table].write, df, self._resolve(f"{folder}/{table}")
            )
            for table, df in changes.items()
        }
        written_dfs = run_concurrently(self._spark, write_tasks)
        self._publish(
            {
                table: kept.get(table, []) + self._pieces(table, f"{folder}/{table}")
                for table in changes
            }
        )
        return written_dfs

    def _publish(self, updated_folders: Mapping[str, list[str]]) -> None:
        folders = {**self._folders, **updated_folders}
        filesystem.write_json_atomic(
            self._spark,
            f"{self._root}/versions",
            f"{self.version + 1:010d}.json",
            folders,
        )
        self._folders = folders
        self.version += 1
