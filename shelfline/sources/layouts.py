"""Parquet storage layouts that let readers prune partitions or avoid a shuffle."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.scaling.workspace import make_unique_name
from shelfline.sources import metastore
from shelfline.sources.parquet import read_parquet, write_parquet

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_URI_PREFIX_PATTERN = re.compile(r"(?:[\w+.-]+:(?://[^/]*)?)?")
# Small row groups, each with a Bloom filter sized to its keys so that false positives stay rare over 1,000 lookups.
_BLOOM_FILTER_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.enable.dictionary": False,
    "parquet.bloom.filter.enabled": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 4 * 1024 * 1024,
    "parquet.bloom.filter.candidates.number#{column}": 9,
    "parquet.bloom.filter.fpp#{column}": 0.00001,
}
# A page is the smallest unit a reader can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


@dataclass(frozen=True)
class Unpartitioned:
    """Layout with no partitioning or bucketing."""

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Write the DataFrame and return it as read back from storage."""
        return write_parquet(df, folder)

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> list[DataFrame]:
        """Read all folders into as few DataFrames as this layout allows."""
        return [spark.read.schema(schema).parquet(*folders)]

    def pieces(self, spark: SparkSession, folder: str) -> list[str]:
        """Return the path suffix of each independently replaceable part of a written folder."""
        return [""]


@dataclass(frozen=True)
class Partitioned(Unpartitioned):
    """Layout partitioned by an integer column. Also reads folders that are not partitioned this way.

    When files are `sorted_by` a key, a point lookup on that key reads at most one small page per file.
    """

    column: str
    sorted_by: str | None = None

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        if self.sorted_by is None:
            return write_parquet(df, folder, self.column)
        sorted_df = df.hint("rebalance", self.column).sortWithinPartitions(
            self.column, self.sorted_by
        )
        sorted_df.write.options(**_SMALL_PAGE_OPTIONS).partitionBy(self.column).parquet(
            folder
        )
        return read_parquet(df.sparkSession, folder, df.schema)

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> list[DataFrame]:
        paths_by_filesystem = defaultdict(list)
        for folder in filter(self.is_partition, folders):
            paths_by_filesystem[_URI_PREFIX_PATTERN.match(folder)[0]].append(folder)
        # Partitions from different writes have different parent folders; these options allow reading them in one scan.
        partition_dfs = (
            spark.read.load(
                paths,
                "parquet",
                schema,
                basePath=f"{uri_prefix}/",
                ignoreInvalidPartitionPaths=True,
            )
            for uri_prefix, paths in paths_by_filesystem.items()
        )
        dataset_dfs = [
            read_parquet(spark, folder, schema)
            for folder in folders
            if not self.is_partition(folder)
        ]
        return [df.select(*schema.names) for df in partition_dfs] + dataset_dfs

    def pieces(self, spark: SparkSession, folder: str) -> list[str]:
        names = filesystem.list_names(spark, folder)
        return (
            [f"/{name}" for name in names]
            if all(map(self.is_partition, names))
            else [""]
        )

    def is_partition(self, folder: str) -> bool:
        """Return whether the path is a partition folder or a data file inside one."""
        *_, parent, name = ["", *folder.split("/")]
        return (parent if name.startswith("part-") else name).startswith(
            f"{self.column}="
        )

    def value_of(self, partition_path: str) -> int | None:
        """Parse the partition value from a partition folder or file path."""
        value = partition_path.rpartition("=")[2].partition("/")[0]
        return None if value == _NULL_PARTITION else int(value)

    def name_of(self, value: int | None) -> str:
        """Return the folder name for a partition value."""
        return f"{self.column}={_NULL_PARTITION if value is None else value}"


@dataclass(frozen=True)
class Bucketed(Unpartitioned):
    """Layout with one sorted file per hash bucket of a column. A join on that column shuffles only the other side.

    Filtering on specific values prunes the other buckets and skips row groups whose Bloom filters exclude the values.
    """

    column: str
    buckets: int

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        spark = df.sparkSession
        writer = df.repartition(self.buckets, self.column).write.bucketBy(
            self.buckets, self.column
        )
        writer = writer.options(
            **{
                name.format(column=self.column): value
                for name, value in _BLOOM_FILTER_OPTIONS.items()
            }
        )
        with _temp_external_table(spark) as table:
            writer.sortBy(self.column).saveAsTable(
                table, "parquet", path=filesystem.get_qualified_path(spark, folder)
            )
        return read_parquet(spark, folder, df.schema)

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> list[DataFrame]:
        bucket_clause = f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.buckets} BUCKETS"

        def read_bucketed_table(folder: str) -> DataFrame:
            location = metastore.quote_literal(
                filesystem.get_qualified_path(spark, folder)
            )
            with _temp_external_table(spark) as table:
                spark.sql(
                    f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {location}"
                )
                return spark.table(table)

        return [read_bucketed_table(folder) for folder in folders]


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only gets bucketing metadata from its catalog. The table is external, so dropping it keeps the files.
    """
    table = make_unique_name("buckets")
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
