"""Shared streaming utilities: the file source, a checkpointed micro-batch runner and a merge-on-read table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.sources.versions import VersionedTables


def read_landing_stream(
    spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet files recursively from a folder, oldest first, with effectively no limit on file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing)


def process_available_batches(
    stream_df: DataFrame,
    store: str,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch not yet covered by the checkpoint in `store`.

    The last batch is replayed after a crash, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store}/progress"
    )
    writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).trigger(
        availableNow=True
    ).start().awaitTermination()


class MergeOnReadTable:
    """A table with one row per key, where an upsert writes only the incoming batch.

    `merge_fn` reduces its input to one row per key. It must be associative, commutative and idempotent, which also
    makes late and redelivered batches safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._tables = VersionedTables(spark, root, {"rows": schema})
        self._merge = merge_fn

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self._tables.version

    def read(self) -> DataFrame:
        """Read the table as of the last committed upsert, merging any uncompacted parts."""
        return (
            self._merge(self.unmerged())
            if self._tables.parts("rows") > 1
            else self.unmerged()
        )

    def unmerged(self) -> DataFrame:
        """Read the stored rows, which may contain duplicate keys. Unlike `read`, this needs no shuffle."""
        return self._tables.read()["rows"]

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert rows atomically."""
        self._tables.commit(append={"rows": self._merge(changes_df)})
        self._tables.compact("rows", self._merge)
