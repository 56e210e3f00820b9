"""Join a narrow table of any size to stored texts without shuffling the texts.

Only the join keys and row positions are shuffled and joined to the values. The result is written to one side file per
block of an input file, so a task that reads a block of texts opens only that block's side file.
"""

import functools
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.llm import tasks
from shelfline.llm.arrays import is_run_start
from shelfline.scaling.executors import reach
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.workspace import materialize, new_temp_path, staging_folder

# Maximum rows per block, which bounds the number of values a task holds in memory.
BLOCK_ROWS = 1 << 16


def has_places(rows: DataFrame) -> bool:
    """Return whether the rows are read directly from Parquet, so their file and row index are stable across scans."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def join_without_shuffle(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join `rows` to `lookup_df`, which must have one row per `key` and exactly one other column.

    `rows` must be read directly from Parquet (see `has_places`). Null keys never match, and duplicate rows all get
    their value. If the files of `rows` are replaced before the result is read, the read fails rather than silently
    dropping values.
    """
    if not has_places(rows):
        raise ValueError(
            "only rows that come straight from Parquet files can be joined in place"
        )
    spark, (value_field,) = rows.sparkSession, lookup_df.drop(key).schema.toNullable()
    metadata = rows.metadataColumn("_metadata")
    folder = new_temp_path(rows.sparkSession, "side_files")
    row_index = metadata["row_index"]
    block_id = xxhash64(
        metadata["file_path"], metadata["file_size"], row_index - row_index % BLOCK_ROWS
    )
    with staging_folder(spark) as staging:
        positions_df = materialize(
            rows.select(key, block_id, row_index).toDF("key", "block", "place"), staging
        )
        joined_df = skew_safe_join(
            positions_df,
            lookup_df.select(key, value_field.name).toDF("key", "value"),
            ["key"],
        ).drop("key")
        joined_df.repartition("block").write.partitionBy("block").parquet(folder)

    fetch_fn = functools.partial(
        _fetch_values, folder=filesystem.get_qualified_uri(spark, folder)
    )
    schema = StructType().add("value", value_field.dataType).toDDL()
    fetch_udf = tasks.make_chunked_udf(
        spark,
        fetch_fn,
        schema,
        BLOCK_ROWS,
        lambda blocks: np.ones(len(blocks), np.int64),
    )
    return rows.withColumn(value_field.name, fetch_udf(block_id, row_index)["value"])


def _fetch_values(blocks: pa.Array, places: pa.Array, folder: str) -> tasks.Columns:
    chunks = []
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(blocks.to_numpy())), len(blocks)]
    ):
        side_table = _read_side_file(f"{folder}/block={blocks[start]}")
        indices = pc.index_in(places[start:end], side_table["place"])
        if indices.null_count:
            raise RuntimeError(
                "the input has changed since its side files were written"
            )
        chunks += side_table["value"].take(indices).chunks
    return {"value": pa.concat_arrays(chunks)}


@functools.lru_cache(maxsize=1)
def _read_side_file(uri: str) -> pa.Table:
    fs, path = reach(uri)
    return pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)
