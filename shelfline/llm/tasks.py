"""Helpers for running NumPy code on size-limited Arrow chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.arrays import factorize, lengths_to_offsets, is_run_start, row_sums
from shelfline.scaling.executors import ship_library

# Intermediate arrays use tens of bytes per input byte and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1_000_000

Columns = Mapping[str, np.ndarray | pa.Array]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
    sizes: Callable[[pa.Array], np.ndarray] = byte_lengths,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per row.

    `func` receives Arrow arrays in chunks of up to `chunk_size`, measured by applying `sizes` to the first array.
    """
    spark_schema, arrow_schema = _prepare_schemas(spark, schema)

    def evaluate(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[chunk_slice] for array in arrays))
            for chunk_slice in slice_by_size(sizes(arrays[0]), chunk_size)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it for each filter on its output.
    return arrow_udf(evaluate, spark_schema).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows with up to `chunk_bytes` of `text`. It may return any number of rows."""
    spark_schema, arrow_schema = _prepare_schemas(df.sparkSession, schema)

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in slice_by_size(byte_lengths(batch["text"]), chunk_bytes):
                yield _to_record_batch(func(batch[chunk_slice]), arrow_schema)

    return df.mapInArrow(evaluate, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_texts`, but each chunk contains complete groups, sorted by the numeric column `key`.

    Groups are never split, so the caller must limit their size.
    """
    spark_schema, arrow_schema = _prepare_schemas(df.sparkSession, schema)

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_chunk = None
        for batch in batches:
            batch = (
                batch
                if pending_chunk is None
                else pa.concat_batches([pending_chunk, batch])
            )
            group_offsets = np.append(
                np.flatnonzero(is_run_start(batch[key].to_numpy())), len(batch)
            )
            group_slices = slice_by_size(
                row_sums(byte_lengths(batch["text"]), group_offsets), chunk_bytes
            )
            *chunks, pending_chunk = (
                batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ]
                for group_slice in group_slices
            )
            yield from (_to_record_batch(func(chunk), arrow_schema) for chunk in chunks)
        if pending_chunk is not None:
            yield _to_record_batch(func(pending_chunk), arrow_schema)

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(evaluate, spark_schema)
    )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Columns],
    schema: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Apply `func` to each group and add the key columns to its output. Key values must be non-null.

    `func` receives a group as an iterator of batches sorted by `order`, so the group does not need to fit in memory.
    """
    spark_schema, arrow_schema = _prepare_schemas(df.sparkSession, schema)

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_group_start = np.any(
            [is_run_start(factorize(batch[key])[0]) for key in keys], axis=0
        )
        return (
            batch[start:end]
            for start, end in pairwise([*np.flatnonzero(is_group_start), len(batch)])
        )

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in split_by_key(batch))
        for key_values, group in groupby(
            runs, lambda run: {key: run[key][0].as_py() for key in keys}
        ):
            columns = dict(func(group))
            if num_rows := max(map(len, columns.values())):
                yield _to_record_batch(
                    columns
                    | {
                        key: pa.repeat(value, num_rows)
                        for key, value in key_values.items()
                    },
                    arrow_schema,
                )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(evaluate, spark_schema)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _prepare_schemas(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)
