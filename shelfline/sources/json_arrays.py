"""Parallel reader for JSON array files of any size that avoids loading a whole file into memory.

JSON strings cannot contain raw line breaks, so each line's change in nesting depth can be computed independently. The
cumulative depth identifies the lines on which an element starts, regardless of indentation. The file is split before
those lines, and each chunk is wrapped into a small valid document. A file without line breaks is a single chunk.

Files are scanned once. A task cannot know the depth at which its block starts, so it splits before the outermost
objects seen so far and materializes the resulting segments. Their depth deltas then show which split points are real
element boundaries. The only text that is shuffled is the one chunk per block that extends into the next block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    from_json,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sort_array,
    translate,
    try_element_at,
    when,
)

from shelfline.functions.arrays import count_of
from shelfline.scaling.executors import ship_library
from shelfline.scaling.ordering import BLOCK_COL, POSITION_COL
from shelfline.scaling.workspace import (
    with_pushdown_barrier,
    fixed_splits,
    materialize,
    staging_folder,
)
from shelfline.schemas import BOOLEAN, STRING, STRING_ARRAY, struct
from shelfline.sources.lines import decode_file_uri, scan_lines

_NON_BRACKET_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++'
# A segment is a range of consecutive lines in a block. `depth` is its starting depth relative to the block, `change` is
# its depth delta, and `opens` and `closes` mark whether it starts and ends at a split point.
_SEGMENT_SCHEMA = f"uri string, {BLOCK_COL} long, depth long, change long, opens boolean, closes boolean, text binary"


class ParsedArrayFiles(NamedTuple):
    """The parsed `elements` (file, zero-based pos, JSON text) and `files` (file, torn, elements and any `head` members).

    `torn` marks a truncated or malformed file, for which only the recoverable elements are returned.
    """

    elements: DataFrame
    files: DataFrame


def read_array_files(
    spark: SparkSession,
    paths: Sequence[str],
    array_key: str | None = None,
    head: Sequence[str] = (),
    staging: str | None = None,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ParsedArrayFiles:
    """Read files that each contain an array of objects, or an object whose only such array is under `array_key`.

    `head` lists other members of that object to return as strings. `parse` is an optional row-wise transform that
    replaces each element's `text` with other columns before the elements are materialized.
    """
    prefix, suffix = (f'{{"{array_key}":[', "]}") if array_key else ("[", "]")
    document_schema = (
        struct(**dict.fromkeys(head, STRING), **{array_key: STRING_ARRAY})
        if array_key
        else STRING_ARRAY
    )
    # A null placeholder replaces the elements after a split point. The `ended` sentinel confirms a complete parse.
    wrapped_json = concat(
        lit('{"document":'),
        when(col("is_first"), "").otherwise(prefix),
        "text",
        when(col("is_last"), "").otherwise(f"null{suffix}"),
        lit(',"ended":true}'),
    )
    wrapper_schema = struct(document=document_schema, ended=BOOLEAN, corrupt=STRING)
    parsed = from_json(
        wrapped_json, wrapper_schema, {"columnNameOfCorruptRecord": "corrupt"}
    )
    elements = (
        col("parsed.document")[array_key] if array_key else col("parsed.document")
    )
    data_elements = F.slice(
        elements,
        1,
        greatest(count_of(elements) - (~col("is_last")).cast("int"), lit(0)),
    )
    is_bad_split = ~col("is_last") & (
        (count_of(elements) == 0) | isnotnull(try_element_at(elements, lit(-1)))
    )
    is_corrupt = (
        isnotnull("parsed.corrupt")
        | isnull("parsed.ended")
        | isnull("parsed.document")
        | is_bad_split
    )
    # Positions are consecutive for a block's elements within each file split of the materialized segments, and likewise
    # for the elements of the chunk that extends past the end of the block.
    group_keys = ["file", BLOCK_COL, "joined", "split"]

    def explode_segments(segments_df: DataFrame) -> DataFrame:
        """Materialize one row per element, plus one per segment that has no elements or is only a chunk `fragment`."""
        is_complete = col("whole")
        head_cols = (col("parsed.document")[name].alias(name) for name in head)
        segment_cols = (
            *group_keys,
            "part_no",
            "opens",
            "is_first",
            "is_last",
            when(~is_complete, col("text")).alias("fragment"),
        )
        segments_df = with_pushdown_barrier(
            segments_df, parsed=when(is_complete, parsed)
        )
        segments_df = segments_df.select(
            *segment_cols,
            (is_complete & is_corrupt).alias("torn"),
            *head_cols,
            data_elements.alias("elements"),
        )
        exploded_df = segments_df.select(
            "*", posexplode_outer("elements").alias("index", "text")
        )
        exploded_df = exploded_df.withColumn(
            POSITION_COL, when(isnotnull("index"), monotonically_increasing_id())
        )
        return materialize(
            parse(exploded_df.drop("elements", "index")), staging, compression="zstd"
        )

    with staging_folder(spark) as temp_dir, fixed_splits(spark):
        df = explode_segments(_read_segments(spark, paths, len(suffix), temp_dir))
    df = df.unionByName(
        explode_segments(_merge_cross_block_fragments(df.filter(isnotnull("fragment"))))
    )

    any_corrupt = bool_or("torn").alias("torn")
    head_aggs = [F.max(name).alias(name) for name in head]
    position_aggs = (
        count(POSITION_COL).alias("elements"),
        F.min("part_no").alias("first_part"),
        F.max(POSITION_COL).alias("last"),
    )
    groups_df = df.groupBy(group_keys).agg(any_corrupt, *position_aggs, *head_aggs)
    offset = (
        F.sum("elements").over(
            Window.partitionBy("file").orderBy(BLOCK_COL, "first_part")
        )
        - 1
        - col("last")
    )
    groups_df = materialize(groups_df.withColumn("shift", offset), staging)
    elements_df = df.filter(isnotnull(POSITION_COL)).join(
        broadcast(groups_df.select(*group_keys, "shift")), group_keys
    )
    value_cols = parse(spark.createDataFrame([], struct(text=STRING))).columns
    return ParsedArrayFiles(
        elements_df.select(
            "file", (col(POSITION_COL) + col("shift")).alias("pos"), *value_cols
        ),
        groups_df.groupBy("file").agg(
            any_corrupt, F.sum("elements").alias("elements"), *head_aggs
        ),
    )


def _read_segments(
    spark: SparkSession, paths: Sequence[str], element_depth: int, staging: str
) -> DataFrame:
    """Split blocks into segments, setting `opens` if one starts with an object at `element_depth`. Most are `whole` chunks."""

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, block_start), block_batches in groupby(
            _split_batches_by_block(batches),
            lambda batch: (batch["uri"][0], batch[BLOCK_COL][0]),
        ):
            yield from _split_block(
                block_batches, element_depth if block_start.as_py() == 0 else None
            )

    ship_library(spark)
    text = col("text")
    starts_object = (text.contains("{") & text.rlike(r"\A\s*+\{")).alias(
        "starts_object"
    )
    depth_delta = _nesting_depth_delta(text).alias("change")
    lines_df = scan_lines(spark, paths).select(
        "uri", BLOCK_COL, depth_delta, starts_object, text.cast("binary")
    )
    segments_df = lines_df.mapInArrow(split_partition, _SEGMENT_SCHEMA).withColumn(
        "part_no", monotonically_increasing_id()
    )
    segments_df = materialize(segments_df, staging, compression="zstd")
    blocks_df = materialize(_blocks(segments_df), staging)
    split_id = concat_ws(" ", "_metadata.file_path", "_metadata.file_block_start")
    segments_df = segments_df.withColumn("split", split_id).join(
        broadcast(blocks_df), ["uri", BLOCK_COL]
    )

    start_depth = col("block_depth") + col("depth")
    opens = col("opens") & (start_depth == element_depth)
    closes = col("closes") & (start_depth + col("change") == element_depth)
    is_first = ~col("opens") & col("starts_file")
    is_last = ~col("closes") & col("ends_file")
    flags = {
        "opens": opens,
        "is_first": is_first,
        "is_last": is_last,
        "whole": (opens | is_first) & (closes | is_last),
    }
    return segments_df.withColumns(
        flags | {"text": text.cast("string"), "joined": lit(False)}
    )


def _blocks(segments_df: DataFrame) -> DataFrame:
    """Return one row per block, with its starting nesting depth in `block_depth`."""
    file_window = Window.partitionBy("uri").orderBy(BLOCK_COL)
    return (
        segments_df.groupBy("uri", BLOCK_COL)
        .agg(F.sum("change").alias("change"))
        .select(
            "uri",
            BLOCK_COL,
            decode_file_uri().alias("file"),
            (F.sum("change").over(file_window) - col("change")).alias("block_depth"),
            isnull(lag(BLOCK_COL).over(file_window)).alias("starts_file"),
            isnull(lead(BLOCK_COL).over(file_window)).alias("ends_file"),
        )
    )


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in ("uri", BLOCK_COL))
        )
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _split_block(
    batches: Iterable[pa.RecordBatch], element_depth: int | None
) -> Iterator[pa.RecordBatch]:
    """Split one block into `_SEGMENT_SCHEMA` rows, buffering only the lines since the last split point.

    Splits occur before objects at `element_depth` if it is known, otherwise before those at the minimum depth so far.
    """
    buffer, current_depth, min_depth = [], 0, np.inf
    for batch in batches:
        depth_deltas = batch["change"].to_numpy()
        start_depths = (
            current_depth + np.cumsum(depth_deltas, dtype=np.int64) - depth_deltas
        )
        current_depth = start_depths[-1] + depth_deltas[-1]
        starts_object = batch["starts_object"].to_numpy(zero_copy_only=False)
        running_min = np.minimum.accumulate(
            np.where(starts_object, start_depths, np.inf)
        ).clip(max=min_depth)
        min_depth = running_min[-1]
        is_split_point = starts_object & (
            start_depths == (running_min if element_depth is None else element_depth)
        )
        batch = batch.append_column("depth", pa.array(start_depths)).append_column(
            "opens", pa.array(is_split_point)
        )
        if is_split_point.any():
            last_split = np.flatnonzero(is_split_point)[-1]
            if completed_batch := pa.concat_batches([*buffer, batch[:last_split]]):
                yield _concat_lines(completed_batch, closes=True)
            buffer, batch = [], batch[last_split:]
        buffer.append(batch)
    yield _concat_lines(pa.concat_batches(buffer), closes=False)


def _concat_lines(batch: pa.RecordBatch, closes: bool) -> pa.RecordBatch:
    start_indices = np.union1d(
        [0], np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(np.append(start_indices, len(batch)), batch["text"]),
        b"\n",
    )
    first_line_cols = {
        name: batch[name].take(start_indices) for name in ("uri", BLOCK_COL, "depth")
    }
    depth_deltas = np.add.reduceat(
        batch["change"].to_numpy(), start_indices, dtype=np.int64
    )
    boundary_flags = {
        "opens": batch["opens"].take(start_indices),
        "closes": pa.repeat(closes, len(start_indices)),
    }
    return pa.record_batch(
        first_line_cols | {"change": depth_deltas, **boundary_flags, "text": texts}
    )


def _merge_cross_block_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble chunks that span multiple segments, keyed by the block and segment in which each one starts."""
    chunk_start = when(col("opens") | col("is_first"), F.struct(BLOCK_COL, "part_no"))
    keyed_df = fragments_df.withColumn(
        "start",
        F.max(chunk_start).over(
            Window.partitionBy("file").orderBy(BLOCK_COL, "part_no")
        ),
    )
    sorted_fragments = sort_array(
        collect_list(F.struct(BLOCK_COL, "part_no", "fragment"))
    )["fragment"]
    flags = (bool_or(name).alias(name) for name in ("opens", "is_first", "is_last"))
    chunks_df = keyed_df.groupBy("file", "start").agg(
        array_join(sorted_fragments, "\n").alias("text"), *flags
    )
    return chunks_df.select("*", "start.*").withColumns(
        {"whole": lit(True), "joined": lit(True), "split": lit("")}
    )


def _nesting_depth_delta(line: Column) -> Column:
    brackets = regexp_replace(line, _NON_BRACKET_PATTERN, "")
    depth_delta = 2 * length(translate(brackets, "]}", "")) - length(brackets)
    return when(line.rlike(r"[\[\]{}]"), depth_delta).otherwise(0)
