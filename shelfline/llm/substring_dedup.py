"""Exact substring deduplication using sharded suffix arrays.

All occurrences of a substring must land in the same shard. Each window of the target length is therefore keyed by its
minimizer (Roberts et al., 2004): the minimum hash of the shorter substrings (anchors) it contains. Consecutive windows
with the same key form a segment. Segments whose key occurs more than once are extracted, deduplicated with a count,
and partitioned by key. Each shard then builds a suffix array with a two-stage sort and finds repeated windows from the
longest common prefix (LCP) array. Hashes are only used for partitioning; matches are determined by comparing bytes.

Skewed keys with too many distinct segments for one task, such as keys from common phrases, are handled separately.
Their segments are re-keyed with longer anchors, and ultimately by the hash of the whole window.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from shelfline.llm import tasks
from shelfline.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_struct_lists,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
)
from shelfline.llm.documents import (
    ROW_KEY,
    SPANS,
    hash_join_narrow,
    row_key,
    with_struct_fields,
    join_sparse_results,
)
from shelfline.llm.suffix_sorting import sort_in_two_stages
from shelfline.llm.texts import Texts, rolling_hashes
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.workspace import (
    dropping_shuffle_files,
    materialize,
    staging_folder,
)

_RESULT_SCHEMA = f"n_bytes long, n_removed long, {SPANS}, kept_bytes binary"
_SEGMENT_POSITION_SCHEMA = f"{ROW_KEY}, key long, start int, size int, copies long"
_SEGMENT_SCHEMA = f"{ROW_KEY}, key long, start int, text binary, copies long"
_REPEAT_SCHEMA = f"{ROW_KEY}, start int, end int"
_MAX_WINDOWS_PER_SEGMENT = 256


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, pieces_per_key: int = 2000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Adds these columns:

    - `n_bytes`, `n_removed`: the original text size and the number of bytes removed.
    - `spans`: the maximal removed ranges, as byte offsets with exclusive ends.
    - `kept_bytes`: the remaining bytes.
    - `clean_text`: `kept_bytes` as a string, with U+FFFD replacing partially removed characters.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Duplicate rows count as separate
    occurrences, and null IDs have no effect. `pieces_per_key` limits shard size and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(
        row_key(), col("text").cast("binary"), lit(1).alias("copies")
    )
    anchor_lengths = sorted({max(length // 4, 1), length - length // 16, length})
    with staging_folder(spark) as staging, dropping_shuffle_files(spark):
        repeats_df = _find_repeated_spans(
            texts_df, length, anchor_lengths, pieces_per_key, staging
        )
        row_spans_df = materialize(
            repeats_df.groupBy("row").agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )
    annotated_df = join_sparse_results(
        docs, row_key(), row_spans_df, lambda result: {"spans": result["spans"]}
    )
    deduped_df = with_struct_fields(
        annotated_df,
        tasks.make_chunked_udf(spark, _remove_spans, _RESULT_SCHEMA)("text", "spans"),
    )
    kept_bytes = coalesce("kept_bytes", col("text").cast("binary"), lit(b""))
    return deduped_df.withColumns(
        {
            "kept_bytes": kept_bytes,
            "clean_text": make_valid_utf8(kept_bytes.cast("string")),
        }
    )


def _find_repeated_spans(
    texts_df: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    max_segments: int,
    staging: str,
) -> DataFrame:
    """Return the spans (row, start, end) covered by repeated windows in (row, text, copies). Spans may overlap."""
    anchor, *longer_anchors = anchor_lengths
    segments_df = _find_shared_segments(texts_df, length, anchor, staging)
    distinct_df = materialize(
        segments_df.groupBy("piece", "text").agg(F.sum("copies").alias("copies")),
        staging,
    )
    distinct_df = distinct_df.select(
        col("piece").alias("row"), col("piece.origin").alias("key"), "text", "copies"
    )

    def find_repeats(df: DataFrame) -> DataFrame:
        return tasks.map_groups(
            df,
            "key",
            functools.partial(_find_repeats_in_shard, length=length),
            _REPEAT_SCHEMA,
        )

    hot_keys_df = materialize(
        distinct_df.groupBy("key").count().filter(col("count") > max_segments), staging
    )
    if longer_anchors and not hot_keys_df.isEmpty():
        regular_df, skewed_df = (
            skew_safe_join(distinct_df, hot_keys_df, ["key"], how, hot_keys_df)
            for how in ("anti", "semi")
        )
        spans_df = find_repeats(regular_df).union(
            _find_repeated_spans(
                skewed_df.drop("key"), length, longer_anchors, max_segments, staging
            )
        )
    else:
        spans_df = find_repeats(distinct_df)

    segment_spans_df = materialize(spans_df.withColumnRenamed("row", "piece"), staging)
    joined_df = skew_safe_join(
        segments_df.select("row", "piece", col("start").alias("at")),
        segment_spans_df,
        ["piece"],
        "inner",
    )
    return joined_df.select(
        "row", *((col("at") + col(bound)).alias(bound) for bound in ("start", "end"))
    )


def _find_shared_segments(
    texts_df: DataFrame, length: int, anchor: int, staging: str
) -> DataFrame:
    """Return segments whose key is shared by multiple windows, with their position and segment ID (`piece`)."""
    with staging_folder(texts_df.sparkSession) as keys_staging:
        locate_segments = functools.partial(
            _locate_segments, length=length, anchor=anchor
        )
        positions_df = materialize(
            tasks.map_texts(texts_df, locate_segments, _SEGMENT_POSITION_SCHEMA),
            keys_staging,
        )
        key_counts_df = positions_df.groupBy("key").agg(F.sum("copies").alias("count"))
        shared_keys_df = materialize(
            key_counts_df.filter(col("count") > 1), keys_staging
        )
        grouped_by_row = skew_safe_join(
            positions_df, shared_keys_df, ["key"], "semi", shared_keys_df
        ).groupBy("row")
        candidates_df = materialize(
            grouped_by_row.agg(
                collect_set(struct("key", "start", "size")).alias("places")
            ),
            staging,
        )
    segments_df = tasks.map_texts(
        hash_join_narrow(texts_df, candidates_df, "row", "inner"),
        _extract_segments,
        _SEGMENT_SCHEMA,
    )
    segment_id = struct(col("key").alias("origin"), xxhash64("text").alias("content"))
    return materialize(segments_df.withColumn("piece", segment_id).drop("key"), staging)


def _locate_segments(batch: pa.RecordBatch, length: int, anchor: int) -> tasks.Columns:
    texts = Texts.of(batch["text"])
    hashes = rolling_hashes(texts.data, anchor)
    keys = _sliding_minima(hashes, length - anchor + 1)
    is_boundary = is_run_start(keys)
    is_boundary[texts.offsets[texts.offsets < len(keys)]] = True
    run_starts = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(keys)), texts.offsets[rows + 1] - length + 1
    )

    segments_per_run = np.maximum(
        -((run_starts - run_ends) // _MAX_WINDOWS_PER_SEGMENT), 0
    )
    run_ids = lengths_to_row_indices(segments_per_run)
    starts = (
        run_starts[run_ids]
        + concat_ranges(0, segments_per_run) * _MAX_WINDOWS_PER_SEGMENT
    )
    window_counts = np.minimum(run_ends[run_ids] - starts, _MAX_WINDOWS_PER_SEGMENT)
    is_recurring = np.isin(
        keys[starts], _find_recurring_minimizers(hashes, keys, length - anchor + 1)
    )
    return {
        "row": batch["row"].take(rows[run_ids]),
        "key": keys[starts].view(np.int64),
        "start": starts - texts.offsets[rows[run_ids]],
        "size": window_counts + length - 1,
        "copies": np.maximum(
            batch["copies"].to_numpy()[rows[run_ids]], 1 + is_recurring
        ),
    }


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_recurring_minimizers(
    hashes: np.ndarray, minima: np.ndarray, width: int
) -> np.ndarray:
    """Return the hashes that enter the sliding window while already being its minimum.

    Only segments with such a key can contain internal repeats (e.g. `ababab`), so they are counted twice even if they
    occur only once.
    """
    incoming_hashes = hashes[width:]
    return incoming_hashes[incoming_hashes == minima[:-1]]


def _extract_segments(batch: pa.RecordBatch) -> tasks.Columns:
    texts = Texts.of(batch["text"])
    rows, (keys, starts, sizes) = flatten_struct_lists(batch["places"])
    segments = Texts(
        texts.data[concat_ranges(texts.offsets[rows] + starts, sizes)],
        lengths_to_offsets(sizes),
    )
    source_columns = {name: batch[name].take(rows) for name in ("row", "copies")}
    return {**source_columns, "key": keys, "start": starts, "text": segments.to_arrow()}


def _find_repeats_in_shard(pieces: pa.RecordBatch, length: int) -> tasks.Columns:
    texts = Texts.of(pieces["text"])
    suffix_array = sort_in_two_stages(texts)
    offsets_with_sentinels = texts.offsets + np.arange(len(texts.offsets))
    segment_by_position = lengths_to_row_indices(np.diff(offsets_with_sentinels))
    segment_by_rank = segment_by_position[suffix_array.order]

    window_ids = np.cumsum(suffix_array.common < length)
    occurrences = np.bincount(window_ids, pieces["copies"].to_numpy()[segment_by_rank])
    is_repeated = np.zeros(len(segment_by_position), bool)
    is_repeated[suffix_array.order] = (occurrences[window_ids] > 1) & (
        suffix_array.order + length < offsets_with_sentinels[segment_by_rank + 1]
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = segment_by_position[run_starts]
    starts = run_starts - offsets_with_sentinels[rows]
    ends = run_ends - offsets_with_sentinels[rows] + length - 1
    return {"row": pieces["row"].take(rows), "start": starts, "end": ends}


def _remove_spans(column: pa.Array, spans: pa.Array) -> tasks.Columns:
    texts = Texts.of(column)
    rows, (starts, ends) = flatten_struct_lists(spans)
    rows, starts, ends = merge_spans(
        rows, starts + texts.offsets[rows], ends + texts.offsets[rows]
    )
    n_removed = np.bincount(rows, ends - starts, len(texts))
    merged_spans = to_struct_array(
        start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
    )
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": n_removed,
        "spans": to_list_array(rows, len(texts), merged_spans),
        # Return null for unchanged texts to avoid sending them back to the JVM.
        "kept_bytes": pc.if_else(
            n_removed > 0, texts.without(starts, ends).to_arrow(), None
        ),
    }
