"""Benchmark decontamination: find passages of benchmark items in training documents and remove them.

The corpus is never shuffled. Each task splits its documents into shards, builds a word-level FM-index per shard, and
searches it for every window of the benchmark. The benchmark is tokenized and dictionary-encoded once, and tasks stream
it from shared storage one block at a time, so it can be any size. Words are compared by value, not by hash, so the
result is exact.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfline.llm import tasks
from shelfline.llm.arrays import (
    to_list_array,
    to_struct_array,
    merge_spans,
    factorize,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from shelfline.llm.documents import SPANS, with_struct_fields
from shelfline.llm.fm_index import FmIndex
from shelfline.llm.texts import ALPHANUMERIC_BYTES, LOWER_CASE_TABLE, Texts, Words
from shelfline.scaling.executors import reach
from shelfline.scaling.workspace import materialize

_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, {SPANS}, clean_text binary"
)
# A block of items: their ids and word counts, and all their words as indices into the block's own vocabulary.
_BLOCK_SCHEMA = "item_ids array<string>, counts array<long>, words array<int>, vocabulary array<binary>"
_END_OF_DOCUMENT = 1
_FIRST_WORD_ID = 2


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 3_000_000,
) -> DataFrame:
    """Flag every word covered by a match of `window` consecutive words from a benchmark item (item_id, text).

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A shorter item is a single
    window, and an item without words has none. Matches never cross documents. The added columns are:

    - `n_words`, `n_hit`: the total and flagged word counts. Both are 0 for a null text.
    - `item_ids`: the distinct ids of the matched items, as sorted strings. An item with a null id still flags words but
      is not listed.
    - `spans`: the maximal runs of flagged words, as UTF-8 byte offsets into the text, with exclusive ends.
    - `clean_text`: the text with these spans removed; null for a null text.

    Each row's result depends only on its text, so duplicate rows and null ids need no special handling. A document
    longer than `shard_bytes` gets its own shard.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").hint("rebalance")
    blocks = materialize(
        tasks.map_texts(items, _encode_item_block, _BLOCK_SCHEMA, shard_bytes)
    )
    search = functools.partial(
        _search_shard, item_files=blocks.inputFiles(), window=window
    )
    annotated = with_struct_fields(
        docs,
        tasks.make_chunked_udf(docs.sparkSession, search, _RESULT_SCHEMA, shard_bytes)(
            "text"
        ),
    )
    return annotated.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )


def _words(texts: Texts) -> Words:
    return texts.translated(LOWER_CASE_TABLE).words(ALPHANUMERIC_BYTES)


def _encode_item_block(items: pa.RecordBatch) -> tasks.Columns:
    words = _words(Texts.of(items["text"]))
    word_ids, vocabulary = factorize(words.to_arrow())
    columns = {
        "item_ids": items["item_id"],
        "counts": words.counts,
        "words": word_ids,
        "vocabulary": vocabulary,
    }
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }


def _search_shard(
    shard: pa.Array, item_files: Sequence[str], window: int
) -> tasks.Columns:
    texts = Texts.of(shard)
    words = _words(texts)
    word_ids, vocabulary = factorize(words.to_arrow())
    index = FmIndex(
        np.insert(word_ids + _FIRST_WORD_ID, words.offsets[1:], _END_OF_DOCUMENT)
    )

    longest_match = np.zeros(len(word_ids), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for items in _read_item_blocks(item_files):
        match_starts, lengths, matched_items = _find_occurrences(
            index, vocabulary, words, items, window
        )
        np.maximum.at(longest_match, match_starts, lengths)
        for row, ids in matched_items:
            item_ids[row] |= ids

    hits = np.flatnonzero(longest_match)
    rows, word_starts, word_ends = merge_spans(
        words.rows[hits], hits, hits + longest_match[hits]
    )
    starts = words.starts[word_starts]
    ends = words.ends[word_ends - 1]
    n_hit = np.bincount(rows, word_ends - word_starts, len(texts))
    spans = to_struct_array(
        start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
    )
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": to_list_array(rows, len(texts), spans),
        # Return null for unchanged texts to avoid sending them back to the JVM.
        "clean_text": pc.if_else(
            n_hit > 0, texts.without(starts, ends).to_arrow(), None
        ),
    }


def _read_item_blocks(files: Sequence[str]) -> Iterator[dict[str, pa.Array]]:
    for file in files:
        filesystem, path = reach(file)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for block in parquet_file.iter_batches(batch_size=1, use_threads=False):
                yield {name: block[name].flatten() for name in block.schema.names}


def _find_candidate_windows(
    index: FmIndex, symbols: np.ndarray, word_counts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the item row, start and length of each window that passes a prefilter of shorter probes.

    Half-window probes are spaced so that every full window contains one. Most have no match in the shard, so only the
    few windows around matching probes are enumerated. Probes with an out-of-vocabulary word are skipped entirely.
    """
    offsets = lengths_to_offsets(word_counts)
    probe_length = (window + 1) // 2
    stride = window - probe_length + 1
    probes = np.arange(0, len(symbols) - probe_length + 1, stride)
    for step in range(probe_length):
        probes = probes[symbols[probes + step] >= _FIRST_WORD_ID]
    low, high = index.search(symbols, probes, np.full(len(probes), probe_length))
    starts = (probes[low < high, None] - np.arange(stride)).ravel()
    starts = starts[starts >= 0]
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_item = starts + window <= offsets[rows + 1]
    short_items = np.flatnonzero((word_counts > 0) & (word_counts < window))
    rows = np.append(rows[within_item], short_items)
    starts = np.append(starts[within_item], offsets[short_items])
    return rows, starts, np.minimum(word_counts[rows], window)


def _find_occurrences(
    index: FmIndex,
    vocabulary: pa.Array,
    words: Words,
    items: dict[str, pa.Array],
    window: int,
) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, set]]]:
    """Return the start word and length of every match of the items' windows, and (document row, item ids) pairs."""
    symbol_lookup = (
        pc.index_in(items["vocabulary"], vocabulary)
        .fill_null(-_FIRST_WORD_ID)
        .to_numpy()
        + _FIRST_WORD_ID
    )
    symbols = symbol_lookup[items["words"].to_numpy()]
    item_rows, starts, lengths = _find_candidate_windows(
        index, symbols, items["counts"].to_numpy(), window
    )
    low, high = index.search(symbols, starts, lengths)
    is_match = low < high

    # Deduplicate so that a phrase shared by many items is located only once.
    matches = np.stack((low, high, lengths))[:, is_match]
    (low, high, lengths), phrase_ids = np.unique(matches, axis=1, return_inverse=True)
    item_ids_by_phrase = [set() for _ in low]
    for phrase, item_id in zip(
        phrase_ids, items["item_ids"].take(item_rows[is_match]).to_pylist()
    ):
        item_ids_by_phrase[phrase].add(item_id)

    positions = index.locate(concat_ranges(low, high - low))
    phrases = lengths_to_row_indices(high - low)
    rows = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )
    matched_items = (
        (row, item_ids_by_phrase[phrase])
        for row, phrase in np.unique(np.column_stack((rows, phrases)), axis=0)
    )
    return positions - rows, lengths[phrases], matched_items
