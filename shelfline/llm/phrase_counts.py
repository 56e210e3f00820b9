"""Two-pass phrase counting by language: count hash keys for all phrases, then count the candidates exactly.

Emitting one row per occurrence would inflate the data tenfold. Instead, each task pre-aggregates a chunk of texts,
hash-partitions the distinct phrases into buckets, and emits one block per bucket. A hot phrase therefore produces one
entry per chunk, and the task for a bucket holds at most that bucket's distinct phrases.

A phrase's key is the 32 bits of its hash not used for bucketing. Key collisions only produce extra candidates, since
the second pass compares phrases as text. The empty phrase is also counted, once per word.
"""

import functools
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    isnull,
    size,
)

from shelfline.llm import tasks
from shelfline.llm.arrays import factorize, is_run_start, sort_keys
from shelfline.llm.texts import LOWER_CASE_TABLE, Texts, Words, byte_class, mix64

# Maximum size of the broadcast candidate bitmap. Above this, tasks skip the prefilter and shuffle all their phrases.
MAX_SIEVE_BYTES = 64 * 1024 * 1024

_SIEVE_BITS_PER_KEY = 12
_BREAK = byte_class(rb"[.,;:!?\x0A-\x0D]")
_IN_WORD = byte_class(rb"[^.,;:!?\x0A-\x0D\x20\x09]")
_SPACE, _LINE_FEED = (
    pa.scalar(separator, pa.large_binary()) for separator in (b" ", b"\n")
)
_BUCKET = ("lang", "bucket")
_BLOCKS = "lang string, bucket long, keys binary, counts binary, phrases binary"
_CHUNK_BYTES = 3_000_000
_ENTRIES_AT_ONCE = 1_000_000

# Phrase hashes, their counts and, optionally, the phrase texts.
PhraseCounts = tuple[np.ndarray, np.ndarray, pa.Array | None]


def find_frequent_keys(
    texts: DataFrame, support: int, max_words: int, buckets: int
) -> DataFrame:
    """Return the keys that occur at least `support` times in `texts` (lang, text), as `wanted` per lang and bucket."""
    blocks = _blocks(
        texts, functools.partial(_count_hashes, max_words=max_words), buckets
    )
    filter_fn = functools.partial(_filter_frequent_keys, support=support)
    return tasks.stream_groups(
        blocks, _BUCKET, filter_fn, "lang string, bucket long, wanted array<int>"
    )


def union_frequent_keys(keys: DataFrame) -> DataFrame:
    """Merge multiple `find_frequent_keys` results into one set of distinct keys per lang and bucket."""
    return keys.groupBy(*_BUCKET).agg(
        array_distinct(flatten(collect_list("wanted"))).alias("wanted")
    )


def count_candidates(
    texts: DataFrame, candidates: DataFrame, support: int, max_words: int, buckets: int
) -> DataFrame:
    """Return lang, phrase and exact count for phrases that have a candidate key and occur at least `support` times.

    `candidates` should already be materialized.
    """
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_candidate_bitmap(candidates)
    )
    blocks = _blocks(
        texts,
        lambda column: _count_phrases(column, max_words, broadcast_bitmap.value),
        buckets,
    )
    combined = blocks.unionByName(candidates, allowMissingColumns=True)
    count_fn = functools.partial(_count, support=support)
    schema = "lang string, phrase binary, count long"
    phrase_counts = tasks.stream_groups(
        combined, _BUCKET, count_fn, schema, order=[isnull("wanted")]
    )
    return phrase_counts.withColumn("phrase", col("phrase").cast("string"))


def _build_candidate_bitmap(candidates: DataFrame) -> np.ndarray:
    """Build a bitmap filter indexed by the low bits of each candidate key.

    If the bitmap would exceed `MAX_SIEVE_BYTES`, return a single all-ones byte, which accepts every key.
    """
    num_keys = candidates.agg(F.sum(size("wanted"))).first()[0] or 0
    num_bytes = 1 << (num_keys * _SIEVE_BITS_PER_KEY // 8).bit_length()
    if num_bytes > MAX_SIEVE_BYTES:
        return np.array([0xFF], np.uint8)
    bitmap = np.zeros(num_bytes, np.uint8)
    for chunk in candidates.select("wanted").toArrow()["wanted"].chunks:
        np.bitwise_or.at(
            bitmap, *_get_bitmap_position(bitmap, chunk.flatten().to_numpy())
        )
    return bitmap


def _get_bitmap_position(
    bitmap: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes.astype(np.uint32) >> 3) & (len(bitmap) - 1), 1 << (
        hashes.astype(np.uint8) & 7
    )


def _split(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize texts into lowercased words, with a mask of the words that are in the same segment as the previous word."""
    texts = Texts.of(column).translated(LOWER_CASE_TABLE)
    words = texts.words(_IN_WORD)
    is_continuation = np.ones(len(words.starts) + 1, bool)
    is_continuation[words.offsets] = is_continuation[
        np.searchsorted(words.starts, np.flatnonzero(texts.matches(_BREAK)))
    ] = False
    return words, is_continuation


def _iter_phrase_occurrences(
    words: Words,
    is_continuation: np.ndarray,
    max_words: int,
    bitmap: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start indices and hashes of all phrase occurrences, one phrase length at a time.

    Phrases rejected by the bitmap filter are dropped and not extended.
    """
    starts = np.arange(len(words.starts))
    hashes = word_hashes = words.hashes()
    for last_offset in range(max_words):
        if last_offset:
            can_extend = is_continuation[starts + last_offset]
            starts = starts[can_extend]
            hashes = mix64(3 * hashes[can_extend] + word_hashes[starts + last_offset])
        if bitmap is not None:
            byte_indices, bit_masks = _get_bitmap_position(bitmap, hashes)
            hit_indices = np.flatnonzero(bitmap[byte_indices] & bit_masks)
            starts = starts[hit_indices]
            hashes = hashes[hit_indices]
        yield starts, hashes


def _count_hashes(column: pa.Array, max_words: int) -> PhraseCounts:
    words, is_continuation = _split(column)
    hashes_by_length = [
        hashes
        for _, hashes in _iter_phrase_occurrences(words, is_continuation, max_words)
    ]
    hashes = np.sort(np.concatenate(hashes_by_length))
    run_starts = np.flatnonzero(is_run_start(hashes))
    counts = np.diff(run_starts, append=len(hashes))
    return (
        np.append(np.uint64(0), hashes[run_starts]),
        np.append(len(words.starts), counts),
        None,
    )


def _count_phrases(
    column: pa.Array, max_words: int, bitmap: np.ndarray
) -> PhraseCounts:
    """Count phrases exactly, identifying each by the id of its prefix phrase and the id of its last word."""
    words, is_continuation = _split(column)
    word_ids, vocabulary = factorize(words.to_arrow())
    phrase_ids = np.zeros(len(word_ids), np.int64)
    phrases = pa.array([b""], pa.large_binary())
    results_by_length = [(np.zeros(1, np.uint64), [len(phrase_ids)], phrases)]
    for last_offset, (starts, hashes) in enumerate(
        _iter_phrase_occurrences(words, is_continuation, max_words, bitmap)
    ):
        order, pair_keys = sort_keys(
            phrase_ids[starts] * len(vocabulary) + word_ids[starts + last_offset]
        )
        run_starts = np.flatnonzero(is_new_phrase := is_run_start(pair_keys))
        phrase_ids[starts[order]] = np.cumsum(is_new_phrase) - 1
        prefix_ids, last_word_ids = np.divmod(pair_keys[run_starts], len(vocabulary))
        last_words = vocabulary.take(last_word_ids)
        phrases = (
            pc.binary_join_element_wise(phrases.take(prefix_ids), last_words, _SPACE)
            if last_offset
            else last_words
        )
        results_by_length.append(
            (
                hashes[order[run_starts]],
                np.diff(run_starts, append=len(pair_keys)),
                phrases,
            )
        )
    hashes, counts, phrases = zip(*results_by_length)
    return np.concatenate(hashes), np.concatenate(counts), pa.concat_arrays(phrases)


def _blocks(
    texts: DataFrame, count_fn: Callable[[pa.Array], PhraseCounts], buckets: int
) -> DataFrame:
    def encode_blocks(batch: pa.RecordBatch) -> tasks.Columns:
        language_ids, languages = factorize(batch["lang"])
        blocks = [
            (language, *block)
            for language_id, language in enumerate(languages.to_pylist())
            for block in _partition_into_buckets(
                *count_fn(batch["text"].filter(language_ids == language_id)), buckets
            )
        ]
        return dict(
            zip(
                ("lang", "bucket", "keys", "counts", "phrases"),
                map(pa.array, zip(*blocks)),
            )
        )

    return tasks.map_texts(texts, encode_blocks, _BLOCKS, _CHUNK_BYTES)


def _partition_into_buckets(
    hashes: np.ndarray, counts: np.ndarray, phrases: pa.Array | None, buckets: int
) -> Iterator[tuple]:
    """Yield (bucket id, keys, compressed counts, compressed newline-delimited phrases) for each non-empty bucket."""
    compress = zstandard.ZstdCompressor(level=1).compress
    order, bucket_ids = sort_keys(((hashes >> 32) * buckets >> 32).view(np.int64))
    offsets = np.append(np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids))
    keys = hashes.astype(np.uint32)[order]
    counts = counts.astype(np.uint32)[order]
    texts = [b""] * len(offsets)
    if phrases is not None:
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, phrases.take(order)), _LINE_FEED
        ).to_pylist()
    for (start, end), lines in zip(pairwise(offsets.tolist()), texts):
        yield bucket_ids[start], keys[start:end].tobytes(), compress(
            counts[start:end]
        ), compress(lines)


def _decode_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Decode blocks and yield their keys, counts and newline-delimited phrases in chunks of bounded size."""
    decompress = zstandard.ZstdDecompressor().decompress
    keys = bytearray()
    counts = bytearray()
    lines = []
    for block in (
        block
        for batch in batches
        for block in batch.select(["keys", "counts", "phrases"]).to_pylist()
    ):
        if len(keys) >= 4 * _ENTRIES_AT_ONCE:
            yield np.frombuffer(keys, np.uint32), np.frombuffer(
                counts, np.uint32
            ), lines
            keys, counts, lines = bytearray(), bytearray(), []
        keys += block["keys"]
        counts += decompress(block["counts"])
        lines.append(decompress(block["phrases"]))
    yield np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32), lines


def _filter_frequent_keys(
    batches: Iterator[pa.RecordBatch], support: int
) -> tasks.Columns:
    distinct_keys = totals = np.zeros(0, np.int64)
    for keys, counts, _ in _decode_blocks(batches):
        order, keys = sort_keys(np.concatenate((distinct_keys, keys)))
        run_starts = np.flatnonzero(is_run_start(keys))
        distinct_keys = keys[run_starts]
        totals = np.add.reduceat(np.concatenate((totals, counts))[order], run_starts)
    return {"wanted": pa.array([distinct_keys[totals >= support].astype(np.int32)])}


def _count(batches: Iterator[pa.RecordBatch], support: int) -> tasks.Columns:
    """Sum the counts of one bucket's candidate phrases and return those that reach `support`.

    The first row must hold the bucket's list of candidate keys, even if that list is empty.
    """
    first_batch = next(batches)
    candidate_keys = first_batch["wanted"][0].values.view(pa.uint32())
    distinct_phrases = pa.array([], pa.large_binary())
    totals = np.zeros(0)
    for keys, counts, lines in _decode_blocks(chain([first_batch[1:]], batches)):
        is_candidate = pc.is_in(keys, candidate_keys).to_numpy(zero_copy_only=False)
        phrases = (
            pc.split_pattern(pa.array(lines, pa.large_binary()), b"\n")
            .flatten()
            .filter(is_candidate)
        )
        phrase_ids, distinct_phrases = factorize(
            pa.concat_arrays([distinct_phrases, phrases])
        )
        totals = np.bincount(phrase_ids, np.concatenate((totals, counts[is_candidate])))
    return {
        "phrase": distinct_phrases.filter(totals >= support),
        "count": totals[totals >= support],
    }
