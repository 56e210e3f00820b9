"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for scoring documents by perplexity.

Nothing is pruned or sampled. Each order is counted in one pass over the corpus and one shuffle of partial sums, from
the highest order down. Kneser-Ney needs sums over the *distinct* higher-order n-grams, so each occurrence of such an
n-gram looks up its count in the higher-order table and contributes with weight 1 / count. All statistics are therefore
plain sums by hash that are pre-aggregated before the shuffle, so frequent words and contexts cause no skew.

If the model is small enough, every worker memory-maps it and texts are scored without a shuffle. For a larger model,
lookups are routed to the tasks that own its files, one round of texts at a time. Both modes give the same scores.
"""

import functools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from shelfline import filesystem
from shelfline.llm import tasks
from shelfline.llm.arrays import row_sums
from shelfline.llm.documents import (
    ROW_KEY,
    row_key,
    with_struct_fields,
    join_dense_results,
)
from shelfline.llm.hash_arrays import PARTIAL_SUMS, SHARDS_PER_WRITER, ShardedHashTable
from shelfline.llm.routed_look_ups import (
    LookupResponses,
    LookupFn,
    split_into_rounds,
    scanned_alike,
)
from shelfline.llm.texts import LOWER_CASE_TABLE, NON_SPACE_BYTES, Texts, mix64
from shelfline.scaling.joins import union_all
from shelfline.scaling.workspace import (
    dropping_shuffle_files,
    materialize,
    staging_folder,
    make_unique_name,
)

_SCORES = "n_tokens long, n_known long, unigram_score double, score double"
# Columns of an n-gram's row: its raw count and its adjusted (Kneser-Ney) count. Then, with the n-gram as a context, the
# total adjusted count of its continuations and the total discount subtracted from them.
_OCCURRENCES, _ADJUSTED, _FOLLOWERS, _DISCOUNTED = _COLUMNS = range(4)
_START, _END = 1, 2
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_CHUNK_BYTES = 3_000_000


class _NgramStats(NamedTuple):
    """Statistics for one order: count totals, distinct n-grams, and how many have an adjusted count of 1, 2, 3 and 4."""

    occurrences: int
    adjusted: int
    distinct: int
    n1: int
    n2: int
    n3: int
    n4: int


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the location of its tables and its global statistics.

    `discounts` go from the lowest order to the highest. `tokens` and `vocabulary` are the total and distinct numbers of
    training tokens. `followers` and `discounted` are the sums for the empty context. A `routed` model is too large for
    one executor, which memory-maps at most `mapped_bytes` of its tables in any step.
    """

    tables: str
    order: int
    shard_bits: int
    file_bits: int
    routed: bool = False
    discounts: Sequence[Sequence[float]] = ()
    tokens: int = 0
    vocabulary: int = 0
    followers: int = 0
    discounted: float = 0.0
    mapped_bytes: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the most recently trained model from `folder`."""
        return cls(**filesystem.read_json(spark, f"{folder}/model.json"))

    def table(self, order: int) -> ShardedHashTable:
        """Return the n-gram table for the given order."""
        return ShardedHashTable(
            f"{self.tables}/{order}-grams",
            self.shard_bits,
            self.file_bits,
            len(_COLUMNS),
        )

    def look_up(self, order: int, hashes: np.ndarray) -> np.ndarray:
        """Look up n-gram rows in files memory-mapped by this process."""
        return self.table(order).look_up(hashes)


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    shard_bytes: int = 6_000_000,
    mapped_files: int = 1024,
    mapped_bytes: int = 8_000_000_000,
) -> LanguageModel:
    """Count the n-grams of all texts and write the model to `folder`, which must be accessible to all executors.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. A null text is treated as
    empty, so it has only that token. Duplicate rows are counted each time. A model trained on no rows gives the unknown
    word probability 1. Tables get at least one shard per `shard_bytes` of text, which bounds task memory.

    A model is about as large as its training text. Up to `mapped_bytes` of text, every worker memory-maps it, so each
    table's shards are packed into at most `mapped_files` files. Above that, lookups are routed and the file count grows
    with the text. Each step then memory-maps only the tables that together fit in `mapped_bytes`.
    """
    if min(order, shard_bytes, mapped_files) < 1:
        raise ValueError("order, shard_bytes and mapped_files must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    corpus_bytes = (
        texts.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
    )
    tables_uri = filesystem.get_qualified_uri(
        spark, f"{folder}/{make_unique_name('tables')}"
    )
    shard_bits = max((corpus_bytes // shard_bytes).bit_length(), 1)
    routed = corpus_bytes > mapped_bytes
    num_files = (
        max((1 << shard_bits) // SHARDS_PER_WRITER, 1)
        if routed
        else min(1 << shard_bits, mapped_files)
    )
    model = LanguageModel(
        tables_uri,
        order,
        shard_bits,
        num_files.bit_length() - 1,
        routed,
        mapped_bytes=mapped_bytes,
    )
    with (
        dropping_shuffle_files(spark),
        staging_folder(spark) as staging,
        scanned_alike(texts, staging) if routed else nullcontext(texts) as texts,
    ):
        for length in range(order, 0, -1):
            stats = _count(texts, model, length)
            model = replace(
                model, discounts=[_estimate_discounts(stats), *model.discounts]
            )
    total_discount = np.dot(
        model.discounts[0],
        (0, stats.n1, stats.n2, stats.distinct - stats.n1 - stats.n2),
    )
    totals = {
        "tokens": stats.occurrences,
        "vocabulary": stats.distinct,
        "followers": stats.adjusted,
    }
    model = replace(model, **totals, discounted=float(total_discount))
    filesystem.write_json(spark, f"{folder}/model.json", asdict(model))
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, smoothing: float = 0.1
) -> DataFrame:
    """Score the full text of each document. A null text is treated as empty, and scores depend only on the row's text.

    - `n_tokens`, `n_known`: the number of tokens, including the end token, and how many are in the vocabulary.
    - `score`, `perplexity`: the text's log10 probability, and 10 ** (-score / n_tokens).
    - `unigram_score`: a baseline log10 probability under a unigram model with additive `smoothing`.
    """
    score = functools.partial(_score_batch, model=model, smoothing=smoothing)
    unmapped_orders = _get_unmapped_orders(model, range(1, model.order + 1))

    def score_with_key(batch: pa.RecordBatch, look_up: LookupFn) -> tasks.Columns:
        return {"row": batch["row"], **score(batch["text"], look_up)}

    def materialize_scores(keyed_df: DataFrame, staging: str) -> DataFrame:
        with _routed_lookup([keyed_df], model, unmapped_orders) as look_up:
            compute = functools.partial(score_with_key, look_up=look_up)
            return materialize(
                tasks.map_texts(
                    keyed_df, compute, f"{ROW_KEY}, {_SCORES}", _CHUNK_BYTES
                ),
                staging,
            )

    if unmapped_orders:
        keyed_df = docs.select(row_key(), "text")
        with (
            staging_folder(docs.sparkSession) as staging,
            scanned_alike(keyed_df, staging) as keyed_df,
        ):
            scores = union_all(
                materialize_scores(round_df, staging)
                for round_df in split_into_rounds(keyed_df)
            )
            scores = materialize(scores.dropDuplicates(["row"]))
        scored = join_dense_results(docs, row_key(), scores)
    else:
        score_udf = tasks.make_chunked_udf(
            docs.sparkSession,
            lambda texts: score(texts, model.look_up),
            _SCORES,
            _CHUNK_BYTES,
        )
        scored = with_struct_fields(docs, score_udf("text"))
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts, including start and end tokens, and each text's offset into them."""
    words = Texts.of(texts).translated(LOWER_CASE_TABLE).words(NON_SPACE_BYTES)
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _START
    tokens[np.arange(len(words.starts)) + 2 * words.rows + 1] = words.hashes()
    return tokens, offsets


def _grams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token. Texts are left-padded with start tokens as needed."""
    if length == 1:
        return mix64(tokens)
    return mix64(
        np.where(tokens == _START, 0, np.roll(_grams(tokens, length - 1), 1)) + tokens
    )


def _get_unmapped_orders(model: LanguageModel, lengths: Sequence[int]) -> list[int]:
    """Return the orders in `lengths` whose tables exceed a worker's memory-map budget after mapping the earlier ones."""
    if not model.routed:
        return []
    # With unmounted storage, every executor would have to download the files it maps.
    if not model.tables.startswith("file:"):
        return list(lengths)
    cumulative_bytes = accumulate(
        model.table(length).stored_bytes() for length in lengths
    )
    return [
        length
        for length, total in zip(lengths, cumulative_bytes)
        if total > model.mapped_bytes
    ]


@contextmanager
def _routed_lookup(
    turns: Sequence[DataFrame], model: LanguageModel, lengths: Sequence[int]
) -> Iterator[LookupFn]:
    """Yield a lookup function that routes these orders instead of mapping them. Responses stay on disk until exit."""

    def get_lookup_keys(texts: pa.Array) -> dict[int, np.ndarray]:
        tokens, _ = _hash_tokens(texts)
        return {length: _grams(tokens, length) for length in lengths}

    spark = turns[0].sparkSession
    with staging_folder(spark) as staging:
        responses = LookupResponses(
            {length: model.table(length) for length in lengths},
            filesystem.get_qualified_uri(spark, staging),
        )
        for round_df in turns:
            responses.fetch(round_df, get_lookup_keys, _CHUNK_BYTES)
        yield lambda length, hashes: (
            responses if length in lengths else model
        ).look_up(length, hashes)


def _count(texts: DataFrame, model: LanguageModel, length: int) -> _NgramStats:
    """Count the n-grams of one order, write their table and return its statistics."""

    def write(look_up: LookupFn, files: range) -> list[int]:
        aggregate = functools.partial(
            _compute_partial_sums,
            look_up=look_up,
            model=model,
            length=length,
            files=files,
        )
        partial_sums = tasks.map_texts(texts, aggregate, PARTIAL_SUMS, _CHUNK_BYTES)
        return model.table(length).write(partial_sums, _round_and_summarize, files)

    files = range(1 << model.file_bits)
    if not model.routed or length == model.order:
        return _NgramStats(*write(model.look_up, files))
    # Partial sums share the disk with higher-order tables and lookup responses, so write in halves. Unigram sums are small.
    midpoint = len(files) // 2 if length > 1 else 0
    unmapped_orders = _get_unmapped_orders(model, [length + 1])
    with (
        _routed_lookup(split_into_rounds(texts), model, unmapped_orders)
        if unmapped_orders
        else nullcontext(model.look_up)
    ) as look_up:
        partial_stats = [
            write(look_up, half)
            for half in (files[:midpoint], files[midpoint:])
            if half
        ]
    return _NgramStats(*map(sum, zip(*partial_stats)))


def _compute_partial_sums(
    batch: pa.RecordBatch,
    look_up: LookupFn,
    model: LanguageModel,
    length: int,
    files: range,
) -> tasks.Columns:
    tokens, _ = _hash_tokens(batch["text"])
    is_predicted = tokens != _START
    values = np.zeros((len(tokens), len(_COLUMNS)), np.float32)
    values[:, _OCCURRENCES] = 1
    if length == model.order:
        values[:, _ADJUSTED] = is_predicted
    else:
        higher_order = look_up(length + 1, _grams(tokens, length + 1))
        weight = is_predicted / higher_order[:, _OCCURRENCES]
        values[:, _ADJUSTED] = weight
        values[:-1, _FOLLOWERS] = (weight * higher_order[:, _ADJUSTED])[1:]
        values[:-1, _DISCOUNTED] = (
            weight
            * _get_discount_for_counts(higher_order[:, _ADJUSTED], model.discounts[0])
        )[1:]
    table = model.table(length)
    ngrams = _grams(tokens, length)
    if len(files) < 1 << model.file_bits:
        file_ids = table.files_of(ngrams)
        in_range = np.flatnonzero((files.start <= file_ids) & (file_ids < files.stop))
        ngrams = ngrams[in_range]
        values = values.take(in_range, axis=0)
    return table.partial_sums(ngrams, values)


def _round_and_summarize(rows: np.ndarray) -> _NgramStats:
    rows[:, :_DISCOUNTED].round(out=rows[:, :_DISCOUNTED])
    is_predicted = rows[:, _ADJUSTED] > 0
    count_of_counts = (
        np.count_nonzero(rows[:, _ADJUSTED] == count) for count in (1, 2, 3, 4)
    )
    return _NgramStats(
        rows[is_predicted, _OCCURRENCES].sum(),
        rows[:, _ADJUSTED].sum(),
        is_predicted.sum(),
        *count_of_counts,
    )


def _estimate_discounts(stats: _NgramStats) -> Sequence[float]:
    count_of_counts = (0, stats.n1, stats.n2, stats.n3, stats.n4)
    if not all(count_of_counts[1:]):
        return _FALLBACK_DISCOUNTS
    scale = stats.n1 / (stats.n1 + 2 * stats.n2)
    estimates = [
        count
        - (count + 1) * scale * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _get_discount_for_counts(
    counts: np.ndarray, discounts: Sequence[float]
) -> np.ndarray:
    return np.take(discounts, counts.astype(np.int64), mode="clip")


def _score_batch(
    texts: pa.Array, look_up: LookupFn, model: LanguageModel, smoothing: float
) -> tasks.Columns:
    tokens, offsets = _hash_tokens(texts)
    probability = np.full(len(tokens), 1 / (model.vocabulary + 1))
    context_count = model.followers
    context_discount = model.discounted
    for length, discounts in enumerate(model.discounts, 1):
        rows = look_up(length, _grams(tokens, length))
        if length == 1:
            occurrences = rows[:, _OCCURRENCES].copy()
        mass = (
            rows[:, _ADJUSTED]
            - _get_discount_for_counts(rows[:, _ADJUSTED], discounts)
            + context_discount * probability
        )
        np.divide(mass, context_count, out=probability, where=context_count > 0)
        context_count = np.roll(rows[:, _FOLLOWERS], 1)
        context_discount = np.roll(rows[:, _DISCOUNTED], 1)

    is_predicted = tokens != _START
    unigram_probability = (occurrences + smoothing) / (
        model.tokens + smoothing * (model.vocabulary + 1)
    )
    return {
        "n_tokens": np.diff(offsets) - 1,
        "n_known": row_sums(is_predicted & (occurrences > 0), offsets),
        "unigram_score": row_sums(
            is_predicted * np.log10(unigram_probability), offsets, np.float64
        ),
        "score": row_sums(is_predicted * np.log10(probability), offsets, np.float64),
    }
