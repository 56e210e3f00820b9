"""Collocation mining with the partition algorithm of Savasere, Omiecinski and Navathe (1995).

A phrase that occurs `min_count` times in the corpus occurs at least `min_count` / k times in one of its k shards. Each
shard is therefore mined exhaustively at that lower support, the results are unioned, and a second pass counts these
candidates exactly over all texts. Most phrases occur once, and those are shuffled only as short keys, one shard at a
time.

The number of shards is small, since with `min_count` shards or more the local support would be 1 and prune nothing.
Shards are therefore mined sequentially, each using the whole cluster.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
)

from shelfline.functions.numbers import integer_divide, to_wide_decimal
from shelfline.llm import phrase_counts
from shelfline.llm.language_id import UNDETERMINED
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.ordering import top_n_per_key
from shelfline.scaling.workspace import (
    dropping_shuffle_files,
    materialize,
    staging_folder,
)

SCORE_SCALE = 1_000_000
_PHRASE_KEY_COLUMNS = ["lang", "phrase"]


class Shard(NamedTuple):
    """A subset of the texts, with its size in bytes and its local minimum support."""

    texts: DataFrame
    size: int
    support: int


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = 3,
    bucket_bytes: int = 8_000_000,
) -> DataFrame:
    """Return, per `lang`, every `phrase` of up to `max_words` words with a `count` of at least `min_count`.

    Texts have A-Z lower-cased and are split into segments at line breaks and at `.,;:!?`. Words are delimited by spaces
    and tabs, and a phrase is consecutive words of one segment, joined by spaces. All occurrences count, including
    overlapping ones and those in duplicate rows. The empty phrase occurs once per word, so its count is the language's
    total word count.

    Null texts are treated as empty, long texts are not truncated, invalid UTF-8 becomes U+FFFD, and a null `lang`
    becomes `und`. Other columns are ignored, and empty input gives empty output. The result depends neither on `shards`
    nor on `bucket_bytes`, the amount of text per phrase bucket, which bounds task memory.
    """
    if min(min_count, max_words, shards, bucket_bytes) < 1:
        raise ValueError("all settings must be at least 1")
    texts = docs.select(
        coalesce("lang", lit(UNDETERMINED)).alias("lang"),
        make_valid_utf8("text").alias("text"),
    )
    text_shards = split_into_shards(texts, min_count, shards)
    options = {
        "max_words": max_words,
        "buckets": max(shard.size for shard in text_shards) // bucket_bytes + 1,
    }
    with staging_folder(docs.sparkSession) as staging, dropping_shuffle_files(
        docs.sparkSession
    ):
        shard_keys = [
            materialize(
                phrase_counts.find_frequent_keys(shard.texts, shard.support, **options),
                staging,
            )
            for shard in text_shards
        ]
        candidates = materialize(
            phrase_counts.union_frequent_keys(union_all(shard_keys)), staging
        )
        return materialize(
            phrase_counts.count_candidates(texts, candidates, min_count, **options)
        )


def split_into_shards(texts: DataFrame, min_count: int, shards: int) -> list[Shard]:
    """Hash-partition the texts, scaling each shard's minimum support by its share of the total bytes."""
    shard_id = pmod(xxhash64("text"), lit(shards))
    bytes_by_shard = dict(
        texts.groupBy(shard_id).agg(F.sum(octet_length("text"))).collect()
    )
    sizes = [bytes_by_shard.get(index) or 1 for index in range(shards)]
    return [
        Shard(
            texts.filter(shard_id == index),
            size,
            math.ceil(Fraction(min_count * size, sum(sizes))),
        )
        for index, size in enumerate(sizes)
    ]


def score_collocations(phrases: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score each multi-word phrase from `find_frequent_phrases` by its lowest-scoring split point.

    A split after `cut` words has the `score` floor(SCORE_SCALE * count^2 / (left_count * right_count)), computed
    exactly; ties go to the earliest split. A phrase is dropped if a longer frequent phrase contains it and has at least
    `nested_percent` percent of its count.
    """
    words = col("words")
    length = F.size("words")
    cut = col("cut")
    count = to_wide_decimal(col("count"))
    multiword = phrases.withColumn("words", split("phrase", " ")).filter(length > 1)
    splits = multiword.withColumn("cut", explode(sequence(lit(1), length - 1)))

    def slice_phrase(start: Column, num_words: Column) -> Column:
        return array_join(F.slice(words, start, num_words), " ")

    with_counts = halves = splits.withColumns(
        {"left": slice_phrase(lit(1), cut), "right": slice_phrase(cut + 1, length)}
    ).drop("words")
    for side in ("left", "right"):
        side_counts = phrases.select(
            "lang", col("phrase").alias(side), col("count").alias(f"{side}_count")
        )
        with_counts = skew_safe_join(
            with_counts,
            side_counts,
            ["lang", side],
            "inner",
            halves.groupBy("lang", side).count(),
        )
    score = integer_divide(
        SCORE_SCALE * count * count,
        to_wide_decimal(col("left_count")) * col("right_count"),
    )
    weakest_split = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    scored = with_counts.groupBy(*_PHRASE_KEY_COLUMNS).agg(
        F.max("count").alias("count"), weakest_split
    )

    starts = splits.filter(cut > 1).withColumn(
        "first", explode(sequence(lit(1), length - cut + 1))
    )
    subphrases = starts.groupBy(
        "lang", slice_phrase(col("first"), cut).alias("phrase")
    ).agg(F.max("count").alias("longer"))
    is_standalone = isnull("longer") | (
        100 * to_wide_decimal(col("longer")) < nested_percent * count
    )
    return (
        scored.join(subphrases, _PHRASE_KEY_COLUMNS, "left")
        .filter(is_standalone)
        .select(*_PHRASE_KEY_COLUMNS, "count", "weakest.*")
    )


def get_top_collocations(
    phrases: DataFrame, per_language: int, nested_percent: int = 50
) -> DataFrame:
    """Return each language's top `score_collocations` rows, with their `rank` and its word count, `language_words`.

    Ties are broken by higher count, then by the phrase's bytes. Each language is first ranked within salted slices, so
    the task that does its final ranking receives at most `per_language` rows per shuffle partition.
    """
    order = [desc("score"), desc("count"), "phrase"]
    scored = score_collocations(phrases, nested_percent)
    num_slices = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = scored.withColumn("slice", pmod(xxhash64("phrase"), lit(num_slices)))
    ranked = top_n_per_key(
        top_n_per_key(salted, ["lang", "slice"], order, per_language),
        ["lang"],
        order,
        per_language,
    )
    word_counts = phrases.filter(col("phrase") == "").select(
        "lang", col("count").alias("language_words")
    )
    return (
        ranked.withColumnRenamed("place", "rank")
        .drop("slice")
        .join(word_counts, "lang")
    )
