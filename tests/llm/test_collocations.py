import random

import pytest
from pyspark.sql.functions import explode, lit

from shelfline.llm import phrase_counts
from shelfline.llm.collocations import (
    get_top_collocations,
    find_frequent_phrases,
    score_collocations,
    split_into_shards,
)
from shelfline.llm.queries import top_collocations
from tests.comparing import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text

TEXT_SCHEMA = "lang string, text string"
COLLOCATION_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "language_words",
    "score",
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(13)
    separators = (
        [" "] * 20 + list("\t.,;:!?\n\v\f\r") + ["  ", " , ", "\N{NO-BREAK SPACE}"]
    )

    def random_text() -> str:
        words = rng.choices(
            ["a", "B", "b", "É", "é", "😀", "\uffff", "x-y"], k=rng.randint(0, 80)
        )
        return "".join(word + rng.choice(separators) for word in words)

    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text() for _ in range(300)),
        *["new york city hall"] * 40,
    ]
    return [(rng.choice(["en", "", "und", None]), text) for text in texts] + [
        ("long", generate_text(rng, 100_000, "a b"))
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    result = top_collocations(spark, sample_dir)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    expected = brute_force.rank_collocations(
        [(row["lang"], row["text"]) for row in sample_documents.values()]
    )
    assert collect_sorted_tuples(result) == expected != []


@pytest.mark.parametrize(
    ("split", "sieve_bytes"), [((3, 2, 10**6), 10**6), ((4, 4, 9000), 0)]
)
def test_edge_cases_and_ties_match_brute_force_regardless_of_sharding(
    at_scale, make, rows, monkeypatch, split, sieve_bytes
):
    monkeypatch.setattr(phrase_counts, "MAX_SIEVE_BYTES", sieve_bytes)
    docs = (
        make(TEXT_SCHEMA, *rows)
        .repartition(3)
        .selectExpr("*", "0 as phrase", "0 as count", "0 as bucket")
    )
    result = get_top_collocations(find_frequent_phrases(docs, 7, *split), 60)
    assert collect_sorted_tuples(
        result, *COLLOCATION_COLUMNS
    ) == brute_force.rank_collocations(rows, 7, max_words=split[0], limit=60)


def test_each_shard_finds_all_phrases_meeting_local_support(make, rows):
    shards = split_into_shards(
        make(TEXT_SCHEMA, *rows[:-1]).fillna("und", "lang"), min_count=30, shards=3
    )
    assert (
        sum(shard.support - 1 for shard in shards)
        < 30
        <= sum(shard.support for shard in shards)
    )
    for texts, _, support in shards:
        counts = brute_force.count_phrases(collect_sorted_tuples(texts))
        expected = [(lang,) for (lang, _), count in counts.items() if count >= support]
        keys = phrase_counts.find_frequent_keys(texts, support, max_words=3, buckets=4)
        assert collect_sorted_tuples(
            keys.select("lang", explode("wanted")), "lang"
        ) == sorted(expected)


def test_scores_stay_exact_beyond_64_bits(make):
    count = 10**15 + 1
    left = 10**15 + 1
    right = 2 * 10**15 + 3
    phrases = make(
        "lang string, phrase string, count long",
        ("x", "a b", count),
        ("x", "a", left),
        ("x", "b", right),
    )
    assert collect_sorted_tuples(score_collocations(phrases), "score") == [(499_999,)]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The invalid UTF-8 is synthetic test data.
    docs = spark.range(10).select(
        lit("x").alias("lang"), lit(b"a\xff b. a\xfe c").cast("string").alias("text")
    )
    assert collect_sorted_tuples(find_frequent_phrases(docs, 20, shards=1)) == [
        ("x", "", 40),
        ("x", "a\N{REPLACEMENT CHARACTER}", 20),
    ]


def test_empty_corpus_returns_no_rows(spark, make, out):
    make(DOCUMENT_SCHEMA).write.parquet(f"{out}/documents.parquet")
    assert top_collocations(spark, out).collect() == []
