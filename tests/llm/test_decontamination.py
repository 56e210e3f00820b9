import hashlib
import random

import pytest

from shelfline.llm.decontamination import decontaminate
from shelfline.llm.queries import benchmark_overlap
from tests.building import get_physical_plan
from tests.comparing import read_table_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assign_random_ids,
    generate_text,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def test_overlaps_match_brute_force_across_shards(make, documents):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.randint(1, 12), "a b"))
        for item_id in range(5, 40)
    ]
    items += [
        (None, "echo echo"),
        (5, "X"),
        (50, None),
        (51, " - "),
        (52, "ÉCOLE"),
        (53, items[3][1]),
    ]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(rng, rng.randint(0, 400), "a b") for _ in range(80)),
        ]
    )
    result = decontaminate(
        documents(texts),
        make(BENCHMARK_ITEM_SCHEMA, *items),
        window=3,
        shard_bytes=3000,
    )
    expected = brute_force.find_benchmark_overlaps(texts, items, 3)
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sorted((k, *v) for k, v in expected.items())


@pytest.mark.parametrize("shard_bytes", [1, 200])
@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_single_window_matches_at_any_item_offset(make, documents, window, shard_bytes):
    words = [f"w{i}" for i in range(40)]
    items = [(1, "short"), (2, " ".join(words[:17])), (3, " ".join(words[17:]))]
    texts = assign_random_ids(
        [
            " ".join(words[start : start + size])
            for start in range(40)
            for size in (window - 1, window)
        ]
    )
    result = decontaminate(
        documents(texts), make(BENCHMARK_ITEM_SCHEMA, *items), window, shard_bytes
    )
    expected = brute_force.find_benchmark_overlaps(texts, items, window)
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sorted((k, *v) for k, v in expected.items())


def test_spans_are_merged_and_removed_within_document_boundaries(make):
    texts = [
        "Đầu: ONE, two-three four five! end",
        "ends with one two",
        "three starts",
        None,
    ]
    docs = make(
        DOCUMENT_SCHEMA,
        *({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    ).coalesce(1)
    result = decontaminate(
        docs,
        make(BENCHMARK_ITEM_SCHEMA, (10, "one two three four"), (9, "five")),
        window=3,
    )
    assert collect_sorted_tuples(
        result, "doc_id", "item_ids", "spans", "clean_text"
    ) == [
        (0, ["10", "9"], [{"start": 8, "end": 32}], "Đầu: ! end"),
        *((doc_id, [], [], texts[doc_id]) for doc_id in (1, 2, 3)),
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_empty_benchmark_matches_nothing(make, documents):
    assert collect_sorted_tuples(
        decontaminate(documents({1: "one two"}), make(BENCHMARK_ITEM_SCHEMA)),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_benchmark_without_words_matches_nothing(make, documents):
    result = decontaminate(
        documents({1: "one two", 2: None}),
        make(BENCHMARK_ITEM_SCHEMA, (1, None), (2, " - ")),
    )
    assert collect_sorted_tuples(result, "n_words", "n_hit") == [(0, 0), (2, 0)]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            word_count,
            hit_count,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            hit_count > 0,
        )
        for doc_id, (
            word_count,
            hit_count,
            item_ids,
        ) in brute_force.find_benchmark_overlaps(sample_texts, items).items()
    ]
    assert collect_sorted_tuples(
        benchmark_overlap(spark, sample_dir).drop("n_spans")
    ) == sorted(expected)
