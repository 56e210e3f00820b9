import hashlib
import random

import pytest
from pyspark.sql.functions import size

from shelfline.llm.queries import repeated_substrings
from shelfline.llm.substring_dedup import remove_repeated_substrings
from tests.comparing import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, edited, assign_random_ids, generate_text


@pytest.mark.parametrize(
    ("length", "pieces_per_key"), [(200, 2000), (32, 2), (5, 2000)]
)
def test_removed_bytes_match_brute_force_even_when_keys_are_split(
    at_scale, documents, length, pieces_per_key
):
    rng = random.Random(length)
    original = generate_text(rng, 300)
    shared_passage = generate_text(rng, 50)
    overlapping_texts = [
        f"{generate_text(rng, rng.randint(0, 40))}{shared_passage}{generate_text(rng, rng.randint(0, 40))}"
        for _ in range(40)
    ]
    periodic_texts = [
        f"{generate_text(rng, 9)}{(generate_text(rng, period) * length)[: length + 9 * period]}."
        for period in range(1, 30)
    ]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *overlapping_texts,
            *periodic_texts,
            *(edited(rng, original, i % 4) for i in range(12)),
        ]
    )
    deduped_df = remove_repeated_substrings(
        documents(texts), length, pieces_per_key
    ).withColumn("spans", size("spans"))
    expected = sorted(
        (doc_id, *result)
        for doc_id, result in brute_force.find_repeated_substrings(
            texts, length
        ).items()
    )
    assert (
        collect_sorted_tuples(
            deduped_df, "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes"
        )
        == expected
    )


def test_handles_match_and_multibyte_character_boundaries(make):
    rows = [
        (1, "xabcdé"),
        (2, "abcdèy"),
        (3, "uvw12"),
        (4, "34uvw"),
        (5, "1234"),
        *[(None, "twice")] * 2,
        (6, None),
    ]
    deduped_df = remove_repeated_substrings(
        make("doc_id long, text string", *rows).coalesce(1), length=4
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "spans", "clean_text") == [
        *[(None, [{"start": 0, "end": 5}], "")] * 2,
        (1, [{"start": 1, "end": 6}], "x\N{REPLACEMENT CHARACTER}"),
        (2, [{"start": 0, "end": 5}], "\N{REPLACEMENT CHARACTER}y"),
        *((doc_id, [], text) for doc_id, text in rows[2:5]),
        (6, [], ""),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    results = brute_force.find_repeated_substrings(sample_texts, 200)
    expected = [
        (doc_id, *counts, hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in results.items()
    ]
    assert collect_sorted_tuples(repeated_substrings(spark, sample_dir)) == sorted(
        expected
    )
