import hashlib
import os
import random

import pytest

from shelfline.llm.line_dedup import remove_repeated_lines
from shelfline.llm.line_suffixes import (
    find_longest_previous_factors,
    build_suffix_array,
)
from shelfline.llm.queries import repeated_lines
from shelfline.scaling.workspace import materialize
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_random_ids


def common_lines(one: list[int], other: list[int]) -> int:
    return len(os.path.commonprefix([one, other]))


def test_suffix_array_and_longest_previous_factors_across_slices(at_scale, make, out):
    rng = random.Random(10)
    sequences = [
        [7] * 19,
        [7] * 18,
        *(rng.choices([-3, 7, 7, 8], k=rng.randint(1, 12)) for _ in range(50)),
    ]
    suffixes = {
        (sequence_id, start): lines[start:]
        for sequence_id, lines in enumerate(sequences)
        for start in range(len(lines))
    }
    suffix_array = materialize(
        build_suffix_array(
            make("sequence long, lines array<long>", *enumerate(sequences)), out
        ),
        out,
    )

    entries = collect_sorted_tuples(
        suffix_array, "place", "sequence", "offset", "common"
    )
    ordered_suffixes = [
        suffixes[sequence_id, offset] for _, sequence_id, offset, _ in entries
    ]
    assert ordered_suffixes == sorted(suffixes.values())
    assert [entry[3] for entry in entries] == list(
        map(common_lines, ordered_suffixes, [[], *ordered_suffixes])
    )

    factor_lengths = {
        position: max(
            (
                common_lines(suffix, suffixes[other])
                for other in suffixes
                if other < position
            ),
            default=0,
        )
        for position, suffix in suffixes.items()
    }
    expected = [
        (*position, length) for position, length in factor_lengths.items() if length
    ]
    assert (
        collect_sorted_tuples(
            find_longest_previous_factors(suffix_array, out, slice_bits=3)
        )
        == expected
    )


@pytest.mark.parametrize("max_copies", [5, 100, 10_000])
def test_maximal_runs_and_clean_text_match_brute_force(documents, max_copies):
    rng = random.Random(11)
    line_pool = [
        "a",
        "a",
        " a\r",
        "b",
        "",
        "cé",
        "a line that is long enough",
        "half as long",
    ]
    synthetic_docs = [
        [rng.choice([*line_pool, str(rng.random())]) for _ in range(rng.randint(1, 14))]
        for _ in range(60)
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *map("\n".join, synthetic_docs + synthetic_docs[:9])]
    )
    rows = collect_dicts(
        remove_repeated_lines(
            documents(texts), min_lines=4, min_chars=24, max_copies=max_copies
        )
    )
    actual = {
        row["doc_id"]: (
            [tuple(run.values()) for run in row["repeated_runs"]],
            row["clean_text"],
        )
        for row in rows
    }
    assert actual == brute_force.deduplicate_lines(texts, 4, 24, max_copies)


def test_short_runs_are_removed_only_when_frequent(at_scale, documents):
    # The pages are synthetic test data.
    cases = [
        ("Share this\nfirst\nHome\nContact", 0, "Share this\nfirst\nHome\nContact"),
        *(
            (f"Share this\npage {number}\nHome\n\nContact", 3, f"page {number}\n")
            for number in range(5)
        ),
        *((f"Yes.\nreply {number}", 0, f"Yes.\nreply {number}") for number in range(3)),
        *[("Yes.\nShare this", 1, "Yes.")] * 2,
        (
            "\n".join(f"Top\n{number}" for number in range(6)),
            5,
            "Top\n0\n1\n2\n3\n4\n5",
        ),
    ]
    docs = documents({doc_id: text for doc_id, (text, _, _) in enumerate(cases)})
    deduplicated = remove_repeated_lines(docs.union(docs))
    expected = [
        (doc_id, removed_count, clean_text)
        for doc_id, (_, removed_count, clean_text) in enumerate(cases)
    ]
    assert collect_sorted_tuples(
        deduplicated, "doc_id", "n_removed_lines", "clean_text"
    ) == sorted(expected * 2)


def test_identical_rows_keep_their_lines_and_null_ids_sort_last(make):
    docs = make(
        "doc_id long, text string",
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (None, "new\na\n\nb\nc"),
    )
    deduplicated = remove_repeated_lines(docs)
    expected = [(None, 3, "new\n"), (5, 0, "a\nb\nc"), (5, 0, "a\nb\nc")]
    assert (
        collect_sorted_tuples(deduplicated, "doc_id", "n_removed_lines", "clean_text")
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    results = brute_force.deduplicate_lines(sample_texts)
    expected = [
        (doc_id, len(runs), hashlib.sha256(clean_text.encode()).hexdigest())
        for doc_id, (runs, clean_text) in results.items()
    ]
    assert collect_sorted_tuples(
        repeated_lines(spark, sample_dir), "doc_id", "n_runs", "kept_sha256"
    ) == sorted(expected)
