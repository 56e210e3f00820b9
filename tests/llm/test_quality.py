import random

import pytest

from shelfline.llm.quality import (
    QualityRules,
    apply_quality_rules,
    with_text_statistics,
)
from shelfline.llm.queries import quality_verdicts
from shelfline.llm.queries_sql import QUALITY_VERDICTS
from tests.comparing import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assign_random_ids,
    generate_text,
)
from tests.llm.sql import assert_equals_sql


def test_text_statistics_match_brute_force(documents):
    rng = random.Random(5)
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices("aAé# \n\r", k=rng.randint(0, 90)))
                for _ in range(200)
            ),
        ]
    )
    stats_df = with_text_statistics(documents(texts).select("doc_id", "text")).drop(
        "text"
    )
    assert collect_sorted_tuples(stats_df) == sorted(
        (doc_id, *brute_force.compute_text_statistics(text))
        for doc_id, text in texts.items()
    )


def test_lines_are_counted_per_host_and_per_distinct_text(at_scale, make):
    cases = [
        (None, "Page 1 of 9\nalpha beta gamma delta", "alpha beta gamma delta", True),
        (None, "one two\n\n PAGE  2 OF 3\r\nthree", "one two\n\nthree", False),
        (None, "page 3 of 4\na b c d e f g h\npage 4 of 4", "a b c d e f g h", True),
        ("other", "page 1 of 9\nstays on this host", None, True),
        *[("other", "copies are not boilerplate", None, True)] * 4,
        ("other", "too short", None, False),
        ("other", "la la la la di", None, False),
        *(
            ("large", f"right at the limit\n{'x' * (i + 1)}", None, True)
            for i in range(2)
        ),
        *(("large", f"three words {'y' * (i + 1)}", None, True) for i in range(30)),
    ]
    docs = make(
        "doc_id long, source string, text string",
        *((doc_id, *case[:2]) for doc_id, case in enumerate(cases)),
    )
    rules = QualityRules(max_line_documents=2, min_words=3)
    expected = [
        (doc_id, clean_text or text, kept)
        for doc_id, (_, text, clean_text, kept) in enumerate(cases)
    ]
    result_df = apply_quality_rules(docs.union(docs), rules=rules)
    assert collect_sorted_tuples(result_df, "doc_id", "clean_text", "kept") == sorted(
        expected * 2
    )


def test_templated_pages_get_same_verdicts_on_small_and_hot_hosts(
    at_scale, spark, make, out
):
    # Synthetic pages: 6 share a template, 12 share a footer, and only 5 share a quotation.
    rng = random.Random(6)
    template = generate_text(rng, 80)
    footer = generate_text(rng, 8)
    quotation = generate_text(rng, 9)
    shared_line_cases = (
        [(template, 1, False)] * 6
        + [(footer, 1, True)] * 12
        + [(quotation, 0, True)] * 5
    )
    pages = [f"{generate_text(rng, 60)}\n{line}" for line, _, _ in shared_line_cases]
    host_pages = [(host, page) for host in ("small", "hot") for page in pages]
    host_pages += [("hot", generate_text(rng, 10)) for _ in range(2000)]
    docs = make(
        DOCUMENT_SCHEMA,
        *(
            (doc_id, text, "xx", host, len(text))
            for doc_id, (host, text) in enumerate(host_pages)
        ),
    )
    docs.write.parquet(f"{out}/documents.parquet")

    verdicts_df = quality_verdicts(spark, out)
    expected = [
        (doc_id, n_removed, kept)
        for doc_id, (_, n_removed, kept) in enumerate(shared_line_cases * 2)
    ]
    assert (
        collect_sorted_tuples(verdicts_df, "doc_id", "n_removed_lines", "kept")[
            : len(expected)
        ]
        == expected
    )
    assert_equals_sql(verdicts_df, out, QUALITY_VERDICTS)


@pytest.mark.parametrize("original_percent", [None, 30])
def test_removed_lines_and_verdicts_match_brute_force(make, original_percent):
    rng = random.Random(7)
    line_pool = [generate_text(rng, rng.randint(1, 6)) for _ in range(40)] + [
        "",
        "Page 1",
        " PAGE  7\r",
    ]
    pages = {
        doc_id: (
            rng.choice(["a", None]),
            "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))),
        )
        for doc_id in range(60)
    }
    rules = QualityRules(
        max_line_documents=3, min_words=5, original_percent=original_percent
    )
    docs = make(
        "doc_id long, source string, text string",
        *((doc_id, *page) for doc_id, page in pages.items()),
    )
    result_df = apply_quality_rules(docs, rules=rules)
    assert collect_sorted_tuples(
        result_df, "doc_id", "clean_text", "kept"
    ) == brute_force.evaluate_quality_rules(pages, rules)


def test_sample_corpus_matches_sql(spark, sample_dir):
    assert_equals_sql(quality_verdicts(spark, sample_dir), sample_dir, QUALITY_VERDICTS)
