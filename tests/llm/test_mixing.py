import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from shelfline.llm.documents import row_key
from shelfline.llm.mixing import apply_mix, fixed_weights, plan_mix, round_robin_weights
from shelfline.llm.queries import read_corpus_table, source_mix
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm import brute_force

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def assert_valid_mixing_plan(
    rows: list[dict], sources: dict[int, str | None], texts: dict[int, str | None]
) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(brute_force.words(texts[row["doc_id"]]))
        assert row["taken"] == row["copies"] * row["size"]
        rows_by_source[sources[row["doc_id"]]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row["size"] for row in rows_by_source[source])
        for source in sorted_sources
    }
    targets = brute_force.compute_mixing_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    )
    for source, source_rows in rows_by_source.items():
        ((size, target),) = {(row["source_size"], row["target"]) for row in source_rows}
        assert size == sizes[source] and target == pytest.approx(targets[source])
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row["copies"] - targets[source] / sizes[source]) < 1
            for row in source_rows
            if row["size"]
        )
    assert len(rows) == len(texts)


def test_plan_meets_redistributed_targets_and_is_deterministic(at_scale, make):
    rng = random.Random(7)
    counts = {"hot": 900, "B": 40, "a": 2, "é": 90, "😀": 300, "\uff5e": 25, None: 60}
    sources = dict(
        enumerate(
            [
                *(source for source, count in counts.items() for _ in range(count)),
                "wordless",
            ]
        )
    )
    texts = {
        doc_id: None if source == "wordless" else "w " * rng.randint(0, 60)
        for doc_id, source in sources.items()
    }
    docs = make(
        SOURCE_DOCUMENT_SCHEMA,
        *((doc_id, sources[doc_id], texts[doc_id]) for doc_id in sources)
    )
    plan = plan_mix(docs, round_robin_weights(1, 2, 3))
    assert_valid_mixing_plan(collect_dicts(plan), sources, texts)
    assert collect_sorted_tuples(
        plan_mix(docs.repartition(5), round_robin_weights(1, 2, 3))
    ) == collect_sorted_tuples(plan)


def test_inclusion_odds_scale_with_priority(spark):
    docs = spark.range(8000).select(
        col("id").alias("doc_id"), lit("a").alias("source"), lit("w").alias("text")
    )
    plan = plan_mix(
        docs, fixed_weights({"a": 1}), share=1.5, priority=1 + 8 * (col("doc_id") % 2)
    )
    (_, low_priority_avg), (_, high_priority_avg) = collect_sorted_tuples(
        plan.groupBy(col("doc_id") % 2).avg("copies")
    )
    assert low_priority_avg + high_priority_avg == pytest.approx(
        3
    ) and low_priority_avg == pytest.approx(1.25, abs=0.02)


def test_apply_mix_emits_planned_copies_for_duplicate_rows_and_null_keys(make):
    docs = make(
        SOURCE_DOCUMENT_SCHEMA,
        (1, "a", "x"),
        (1, "a", "x"),
        (None, None, "y"),
        (2, "unwanted", "z z z"),
    )
    mixed = apply_mix(
        docs.withColumn("copy", lit("clash")),
        plan_mix(docs, fixed_weights({"a": 2, None: 1})),
    )
    assert collect_sorted_tuples(mixed, "text", "copy") == [
        ("x", 1),
        ("x", 2),
        ("x", 3),
        ("x", 4),
        ("y", 1),
        ("y", 2),
    ]


def test_samples_documents_with_lowest_pareto_rank(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    hashes_df = docs.select(
        "doc_id", "source", xxhash64(row_key("source"), lit(0)).alias("bits")
    )
    rows_by_source = defaultdict(list)
    for row in collect_dicts(
        source_mix(spark, sample_dir).join(hashes_df, "doc_id").filter("size > 0")
    ):
        rows_by_source[row["source"]].append(
            row | {"uniform": row["bits"] % 2**64 / 2**64}
        )
    for source_rows in rows_by_source.values():
        full_copies, remaining_words = divmod(
            source_rows[0]["target"], source_rows[0]["source_size"]
        )
        for row in sorted(
            source_rows,
            key=lambda row: row["uniform"] / (1 - row["uniform"]) / row["size"],
        ):
            assert row["taken"] == row["size"] * (
                full_copies + (row["size"] / 2 < remaining_words)
            )
            remaining_words -= row["size"]


def test_sample_corpus_plan_is_valid(spark, sample_dir, sample_documents, sample_texts):
    sources = {doc_id: row["source"] for doc_id, row in sample_documents.items()}
    assert_valid_mixing_plan(
        collect_dicts(source_mix(spark, sample_dir)), sources, sample_texts
    )
