import json
import random

import pytest

import corpus_pipeline
from shelfline.scaling.workspace import materialize
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import DOCUMENT_SCHEMA, edited, generate_text

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def test_each_stage_applies_its_changes_and_preserves_clean_documents(spark, make, out):
    rng = random.Random(12)
    clean_texts = {doc_id: generate_text(rng, 120) for doc_id in range(20)}
    shared_passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 30)
    unique_text = generate_text(rng, 100)
    dirty_texts = {
        **{
            doc_id: f"Subscribe to our letter\n{clean_texts[doc_id]}"
            for doc_id in range(0, 16, 2)
        },
        20: "too short",
        21: f"{shared_passage}\n{generate_text(rng, 100)}",
        22: f"{unique_text}\n{shared_passage}",
        23: clean_texts[1],
        24: edited(rng, clean_texts[3], 1),
        25: f"{benchmark_text} {unique_text[::-1]}",
        26: None,
    }
    texts = clean_texts | dirty_texts
    docs = make(
        DOCUMENT_SCHEMA,
        *(
            (doc_id, text, "xx", "ab"[doc_id % 2], len(text or ""))
            for doc_id, text in texts.items()
        ),
    )
    docs.withColumn("kept", docs["lang"]).write.parquet(f"{out}/documents.parquet")
    make(BENCHMARK_ITEM_SCHEMA, (1, benchmark_text)).write.parquet(
        f"{out}/benchmark.parquet"
    )

    expected_changes = [
        clean_texts | {20: None},
        {22: unique_text, 23: None},
        {24: None},
        {25: f" {unique_text[::-1]}"},
    ]
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = materialize(stage(spark, docs, out))
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        assert docs.dtypes == make(DOCUMENT_SCHEMA).dtypes
        assert collect_sorted_tuples(docs, "doc_id", "text", "n_chars") == [
            (doc_id, text, len(text)) for doc_id, text in texts.items()
        ]

    mixed_rows = collect_dicts(corpus_pipeline.run(spark, out))
    assert all(row["text"] == texts[row["doc_id"]] for row in mixed_rows)
    words_by_source = dict.fromkeys("ab", 0)
    total_words = sum(len(text.split()) for text in texts.values())
    for row in mixed_rows:
        words_by_source[row["source"]] += len(row["text"].split())
    assert (
        abs(words_by_source["a"] - total_words / 3) <= 80
        and abs(words_by_source["b"] - 2 * total_words / 3) <= 80
    )


def test_failed_run_resumes_from_checkpoint_and_rejects_changed_input(
    spark, make, out, monkeypatch, capsys
):
    def failing_stage(*_):
        raise OSError("the cluster is gone")

    rng = random.Random(3)
    output_dir = f"{out}/prepared"
    texts = [*(generate_text(rng, 60) for _ in range(4)), "too short"]
    docs = make(
        DOCUMENT_SCHEMA,
        *((doc_id, text, "xx", "a", len(text)) for doc_id, text in enumerate(texts)),
    )
    docs.write.parquet(f"{out}/documents.parquet")
    make(BENCHMARK_ITEM_SCHEMA, (1, texts[0])).write.parquet(f"{out}/benchmark.parquet")
    first_stage, *remaining_stages = corpus_pipeline.STAGES

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, (remaining_stages[0][0], failing_stage)],
    )
    with pytest.raises(OSError, match="gone"):
        corpus_pipeline.prepare_corpus(spark, out, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), *remaining_stages]
    )
    corpus_pipeline.main(["--data-dir", out, "--output", output_dir])

    summary = json.loads(capsys.readouterr().out)
    assert [stage["documents"] for stage in summary.values()] == [5, 4, 4, 4, 3, 3]
    assert summary["source_mixing"]["characters"] == sum(map(len, texts[1:4]))
    mixed_df = spark.read.parquet(f"{output_dir}/{summary['source_mixing']['table']}")
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "text") == list(enumerate(texts))[1:4]
    )

    make(BENCHMARK_ITEM_SCHEMA, (2, texts[1])).write.parquet(
        f"{out}/benchmark.parquet", "append"
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.prepare_corpus(spark, out, output_dir)


def test_empty_corpus_returns_no_rows(spark, make, out):
    make(DOCUMENT_SCHEMA).write.parquet(f"{out}/documents.parquet")
    make(BENCHMARK_ITEM_SCHEMA).write.parquet(f"{out}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out).collect() == []


def test_keeps_one_intact_document_per_near_duplicate_group_and_drops_fragments_before_mixing(
    spark, make, out
):
    def generate_article() -> str:
        return "\n".join(generate_text(rng, 60) for _ in range(5))

    rng = random.Random(4)
    small_group_text = generate_article()
    large_group_text = generate_article()
    cross_source_text = generate_article()
    benchmark_text = generate_text(rng, 40)
    pages = [
        ("a", f"By {generate_text(rng, 3)}\n{text}")
        for text in [small_group_text] * 6 + [large_group_text] * 600
    ]
    # Line dedup leaves only the two edited lines of each later copy, so those copies no longer resemble the first.
    lines = list(enumerate(cross_source_text.split("\n")))
    edited_copies = (
        "\n".join(
            edited(rng, line, int(line_index - copy_index in (0, 1)))
            for line_index, line in lines
        )
        for copy_index in range(4)
    )
    pages += [
        *zip("bcde", edited_copies),
        ("f", f"{benchmark_text} {generate_text(rng, 49)}"),
    ]
    docs = make(
        DOCUMENT_SCHEMA,
        *(
            (doc_id, text, "xx", source, len(text))
            for doc_id, (source, text) in enumerate(pages)
        ),
    )
    docs.write.parquet(f"{out}/documents.parquet")
    make(BENCHMARK_ITEM_SCHEMA, (1, benchmark_text)).write.parquet(
        f"{out}/benchmark.parquet"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, out))
    assert collect_sorted_tuples(docs, "doc_id", "text") == [
        (doc_id, pages[doc_id][1]) for doc_id in (0, 6, 606)
    ]


def test_stages_handle_nulls_duplicate_rows_large_text_and_column_name_collisions(
    spark, make, out
):
    make(BENCHMARK_ITEM_SCHEMA, (None, None)).write.parquet(f"{out}/benchmark.parquet")
    text = generate_text(random.Random(1), 60)
    large_text = generate_text(random.Random(2), 200_000)
    # The documents in the data directory duplicate each other but are unrelated to the DataFrame passed to the stages.
    make(
        DOCUMENT_SCHEMA, *({"doc_id": doc_id, "text": "other"} for doc_id in (2, 3))
    ).write.parquet(f"{out}/documents.parquet")
    null_row, empty_row, duplicate_row, large_row = rows = [
        (None, None),
        (1, ""),
        (2, text),
        (3, large_text),
    ]
    docs = make(
        DOCUMENT_SCHEMA, *((*row, None, None, None) for row in (*rows, duplicate_row))
    )
    docs = docs.selectExpr(
        "*", "0 as clean_text", "0 as kept", "0 as row", "0 as copy", "0 as now"
    )
    all_rows = [null_row, empty_row, duplicate_row, duplicate_row, large_row]
    non_empty_rows = [duplicate_row, duplicate_row, large_row]
    results = [
        collect_sorted_tuples(stage(spark, docs, out), "doc_id", "text")
        for _, stage in corpus_pipeline.STAGES
    ]
    assert results == [non_empty_rows, all_rows, rows, all_rows, non_empty_rows]
