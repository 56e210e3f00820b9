import random

import pytest
from pyspark.sql.functions import array, col, rand, struct

from shelfline.llm import documents as findings
from shelfline.llm import (
    line_dedup,
    near_duplicates,
    quality,
    side_files,
    substring_dedup,
)
from shelfline.llm.documents import row_key, split_by_membership, join_sparse_results
from shelfline.scaling.workspace import materialize
from tests.building import get_physical_plan, settings
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text


@pytest.fixture
def beyond_the_filter(monkeypatch):
    monkeypatch.setattr(findings, "MAX_FILTER_KEYS", -1)
    monkeypatch.setattr(side_files, "BLOCK_ROWS", 64)


@pytest.fixture
def stored(spark, out):
    """Parquet data with many row groups, null IDs and texts, and colliding column names. One document fills a third of the rows."""
    id_expr = "if(id % 3 = 0, 0, id)"
    columns = (
        f"nullif({id_expr}, 1) as doc_id",
        f"string(nullif({id_expr}, 2)) as text",
        "id as place",
        "id as value",
    )
    df = spark.range(0, 900, numPartitions=2).selectExpr(
        *columns, "id as block", "'own' as _metadata"
    )
    df.write.option("parquet.block.size", 1024).parquet(f"{out} with spaces")
    return spark.read.parquet(f"{out} with spaces")


def build_even_id_spans(docs):
    spans = array(struct(col("doc_id").alias("start"))).alias("spans")
    return materialize(
        docs.filter("doc_id % 2 = 0").select(row_key(), spans).distinct()
    )


def attach_spans(docs, spans_df):
    return join_sparse_results(
        docs, row_key(), spans_df, lambda result: {"start": result["spans"][0]["start"]}
    )


def test_results_above_filter_limit_join_to_file_backed_documents_without_shuffle(
    spark, stored, beyond_the_filter, at_scale
):
    docs = stored.filter("place between 1 and 777")
    joined_df = attach_spans(docs, build_even_id_spans(stored))
    assert joined_df.columns == [*docs.columns, "start"]
    assert (
        "Exchange" not in get_physical_plan(joined_df)
        and get_physical_plan(joined_df).count("FileScan") == 1
    )
    expected = [
        (position, 0 if position % 3 == 0 else None if position % 2 else position)
        for position in range(1, 778)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert collect_sorted_tuples(joined_df, "place", "start") == expected


def test_documents_without_file_positions_get_same_results(stored, beyond_the_filter):
    spans_df = build_even_id_spans(stored)
    dfs_without_positions = [
        stored.distinct(),
        stored.union(stored),
        stored.filter(rand() < 0.5),
        stored.sparkSession.range(3),
    ]
    assert not any(map(side_files.has_places, dfs_without_positions))
    shuffled_rows, file_backed_rows = (
        collect_sorted_tuples(attach_spans(docs, spans_df), "place", "start")
        for docs in (dfs_without_positions[0], stored)
    )
    assert shuffled_rows == file_backed_rows


def test_split_by_membership_is_exact_for_file_backed_documents(
    stored, beyond_the_filter
):
    spans_df = build_even_id_spans(stored)
    candidates_df, unmatched_df = split_by_membership(
        stored.withColumn("row", row_key()), spans_df.union(spans_df), "row"
    )
    expected = {
        (position,) for position in range(900) if position % 3 == 0 or position % 2 == 0
    }
    assert collect_sorted_tuples(candidates_df, "place") == sorted(
        expected
    ) and unmatched_df.count() == 900 - len(expected)


def test_join_handles_empty_results_and_empty_documents(stored, beyond_the_filter):
    empty_df = stored.filter("place < 0")
    assert (
        attach_spans(stored, build_even_id_spans(empty_df))
        .filter("start is null")
        .count()
        == 900
    )
    assert attach_spans(empty_df, build_even_id_spans(stored)).collect() == []


@pytest.mark.parametrize(
    "operator",
    [
        quality.apply_quality_rules,
        substring_dedup.remove_repeated_substrings,
        line_dedup.remove_repeated_lines,
        near_duplicates.drop_near_duplicates,
    ],
)
def test_operator_returns_same_rows_below_and_above_filter_limit(
    make, request, operator
):
    rng = random.Random(1)
    footer = generate_text(rng, 60)
    texts = [
        None,
        "",
        footer,
        footer,
        *(f"{generate_text(rng, 80)}\n{footer * (i % 2)}" for i in range(16)),
    ]
    docs = materialize(
        make(
            DOCUMENT_SCHEMA,
            *({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
        )
    )
    rows_below_limit = sorted(operator(docs).collect())
    assert [
        row.asDict().get("clean_text", row.text) for row in rows_below_limit
    ] != texts
    request.getfixturevalue("beyond_the_filter")
    assert sorted(operator(docs).collect()) == rows_below_limit
