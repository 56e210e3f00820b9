"""Run every document operator on an empty table and on a table of malformed and edge-case rows."""

import random

import pytest
from pyspark.sql.functions import col, lit

from shelfline.llm import (
    decontamination,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
)
from shelfline.llm.quality import apply_quality_rules
from shelfline.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality_classifier,
)
from shelfline.llm.substring_dedup import remove_repeated_substrings
from shelfline.llm.toxicity import score_toxicity, train_toxicity_model
from shelfline.scaling.workspace import new_temp_path
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text


def decontaminate(docs):
    return decontamination.decontaminate(
        docs, docs.withColumn("item_id", col("doc_id"))
    )


def identify_languages(docs):
    return language_id.identify_languages(
        docs, language_id.train_language_identifier(docs)
    )


def plan_mix(docs):
    return mixing.plan_mix(docs, mixing.round_robin_weights(1, 2))


def judge_toxicity(docs):
    return score_toxicity(
        docs, train_toxicity_model(docs, docs.withColumn("toxic", col("doc_id") % 2))
    )


def judge_quality(docs):
    labels = docs.withColumn("quality", col("doc_id") % 2)
    return score_quality(
        docs, train_quality_classifier(docs, labels, TrainingConfig(epochs=2))
    )


def score_by_language_model(docs):
    model = language_model.train_language_model(
        docs, new_temp_path(docs.sparkSession, "model")
    )
    return language_model.score_documents(docs, model)


OPERATORS = [
    decontaminate,
    near_duplicates.find_near_duplicates,
    remove_repeated_substrings,
    apply_quality_rules,
    identify_languages,
    plan_mix,
    judge_toxicity,
    judge_quality,
    score_by_language_model,
    line_dedup.remove_repeated_lines,
]
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "count",
    "lines",
    "line",
    "size",
    "host",
    "draw",
    "copies",
    "SCORE",
    "kept",
    "spans",
    "a.b",
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table_returns_no_rows(make, operator):
    assert operator(make(DOCUMENT_SCHEMA)).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_rows_with_nulls_duplicates_large_text_and_conflicting_columns(
    make, operator
):
    large_text = generate_text(random.Random(1), 250_000)
    rows = [(1, "one two", "en", "a", 7)] * 2 + [(1, "eins", "de", None, None)]
    rows += [(2, large_text, None, "a", 0), (3, "", "en", "", 0)]
    docs = make(DOCUMENT_SCHEMA, *rows, (None,) * 5, (None, "one two", "en", "a", 7))
    # The invalid UTF-8 is synthetic test data.
    invalid_utf8_docs = make(DOCUMENT_SCHEMA, (4, None, "de", "a", 5)).withColumn(
        "text", lit(b"zwei \xff").cast("string")
    )
    result = operator(
        docs.union(invalid_utf8_docs).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
        )
    )
    assert len(result.toArrow()) == 8 and len(
        {name.lower() for name in result.columns}
    ) == len(result.columns)
    if "text" in result.columns:
        assert result.select("row", "key", "`a.b`").distinct().collect() == [
            ("mine",) * 3
        ]
