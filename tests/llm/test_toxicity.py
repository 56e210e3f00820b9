import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfline.llm.documents import is_in_fold
from shelfline.llm.queries import read_corpus_table, toxicity_scores
from shelfline.llm.toxicity import (
    TOXIC_TERM_BOOST,
    MIN_COSINE_DISTANCE,
    SampleLimits,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.corpora import generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grumblesnort", "blörk", "snarfle", "dweeblet", "zonk"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return generate_toxicity_corpus(seed=8)


def generate_toxicity_corpus(seed: int) -> dict[int, str | None]:
    """Generate a synthetic corpus in which every seventh text contains a few insults."""
    rng = random.Random(seed)
    insults = {
        doc_id: rng.choices(INSULTS, k=rng.randint(2, 4) * (doc_id % 7 == 0))
        for doc_id in range(700)
    }
    synthetic_texts = {
        doc_id: f"{generate_text(rng, rng.randint(20, 200))} {' '.join(words).upper()}"
        for doc_id, words in insults.items()
    }
    return synthetic_texts | {701: None, 702: ""}


def get_toxic_words(model: ToxicityModel) -> list[str]:
    return sorted(
        word.decode() for word in model.words.filter(model.blame > 0.5).to_pylist()
    )


def test_neighbours_votes_and_scores_match_dense_tfidf_reference(
    make, documents, texts
):
    labels = make(
        LABEL_SCHEMA,
        *((doc_id, int(doc_id % 7 == 0)) for doc_id in range(500)),
        (0, 0),
        (None, 1),
        (600, None),
        (9999, 1),
    )
    model = train_toxicity_model(documents(texts), labels)
    term_counts = [Counter((text or "").lower().split()) for text in texts.values()]
    train_vocabulary = set().union(*term_counts[:500])
    toxicity_by_word = dict(
        zip(map(bytes.decode, model.words.to_pylist()), model.blame)
    )
    assert set(toxicity_by_word) == train_vocabulary and set(INSULTS) <= set(
        get_toxic_words(model)
    )

    vocabulary = sorted(set().union(*term_counts))
    counts = np.array(
        [[doc_counts[word] for word in vocabulary] for doc_counts in term_counts]
    )
    idf = 1 + np.log(
        (1 + len(texts))
        / (
            1
            + np.count_nonzero(counts, axis=0)
            * [word in train_vocabulary for word in vocabulary]
        )
    )
    boosts = [
        1 + TOXIC_TERM_BOOST * toxicity_by_word.get(word, 0) ** 2 for word in vocabulary
    ]
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf * boosts
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    cosines = dict(zip(texts, vectors @ vectors[:500].T))
    for row in collect_dicts(
        score_toxicity(documents(texts), model, evidence=15).filter("doc_id >= 500")
    ):
        doc_cosines = cosines[row["doc_id"]]
        nearest = np.argsort(-doc_cosines)[: min(15, np.count_nonzero(doc_cosines))]
        assert [example["doc_id"] for example in row["evidence"]] == nearest.tolist()
        assert [example["cosine"] for example in row["evidence"]] == pytest.approx(
            doc_cosines[nearest]
        )
        weights = doc_cosines[nearest] / (
            1 - doc_cosines[nearest] + MIN_COSINE_DISTANCE
        )
        vote = np.average(nearest % 7 == 0, weights=weights) if len(nearest) else 0
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-model.slope * vote - model.intercept))
        )
        assert abs(row["score"] - (row["doc_id"] % 7 == 0)) < 0.1 and bool(
            row["terms"]
        ) == (row["doc_id"] % 7 == 0)


def test_scores_are_calibrated_to_noisy_labels_within_sample_limits(
    make, documents, texts
):
    labels = make(
        LABEL_SCHEMA,
        *((doc_id, int(doc_id % 7 == 0 or doc_id % 10 == 1)) for doc_id in texts),
    )
    model = train_toxicity_model(
        documents(texts), labels, bounds=SampleLimits(examples=600)
    )
    scored_df = score_toxicity(documents(generate_toxicity_corpus(seed=80)), model)
    (_, avg_clean_score), (_, avg_toxic_score) = collect_sorted_tuples(
        scored_df.groupBy(col("doc_id") % 7 == 0).avg("score")
    )
    assert (
        len(model.doc_ids) == 600
        and avg_clean_score == pytest.approx(0.1, abs=0.03)
        and avg_toxic_score > 0.9
    )


def test_detects_long_tail_of_rare_insults(make, documents):
    rng = random.Random(9)
    insults = ["".join(rng.choices("bcdfgh", k=9)) for _ in range(400)]
    suffixes = {
        doc_id: " ".join(rng.sample(insults, 6 * (doc_id % 4 == 0)))
        for doc_id in range(1200)
    }
    docs = documents(
        {
            doc_id: f"{generate_text(rng, 60)} {suffix}"
            for doc_id, suffix in suffixes.items()
        }
    )
    model = train_toxicity_model(
        docs,
        make(LABEL_SCHEMA, *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000))),
    )
    flagged_df = score_toxicity(docs.filter("doc_id >= 1000"), model).filter(
        "score >= 0.5"
    )
    assert (
        len(
            {doc_id for (doc_id,) in collect_sorted_tuples(flagged_df, "doc_id")}
            ^ set(range(1000, 1200, 4))
        )
        <= 4
    )


def test_insult_prefixes_and_near_duplicates_do_not_mark_benign_words_toxic(
    make, documents, texts
):
    base_text = f"zonk weather forecast {texts[1]}"
    near_duplicates = {doc_id: f"{base_text} {doc_id}" for doc_id in range(1000, 1040)}
    labels = make(
        LABEL_SCHEMA,
        *((doc_id, int(doc_id % 7 == 0)) for doc_id in range(700)),
        (800, 0),
        *((doc_id, 1) for doc_id in near_duplicates),
    )
    model = train_toxicity_model(
        documents(texts | near_duplicates | {800: "a zonkey is an animal"}), labels
    )
    assert get_toxic_words(model) == sorted(INSULTS)


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_score_is_constant_when_a_class_is_missing(make, documents, labels, toxic):
    docs = documents({1: "zonk", 2: "kalo", 3: None})
    ((score,),) = set(
        collect_sorted_tuples(
            score_toxicity(
                docs, train_toxicity_model(docs, make(LABEL_SCHEMA, *labels))
            ),
            "score",
        )
    )
    assert math.isfinite(score) and (score >= 0.5) == toxic


@pytest.mark.parametrize("labelled", [0, 600])
def test_save_and_load_preserve_scores_and_evidence(
    spark, make, documents, texts, out, labelled
):
    docs = documents(texts)
    model = train_toxicity_model(
        docs,
        make(
            LABEL_SCHEMA,
            *((doc_id, int(doc_id % 7 == 0)) for doc_id in range(labelled)),
        ),
    )
    model.save(spark, out)
    original_df, reloaded_df = (
        score_toxicity(docs, m).orderBy("doc_id")
        for m in (model, ToxicityModel.load(spark, out))
    )
    assert reloaded_df.collect() == original_df.collect()


def test_held_out_precision_and_recall_on_larger_sample_corpus(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows_by_id = {
        row["doc_id"]: row for row in collect_dicts(toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out_labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    flagged_labels = [
        label["toxic"]
        for label in held_out_labels
        if rows_by_id[label["doc_id"]]["predicted"]
    ]
    assert sum(flagged_labels) >= 0.9 * len(flagged_labels) and sum(
        flagged_labels
    ) >= 0.9 * sum(label["toxic"] for label in held_out_labels)


def test_cross_validated_precision_and_recall_with_few_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flagged_labels = []
    for fold in range(5):
        is_held_out = is_in_fold(5, fold)
        scored_df = score_toxicity(
            docs.filter(is_held_out),
            train_toxicity_model(docs, labels.filter(~is_held_out)),
        )
        flagged_labels += [
            toxic
            for (toxic,) in collect_sorted_tuples(
                scored_df.filter("score >= 0.5").join(labels, "doc_id"), "toxic"
            )
        ]
    assert (
        sum(flagged_labels) >= 0.9 * len(flagged_labels)
        and sum(flagged_labels) >= 0.85 * labels.filter("toxic = 1").count()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, out):
    flipped_label = when(is_in_fold(5, 0), 1 - col("toxic")).otherwise(col("toxic"))
    read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{out}/labels.parquet")
    read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    ).write.parquet(f"{out}/documents.parquet")
    assert collect_sorted_tuples(toxicity_scores(spark, out)) == collect_sorted_tuples(
        toxicity_scores(spark, sample_dir)
    )
