import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shelfline.llm import language_id
from shelfline.llm.documents import is_in_fold
from shelfline.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    train_language_identifier,
)
from shelfline.llm.queries import predicted_languages, read_corpus_table
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import generate_text

LABELLED_TEXT_SCHEMA = "lang string, text string"
# Synthetic languages labelled with real language codes. Related languages differ by only one syllable.
SYLLABLES = {
    "es": "la ri mo ta ne ñu",
    "pt": "la ri mo ta ne ão",
    "it": "la ri mo ta ne zzi",
    "da": "sk or en ig et ø",
    "sv": "sk or en ig et ä",
    "el": "κα λο με ρα",
}


def examples(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, 25, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


def test_pairwise_svms_distinguish_related_languages(make):
    training = make(
        LABELLED_TEXT_SCHEMA, *examples(1, 60), (None, "skor"), ("xx", "42")
    )
    identifier = train_language_identifier(training, max_examples=40)
    assert identifier.families == [("da", "sv"), ("el",), ("es", "it", "pt")]
    assert len(identifier.machines) == 3 + 1 + 3

    misleading_prefix_row = ("el", "skor " * 200 + "καλο μερα " * 5000)
    test_docs = make(
        LABELLED_TEXT_SCHEMA,
        *((lang, text.upper()) for lang, text in examples(2, 30)),
        misleading_prefix_row,
    )
    predictions = collect_dicts(identify_languages(test_docs, identifier))
    assert all(
        row["lang_pred"] == row["lang"] and 0.25 < row["score"] <= 1
        for row in predictions
    )

    non_alphabetic_docs = make(
        LABELLED_TEXT_SCHEMA, *(("es", text) for text in (None, "", "12 ²³ 😀 ?"))
    )
    assert (
        collect_sorted_tuples(
            identify_languages(non_alphabetic_docs, identifier), "lang_pred", "score"
        )
        == [("und", 0.0)] * 3
    )


def build_dense_features(texts: list[str]) -> np.ndarray:
    """Return a dense feature vector for each text, ending in a constant bias feature of 1."""
    sparse = language_id._build_ngram_vectors(pa.array(texts))
    dense = np.zeros((len(texts), 2**16 + 1))
    dense[sparse.rows, sparse.columns], dense[:, -1] = sparse.values, 1
    return dense


def fit_exact_svm(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the squared hinge loss by solving for the active set (examples within the margin) until it converges."""
    active_mask = np.ones(len(labels), bool)
    while True:
        support_vectors = vectors[active_mask]
        weights = (
            np.linalg.solve(
                support_vectors @ support_vectors.T
                + np.eye(len(support_vectors)) / (2 * language_id._SVM_PENALTY),
                labels[active_mask],
            )
            @ support_vectors
        )
        if (active_mask == (active_mask := labels * (vectors @ weights) < 1)).all():
            return weights


def test_svm_margins_and_voting_match_dense_reference(make):
    training = examples(3, 8)
    texts = [
        generate_text(random.Random(n), 4, " ".join(SYLLABLES.values()))
        for n in range(80)
    ]
    identifier = train_language_identifier(make(LABELLED_TEXT_SCHEMA, *training))
    test_features = build_dense_features(texts)
    for (positive, negative), weights in identifier.machines.items():
        labels, train_texts = zip(
            *(
                (1 if lang in positive else -1, text)
                for lang, text in training
                if lang in positive + negative
            )
        )
        assert test_features @ weights == pytest.approx(
            test_features
            @ fit_exact_svm(build_dense_features(train_texts), np.array(labels)),
            abs=0.2,
        )

    def predict(vector: np.ndarray) -> str:
        margins = {
            class_pair: vector @ weights
            for class_pair, weights in identifier.machines.items()
        }
        _, family = max(
            (margin, positive)
            for (positive, _), margin in margins.items()
            if positive in identifier.families
        )
        margins |= {
            (negative, positive): -margin
            for (positive, negative), margin in margins.items()
        }
        pairwise_margins = {
            lang: [margins[(lang,), (other,)] for other in family if other != lang]
            for lang in family
        }
        return max(
            family,
            key=lambda lang: (
                sum(margin > 0 for margin in pairwise_margins[lang]),
                min(pairwise_margins[lang], default=0),
            ),
        )

    predicted = identify_languages(
        make(LABELLED_TEXT_SCHEMA, *((None, text) for text in texts)), identifier
    )
    assert collect_sorted_tuples(predicted, "text", "lang_pred") == sorted(
        zip(texts, map(predict, test_features))
    )


def test_learns_hundreds_of_languages(make):
    docs = make(
        LABELLED_TEXT_SCHEMA,
        *((f"x{i}", f"{chr(0x4E00 + 67 * i) * 3} " * 3) for i in range(300)),
    )
    assert (
        identify_languages(docs, train_language_identifier(docs))
        .filter("lang_pred = lang")
        .count()
        == 300
    )


def test_training_on_one_or_zero_languages(make):
    docs = make(LABELLED_TEXT_SCHEMA, ("sv", "skor"), (None, "漢字"))
    for training, expected in (
        (docs, ("sv", 1.0)),
        (docs.filter("lang IS NULL"), ("und", 0.0)),
    ):
        predicted = identify_languages(docs, train_language_identifier(training))
        assert collect_sorted_tuples(predicted, "lang_pred", "score") == [expected] * 2


@pytest.mark.parametrize("count", [0, 10])
def test_save_and_load_preserves_predictions(spark, make, out, count):
    identifier = train_language_identifier(
        make(LABELLED_TEXT_SCHEMA, *examples(1, count))
    )
    test_docs = make(LABELLED_TEXT_SCHEMA, *examples(2, 5))
    identifier.save(spark, out)
    loaded = LanguageIdentifier.load(spark, out)
    assert collect_sorted_tuples(
        identify_languages(test_docs, loaded)
    ) == collect_sorted_tuples(identify_languages(test_docs, identifier))


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_documents, out):
    rows = collect_dicts(predicted_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == sample_documents[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(sample_documents) and sum(is_correct) >= 0.98 * len(
        is_correct
    )

    masked_lang = when(is_in_fold(4, 2), "xx").otherwise(col("lang"))
    docs = read_corpus_table(spark, sample_dir, "documents")
    docs.withColumn("lang", masked_lang).write.parquet(f"{out}/documents.parquet")
    assert collect_sorted_tuples(predicted_languages(spark, out)) == sorted(
        tuple(row.values()) for row in rows
    )
