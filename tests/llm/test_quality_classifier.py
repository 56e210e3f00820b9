import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, octet_length, when

from shelfline.llm.byte_network import (
    CHUNK_BYTES,
    LEAKY_RELU_SLOPE,
    OVERLAP_BYTES,
    PADDING_TOKEN,
    TYPICAL_MAX_ACTIVATION,
    Network,
)
from shelfline.llm.documents import is_in_fold
from shelfline.llm.examples import take_within_budget
from shelfline.llm.quality_classifier import (
    QualityClassifier,
    TrainingConfig,
    score_quality,
    train_quality_classifier,
)
from shelfline.llm.queries import quality_scores, read_corpus_table
from shelfline.llm.texts import Texts
from tests.comparing import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def network() -> Network:
    rng = np.random.default_rng(3)
    return Network(
        *(
            rng.standard_normal(layer.shape) / 2
            for layer in Network.initial(rng, 3, 4, 5, 6)
        )
    )


def compute_reference_logit(network: Network, text: str | None) -> float:
    padding = [PADDING_TOKEN] * OVERLAP_BYTES
    kernel_size = network.filters.shape[1]
    tokens = [*padding, *(text or "").encode(), *padding]
    tokens += [PADDING_TOKEN] * (CHUNK_BYTES - len(tokens))
    last_start = len(tokens) - CHUNK_BYTES
    activations = []
    for start in (*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start):
        chunk = network.embedding[tokens[start : start + CHUNK_BYTES]]
        conv_outputs = [
            (network.filters * chunk[i : i + kernel_size]).sum(axis=(1, 2))
            for i in range(CHUNK_BYTES - kernel_size + 1)
        ]
        pre_activations = (
            np.max(conv_outputs, axis=0) - TYPICAL_MAX_ACTIVATION
        ) @ network.hidden + network.hidden_bias
        activations.append(
            np.where(
                pre_activations > 0, pre_activations, LEAKY_RELU_SLOPE * pre_activations
            )
        )
    return (
        np.append(np.mean(activations, axis=0), np.max(activations, axis=0))
        @ network.output
        + network.output_bias[0]
    )


def test_scores_match_reference_forward_pass(documents, network):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, 200, "a bc def")[:size]
            for size in (127, 128, 129, 240, 241, 700)
        ),
    ]
    scores = collect_sorted_tuples(
        score_quality(documents(dict(enumerate(texts))), QualityClassifier(network)),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [1 / (1 + np.exp(-compute_reference_logit(network, t))) for t in texts]
    )


def test_gradient_matches_finite_differences(network):
    texts = Texts.of(
        pa.array([generate_text(random.Random(2), 90), "short", None, "abcdefg " * 60])
    )
    labels = np.array([1, 0, 1, 0])
    rng = np.random.default_rng(4)

    def compute_loss(**overrides: np.ndarray) -> float:
        logits = network._replace(**overrides).logits(texts)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, layer, gradient in zip(
        network._fields, network, network.gradient(texts, labels)
    ):
        step = 1e-7 * rng.standard_normal(layer.shape)
        central_difference = (
            compute_loss(**{name: layer + step}) - compute_loss(**{name: layer - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-4, abs=0
        )


def inject_noise(text: str, position: int) -> str:
    return f"{text[:position]}$$$#{text[position:]}"


def generate_half_noisy_texts(rng: random.Random) -> dict[int, str]:
    """Generate synthetic texts, injecting one noise sequence into each text with an even ID."""
    texts = {doc_id: generate_text(rng, rng.randint(10, 400)) for doc_id in range(120)}
    return texts | {
        doc_id: inject_noise(texts[doc_id], rng.randrange(len(texts[doc_id])))
        for doc_id in range(0, 120, 2)
    }


def test_random_restarts_recover_from_poor_initialization(make, documents):
    train_texts, held_out_texts = (
        generate_half_noisy_texts(random.Random(seed)) for seed in (5, 6)
    )
    docs = documents(train_texts)
    labels = make(LABEL_SCHEMA, *((doc_id, doc_id % 2) for doc_id in train_texts))

    def compute_accuracy(starts: int) -> float:
        network = train_quality_classifier(
            docs, labels, TrainingConfig(seed=1, starts=starts)
        ).network
        return np.mean(
            (network.logits(Texts.of(pa.array(held_out_texts.values()))) > 0)
            == np.array(list(held_out_texts)) % 2
        )

    assert compute_accuracy(starts=1) < 0.7 and compute_accuracy(starts=3) == 1


def test_saved_classifier_detects_noise_anywhere_in_long_text(
    spark, make, documents, out
):
    rng = random.Random(5)
    texts = generate_half_noisy_texts(rng)
    labels = make(
        LABEL_SCHEMA,
        *((doc_id, doc_id % 2) for doc_id in texts),
        (1, 0),
        (None, 1),
        (2, None),
        (999, 0),
    )
    train_quality_classifier(documents(texts), labels).save(spark, out)

    long_text = generate_text(rng, 5000)
    held_out_df = documents(
        dict(
            enumerate(
                [
                    long_text,
                    *(
                        inject_noise(long_text, position)
                        for position in (0, 126, 20_000, len(long_text))
                    ),
                ]
            )
        )
    )
    scores = collect_sorted_tuples(
        score_quality(held_out_df, QualityClassifier.load(spark, out)),
        "doc_id",
        "score",
    )
    assert [round(score) for _, score in scores] == [1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(1, 0)], 1 / 3), ([(1, 1), (2, 1), (3, 1)], 3 / 4)],
)
def test_score_is_constant_when_a_class_is_missing(make, documents, labels, score):
    docs = documents({1: "one", 2: "", 3: None})
    classifier = train_quality_classifier(
        docs.union(docs), make(LABEL_SCHEMA, *labels), TrainingConfig(max_examples=2)
    )
    assert (
        collect_sorted_tuples(score_quality(docs, classifier), "score")
        == [(pytest.approx(score),)] * 3
    )


def test_sample_fits_byte_budget_without_truncating_texts(documents):
    docs = documents({doc_id: "x" * 10 for doc_id in range(50)} | {50: "x" * 1000})
    sample_df = take_within_budget(docs, octet_length("text"), budget=205, limit=100)
    assert collect_sorted_tuples(sample_df, "place", "text") == [
        (rank, "x" * 10) for rank in range(1, 21)
    ]


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, out):
    scored_rows = collect_sorted_tuples(quality_scores(spark, sample_dir))
    assert all(
        row[1::2] == (zlib.crc32(b"%d" % row[0]) % 5 == 0, row[2] >= 0.3)
        for row in scored_rows
    )
    predictions = {
        doc_id: label for doc_id, held_out, _, label in scored_rows if held_out
    }
    for quality in (0, 1):
        class_doc_ids = [
            row["doc_id"]
            for row in read_table_rows(sample_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in class_doc_ids
                    if doc_id in predictions
                ]
            )
            >= 0.9
        )

    flipped_label = when(is_in_fold(5, 0), 1 - col("quality")).otherwise(col("quality"))
    read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{out}/labels.parquet")
    read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    ).write.parquet(f"{out}/documents.parquet")
    assert [
        row[2] for row in collect_sorted_tuples(quality_scores(spark, out))
    ] == pytest.approx([row[2] for row in scored_rows], 1e-4)
