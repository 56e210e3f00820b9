"""Quality scoring with a byte-level convolutional network, which is tokenizer-free and language-agnostic.

Networks are trained in Spark tasks, from several random initializations, on a bounded sample of untruncated labelled
texts. The best one has only a few thousand weights, so it is serialized with the UDF, and scoring needs no shuffle.
"""

import functools
import itertools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, octet_length, sequence

from shelfline.llm import tasks
from shelfline.llm.arrays import sigmoid
from shelfline.llm.byte_network import CHUNK_BYTES, Network
from shelfline.llm.examples import sample_labels, take_within_budget
from shelfline.llm.model_files import read_model, write_model
from shelfline.llm.texts import Texts
from shelfline.scaling.executors import ship_library
from shelfline.scaling.workspace import materialize, staging_folder

# Adam's decay rates for the first and second moment estimates (Kingma and Ba, 2015).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
_FIT_RESULT_SCHEMA = "seed long, loss double, layers array<binary>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, network architecture and training hyperparameters.

    The sample is capped at `max_examples` texts and `max_bytes` of text, since each training task holds it in memory.
    Training stops after `steps` batches or `epochs` passes over the sample, whichever comes first.

    A filter learns only from the bytes that activate it most, so a poor initialization can miss a rare feature and end
    with a higher loss. To mitigate this, `starts` networks are trained with consecutive seeds beginning at `seed`, and
    the one with the lowest loss is selected.
    """

    max_examples: int = 10_000
    max_bytes: int = 64_000_000
    channels: int = 8
    width: int = 5
    filters: int = 32
    units: int = 16
    steps: int = 600
    epochs: int = 30
    batch_size: int = 16
    learning_rate: float = 0.02
    seed: int = 0
    starts: int = 3

    def __post_init__(self) -> None:
        if self.starts < 1:
            raise ValueError("starts must be at least 1")

    def initial_network(self) -> Network:
        """Return an untrained network initialized from `seed`."""
        return Network.initial(
            np.random.default_rng(self.seed),
            self.channels,
            self.width,
            self.filters,
            self.units,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier."""

    network: Network

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a single file."""
        write_model(spark, path, {}, **self.network._asdict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved classifier. Its scores are identical to those of the original."""
        return cls(Network(**read_model(spark, path)[1]))


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train a classifier on the `docs` that have `labels` (doc_id, quality 0 or 1), using only their text as input.

    Labels with a null id, a null value or no matching document are ignored. Conflicting labels resolve to 1, and
    duplicate rows count once. Examples are sampled by a hash of their id and never truncated, so reruns are
    deterministic. Unless both classes are present, the model predicts the smoothed positive rate for every text,
    which is 0.5 when there are no examples.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with staging_folder(spark) as staging:
        sampled_labels = sample_labels(labels, "quality", config.max_examples, staging)
        examples = materialize(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct(),
            staging,
        )
        sample = take_within_budget(
            examples, octet_length("text"), config.max_bytes, config.max_examples
        )
        seeds = explode(
            sequence(lit(config.seed), lit(config.seed + config.starts - 1))
        ).alias("seed")
        by_seed = sample.select(
            seeds, "place", "label", col("text").cast("binary")
        ).groupBy("seed")
        fit_results = by_seed.applyInArrow(
            lambda rows: _fit(rows, config), _FIT_RESULT_SCHEMA
        ).collect()
    initial_network = config.initial_network()
    if not fit_results:
        return QualityClassifier(initial_network)
    best = min(fit_results, key=lambda result: (result.loss, result.seed))
    layers = (
        np.frombuffer(weights, np.float32).reshape(layer.shape)
        for weights, layer in zip(best.layers, initial_network)
    )
    return QualityClassifier(Network(*layers))


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or replace `score`, the probability that the text is high quality. Other columns are unchanged.

    The score depends only on the text, which is never truncated. A null text is scored as an empty string.
    """
    score_fn = functools.partial(_score_batch, network=classifier.network)
    score_udf = tasks.make_chunked_udf(
        docs.sparkSession, score_fn, "score double", sizes=_padded_lengths
    )
    return docs.withColumn("score", score_udf(col("text").cast("binary"))["score"])


def fit_network(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Network:
    """Minimize cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
    network = config.initial_network()
    n_positive = int(labels.sum())
    network.output_bias[:] = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
    if n_positive in (0, len(labels)):
        return network
    batches_per_epoch = math.ceil(len(labels) / config.batch_size)
    rng = np.random.default_rng(config.seed)
    epochs = (
        np.array_split(rng.permutation(len(labels)), batches_per_epoch)
        for _ in range(config.epochs)
    )
    batches = list(
        itertools.islice(itertools.chain.from_iterable(epochs), config.steps)
    )
    first_moments, second_moments = (
        [np.zeros(layer.shape) for layer in network] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        step_size = config.learning_rate * (1 - (step - 1) / len(batches))
        step_size *= math.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        gradients = network.gradient(Texts.of(texts.take(batch)), labels[batch])
        for layer, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _fit(sample: pa.Table, config: TrainingConfig) -> pa.Table:
    sample, seed = sample.sort_by("place"), sample["seed"][0].as_py()
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    network = fit_network(texts, labels, replace(config, seed=seed))
    chunk_slices = tasks.slice_by_size(_padded_lengths(texts), tasks.CHUNK_BYTES)
    logits = np.concatenate(
        [network.logits(Texts.of(texts[chunk_slice])) for chunk_slice in chunk_slices]
    )
    loss = np.mean(np.logaddexp(0, np.where(labels, -logits, logits)))
    return pa.table(
        {
            "seed": [seed],
            "loss": [loss],
            "layers": [[layer.tobytes() for layer in network]],
        }
    )


def _padded_lengths(texts: pa.Array) -> np.ndarray:
    return np.maximum(tasks.byte_lengths(texts), CHUNK_BYTES)


def _score_batch(texts: pa.Array, network: Network) -> tasks.Columns:
    return {"score": sigmoid(network.logits(Texts.of(texts)))}
