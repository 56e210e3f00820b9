"""Toxicity scoring with a weighted k-nearest-neighbour classifier that returns its neighbours as evidence.

Texts are represented as TF-IDF vectors over all their words, with document frequencies from the full corpus. Toxicity
depends on only a few words, so plain cosine similarity would match on topic instead. Terms associated with toxic
labels are therefore boosted, and no term is weighted below its IDF. Every task holds a size-limited sample of labelled
examples in a block-max index for exact nearest-neighbour search, so scoring requires no shuffle.
"""

import functools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, make_valid_utf8, octet_length

from shelfline.llm import tasks
from shelfline.llm.arrays import (
    SparseRows,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    sigmoid,
)
from shelfline.llm.block_max import BlockMaxIndex
from shelfline.llm.documents import with_struct_fields
from shelfline.llm.examples import sample_labels, take_within_budget
from shelfline.llm.model_files import read_model, write_model
from shelfline.llm.texts import Texts
from shelfline.llm.toxic_terms import is_first_occurrence, blame, count_words
from shelfline.scaling.workspace import materialize, staging_folder

# A term's IDF is multiplied by 1 + TOXIC_TERM_BOOST * P(abusive)^2. Squaring keeps the boost small for weak evidence.
TOXIC_TERM_BOOST = 30
# Keeps the vote weight finite for an exact match.
MIN_COSINE_DISTANCE = 0.05

_RESULT_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>"
_TERM_ATTRIBUTION_THRESHOLD = 0.5
_CHUNK_BYTES = 3 * tasks.CHUNK_BYTES


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and text size of the training sample. Each task needs ten times that text size in memory."""

    examples: int = 20_000
    text_bytes: int = 12_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A k-nearest-neighbour toxicity classifier.

    `words` is the vocabulary, `blame` is each term's probability of being abusive, and `counts` is the document-term
    matrix of the training examples. `idf` has one entry per term, plus one for out-of-vocabulary terms, which get the
    maximum IDF. A vote v in [0, 1] is calibrated to the probability 1 / (1 + exp(-(slope * v + intercept))).
    """

    words: pa.Array
    idf: np.ndarray
    blame: np.ndarray
    counts: SparseRows
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vectors(self, term_counts: SparseRows) -> SparseRows:
        """Return L2-normalized vectors of (1 + ln count) * idf * boost."""
        weights = self.idf * (1 + TOXIC_TERM_BOOST * np.append(self.blame, 0) ** 2)
        return term_counts.with_unit_length(
            (1 + np.log(term_counts.values)) * weights[term_counts.columns]
        )

    @functools.cached_property
    def index(self) -> BlockMaxIndex:
        """The nearest-neighbour index of the training examples, built once per worker."""
        return BlockMaxIndex(self.vectors(self.counts), len(self.idf))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file. It includes the examples' IDs and term counts, but not their texts."""
        params = {
            "neighbours": self.neighbours,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        arrays = {
            name: getattr(self, name) for name in ("idf", "blame", "doc_ids", "toxic")
        }
        vocabulary = Texts.of(self.words)
        write_model(
            spark,
            path,
            params,
            **arrays,
            **vars(self.counts),
            letters=vocabulary.data,
            word_offsets=vocabulary.offsets,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model. Its scores are identical to those of the original."""
        params, arrays = read_model(spark, path)
        term_counts = SparseRows(
            *(arrays.pop(name) for name in ("offsets", "columns", "values"))
        )
        vocabulary = Texts(arrays.pop("letters"), arrays.pop("word_offsets")).to_arrow()
        return cls(vocabulary, counts=term_counts, **arrays, **params)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    bounds: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train a toxicity model from `labels` (doc_id, toxic as 0 or 1) for a subset of `docs`.

    Labels with a null ID, a null value or no matching document are ignored. Conflicting labels resolve to toxic. If
    the labelled data exceeds `bounds`, whole examples are sampled by a hash of their ID. Duplicate texts are merged
    into one example with their minimum ID and mean label. Votes are calibrated by Platt scaling on leave-one-out
    predictions.
    """
    texts_df = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    with staging_folder(docs.sparkSession) as staging:
        grouped_by_text = texts_df.join(
            sample_labels(labels, "toxic", bounds.examples, staging), "doc_id"
        ).groupBy("text")
        examples_df = grouped_by_text.agg(
            F.min("doc_id").cast("long").alias("doc_id"), avg("label").alias("toxic")
        )
        examples_df = materialize(examples_df, staging)
        sample = take_within_budget(
            examples_df, octet_length("text"), bounds.text_bytes, bounds.examples
        )
        sample = sample.toArrow().sort_by("place")
    vocabulary, term_counts = _build_vocabulary(_split_into_chunks(sample))
    return _fit(
        vocabulary,
        _compute_idf(texts_df, vocabulary),
        term_counts,
        sample,
        num_neighbours,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, evidence: int = 3
) -> DataFrame:
    """Score each document for toxicity, based only on its own text. Adds these columns:

    - `score`: the probability that the text as a whole is toxic.
    - `terms`: the words in the text that are most likely to be abusive.
    - `evidence`: up to `evidence` nearest examples, each with its ID, cosine similarity and mean label (`toxic_share`).

    Ties between neighbours are broken by the model's fixed example order. Texts that are null, empty or share no terms
    with any example have no neighbours and a vote of zero. If the training data has only one class, all texts get the
    same score. Existing columns with these three names are overwritten, and all others are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = tasks.make_chunked_udf(
        docs.sparkSession,
        lambda texts: _score_batch(texts, broadcast_model.value, evidence),
        _RESULT_SCHEMA,
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, score_udf(make_valid_utf8("text")))


def _split_into_chunks(sample: pa.Table) -> list[pa.Array]:
    texts = sample["text"].combine_chunks()
    return [
        texts[chunk_slice]
        for chunk_slice in tasks.slice_by_size(
            tasks.byte_lengths(texts), tasks.CHUNK_BYTES
        )
    ] or [texts]


def _build_vocabulary(chunks: list[pa.Array]) -> tuple[pa.Array, SparseRows]:
    """Return the combined vocabulary and document-term count matrix for all chunks."""
    chunk_results = [count_words(texts) for texts in chunks]
    vocabulary = pc.unique(
        pa.concat_arrays([chunk_vocabulary for _, chunk_vocabulary in chunk_results])
    )
    matrices = [_remap_to_vocabulary(*result, vocabulary) for result in chunk_results]
    fields = zip(
        *(
            (np.diff(matrix.offsets), matrix.columns, matrix.values)
            for matrix in matrices
        )
    )
    lengths, columns, counts = map(np.concatenate, fields)
    return vocabulary, SparseRows(
        lengths_to_offsets(lengths), columns, counts.astype(np.int32)
    )


def _remap_to_vocabulary(
    term_counts: SparseRows, chunk_vocabulary: pa.Array, vocabulary: pa.Array
) -> SparseRows:
    """Remap column indices to `vocabulary`. Unknown terms remain separate entries in column `len(vocabulary)`."""
    return replace(
        term_counts,
        columns=pc.index_in(chunk_vocabulary, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()[term_counts.columns],
    )


def _compute_idf(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    broadcast_vocabulary = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_doc_freqs(batch: pa.RecordBatch) -> tasks.Columns:
        """Count the documents containing each term. The out-of-vocabulary column holds the total document count."""
        known_terms = broadcast_vocabulary.value
        doc_counts = np.bincount(
            _remap_to_vocabulary(*count_words(batch["text"]), known_terms).columns,
            minlength=len(known_terms) + 1,
        )
        doc_counts[-1] = len(batch)
        return {
            "column": np.flatnonzero(doc_counts),
            "texts": doc_counts[doc_counts > 0],
        }

    partial_counts_df = tasks.map_texts(
        texts_df.select("text"), count_doc_freqs, "column int, texts long", _CHUNK_BYTES
    )
    term_ids, doc_counts = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("column").sum("texts").toArrow().columns
    )
    doc_freqs = np.bincount(term_ids, doc_counts, len(vocabulary) + 1)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 0)))


def _fit(
    vocabulary: pa.Array,
    idf: np.ndarray,
    term_counts: SparseRows,
    sample: pa.Table,
    num_neighbours: int,
) -> ToxicityModel:
    """Fit the model. Sorting examples by label and most frequent term clusters each language in a few index blocks."""
    doc_ids, labels = (sample[name].to_numpy() for name in ("doc_id", "toxic"))
    top_term_keys = np.zeros(len(term_counts), np.int64)
    np.maximum.at(
        top_term_keys,
        term_counts.rows,
        term_counts.values.astype(np.int64) << 32 | term_counts.columns,
    )
    order = np.lexsort((doc_ids, top_term_keys.astype(np.int32), labels))
    # Exclude near-duplicates so that copies of one toxic text don't make all of its words look abusive.
    unique_rows = np.flatnonzero(is_first_occurrence(_split_into_chunks(sample)))
    term_toxicity = blame(
        vocabulary, term_counts.take(unique_rows), labels[unique_rows]
    )
    return _calibrate(
        ToxicityModel(
            vocabulary,
            idf,
            term_toxicity,
            term_counts.take(order),
            doc_ids[order],
            labels[order],
            num_neighbours,
        )
    )


def _compute_weighted_votes(similarities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the mean neighbour label, weighted by cosine similarity divided by smoothed cosine distance."""
    weights = similarities / (1 - similarities + MIN_COSINE_DISTANCE)
    return (weights * labels).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-300)


def _calibrate(model: ToxicityModel) -> ToxicityModel:
    """Fit the calibration sigmoid with Newton's method, using the smoothed targets from Platt (1999)."""
    num_toxic = model.toxic.sum()
    num_clean = (1 - model.toxic).sum()
    baseline_model = replace(
        model, intercept=math.log((num_toxic + 1) / (num_clean + 2))
    )
    if not (num_toxic and num_clean):
        return baseline_model
    neighbour_rows, similarities = model.index.nearest(
        model.vectors(model.counts), model.neighbours + 1
    )
    votes = _compute_weighted_votes(
        similarities * (neighbour_rows != np.arange(len(neighbour_rows))[:, None]),
        model.toxic[neighbour_rows],
    )
    targets = model.toxic * (num_toxic + 1) / (num_toxic + 2) + (1 - model.toxic) / (
        num_clean + 2
    )

    features = np.column_stack((votes, np.ones(len(votes))))
    coefficients = np.zeros(2)
    for _ in range(100):
        predictions = sigmoid(features @ coefficients)
        hessian = (features.T * (predictions * (1 - predictions))) @ features + np.eye(
            2
        )
        coefficients += np.linalg.solve(hessian, features.T @ (targets - predictions))
    return (
        replace(model, slope=coefficients[0], intercept=coefficients[1])
        if coefficients[0] > 0
        else baseline_model
    )


def _score_batch(texts: pa.Array, model: ToxicityModel, evidence: int) -> tasks.Columns:
    term_counts = _remap_to_vocabulary(*count_words(texts), model.words)
    neighbour_rows, similarities = model.index.nearest(
        model.vectors(term_counts), model.neighbours
    )
    # Missing neighbours have index -1, which selects the appended zero.
    doc_ids, labels = (
        np.append(column, 0)[neighbour_rows] for column in (model.doc_ids, model.toxic)
    )

    evidence_idx = np.nonzero(similarities[:, :evidence])
    examples = to_struct_array(
        doc_id=doc_ids[evidence_idx],
        cosine=similarities[evidence_idx],
        toxic_share=labels[evidence_idx],
    )
    is_toxic_term = np.append(model.blame >= _TERM_ATTRIBUTION_THRESHOLD, False)[
        term_counts.columns
    ]
    doc_term_keys = np.sort(
        term_counts.rows[is_toxic_term] << 32 | term_counts.columns[is_toxic_term]
    )
    return {
        "score": sigmoid(
            model.slope * _compute_weighted_votes(similarities, labels)
            + model.intercept
        ),
        "terms": to_list_array(
            doc_term_keys >> 32,
            len(texts),
            model.words.take(doc_term_keys.astype(np.int32)),
        ),
        "evidence": to_list_array(evidence_idx[0], len(texts), examples),
    }
