"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The mean and covariance are sums over all rows, partially aggregated in each task before one small shuffle. Only the
covariance matrix is collected and only the projection is broadcast, so neither grows with the number of rows.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, forall, posexplode

from shelfline.llm import tasks
from shelfline.llm.arrays import lengths_to_offsets
from shelfline.llm.eigenpairs import EPSILON, compute_top_eigenpairs
from shelfline.llm.model_files import read_model, write_model
from shelfline.scaling.executors import ship_library

# Each task holds a square matrix of at most this dimension, which uses 512 MB.
MAX_DIMENSIONS = 8192
_ENTRIES_AT_ONCE = 1_000_000
_MATRIX_ROWS = "row long, sums array<double>"


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A whitening model: unit-length `components` as rows, their descending `variances`, and the total variance."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    count: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single file."""
        metadata = {"total_variance": self.total_variance, "count": self.count}
        write_model(
            spark,
            path,
            metadata,
            mean=self.mean,
            components=self.components,
            variances=self.variances,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model. It produces exactly the same output as the original."""
        metadata, arrays = read_model(spark, path)
        return cls(**arrays, **metadata)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its elements are finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def compute_moments(embeddings: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors in two passes, centring the vectors before multiplying them.

    Rows are not deduplicated. Shorter vectors are zero-padded to the length of the longest.
    """
    ship_library(embeddings.sparkSession)
    vectors = embeddings.select(col(column).cast("array<double>").alias("vector"))
    elements = vectors.filter(is_valid_vector("vector")).select(
        posexplode(array_prepend("vector", 1.0))
    )
    sums = (
        elements.groupBy("pos")
        .agg(F.sum("col"))
        .orderBy("pos")
        .take(MAX_DIMENSIONS + 2)
    )
    if len(sums) > MAX_DIMENSIONS + 1:
        raise ValueError(
            f"the covariance of vectors with over {MAX_DIMENSIONS} entries doesn't fit in a task"
        )
    if not sums:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    count, *totals = (total for _, total in sums)
    mean = np.array(totals) / count

    partial_sums = vectors.mapInArrow(
        functools.partial(_sum_centred_products, mean=mean), _MATRIX_ROWS
    )
    matrix_rows = (
        partial_sums.groupBy("row")
        .applyInArrow(_add_up, _MATRIX_ROWS)
        .toArrow()
        .sort_by("row")
    )
    products = (
        pc.list_flatten(matrix_rows["sums"])
        .to_numpy()
        .reshape(len(mean) + 1, len(mean))
        / count
    )
    if not np.isfinite(products).all():
        raise ValueError(
            "the vectors are too large for their products to be held as doubles"
        )
    # The last row is the mean of the centred vectors, which corrects the rounding error of the first pass.
    return Moments(
        int(count),
        mean + products[-1],
        products[:-1] - np.outer(products[-1], products[-1]),
    )


def fit_whitening(
    embeddings: DataFrame, components: int, column: str = "embedding"
) -> Whitening:
    """Fit a whitening model from the top principal components of the vectors that `compute_moments` uses.

    Zero-variance directions cannot be whitened, so the model may have fewer `components` than requested, and has none
    if the table is empty or all vectors are equal. Components of equal variance form an arbitrary orthonormal basis.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    count, mean, covariance = compute_moments(embeddings, column)
    variances, eigenvectors = compute_top_eigenpairs(covariance, components)
    has_variance = variances > len(mean) * EPSILON * covariance.trace()
    return Whitening(
        mean,
        eigenvectors[has_variance],
        variances[has_variance],
        float(covariance.trace()),
        count,
    )


def whiten(
    embeddings: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add or replace `whitened`, with one value per component, without a shuffle. Other columns are unchanged.

    The result is null for vectors that are invalid or exceed the model's dimension. Shorter vectors are zero-padded.
    """
    spark = embeddings.sparkSession
    width = len(model.mean)
    broadcast_params = spark.sparkContext.broadcast(
        (model.mean, model.components.T / np.sqrt(model.variances))
    )
    project_udf = tasks.make_chunked_udf(
        spark,
        lambda vectors: {"whitened": _project(vectors, *broadcast_params.value)},
        "whitened array<double>",
        _ENTRIES_AT_ONCE,
        lambda vectors: np.full(len(vectors), width),
    )
    return embeddings.withColumn(
        "whitened", project_udf(col(column).cast("array<double>"))["whitened"]
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors of at most `width` elements as matrix rows, and a mask of the vectors included."""
    lengths = vectors.value_lengths().fill_null(width + 1).to_numpy()
    is_valid = lengths <= width
    matrix = np.zeros((np.count_nonzero(is_valid), width))
    matrix[np.arange(width) < lengths[is_valid, None]] = (
        vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return matrix[is_finite], is_valid


def _sum_centred_products(
    batches: Iterable[pa.RecordBatch], mean: np.ndarray
) -> Iterator[pa.RecordBatch]:
    width = len(mean)
    sums = np.zeros((width + 1, width))
    for batch in batches:
        for chunk in tasks.slice_by_size(np.full(len(batch), width), _ENTRIES_AT_ONCE):
            centred = _to_matrix(batch["vector"][chunk], width)[0] - mean
            sums[:-1] += centred.T @ centred
            sums[-1] += centred.sum(axis=0)
    yield pa.record_batch(
        {
            "row": np.arange(width + 1),
            "sums": pa.array(list(sums), pa.list_(pa.float64())),
        }
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += np.sum(batch["sums"].to_numpy(zero_copy_only=False))
    yield pa.record_batch(
        {"row": batch["row"][:1], "sums": pa.array([total], pa.list_(pa.float64()))}
    )


def _project(
    vectors: pa.ListArray, mean: np.ndarray, projection: np.ndarray
) -> pa.ListArray:
    matrix, is_valid = _to_matrix(vectors, len(mean))
    values = ((matrix - mean) @ projection).ravel()
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_valid * projection.shape[1]),
        values,
        mask=pa.array(~is_valid),
    )
