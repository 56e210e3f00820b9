"""Segment products by k-means clustering on price, discount and sales.

K-means needs many iterations and several restarts, which is too expensive on the full dataset. The restarts therefore
run on a weighted grid of the points, and only the best result is refined on all points, usually in one or two passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
    transform,
    zip_with,
)

from shelfline.scaling.workspace import materialize, run_concurrently, staging_folder

Point = Sequence[float]

# Initial cell size, in standard deviations. Each refinement uses this fraction of the widest range within a cell.
_CELL_SIZE = 0.25
# The grid is refined until it has this many non-empty cells per segment, or each cell holds one distinct point.
_MIN_CELLS_PER_SEGMENT = 5
# Convergence threshold: stop once at most this fraction of the points is closer to another segment's mean.
_MAX_REASSIGNED_FRACTION = 0.01


@dataclass(frozen=True)
class SegmentationModel:
    """Assigns a product to the nearest centre after standardizing its features as (value - offset) * scale.

    `means` and `sizes` describe the segments of the training data.
    """

    offsets: Point
    scales: Point
    centres: Sequence[Point] = ()
    means: Sequence[Point] = ()
    sizes: Sequence[int] = ()

    def point(self) -> list[Column]:
        """Return a product's three standardized features."""
        return [
            (value - offset) * scale
            for value, offset, scale in zip(_values(), self.offsets, self.scales)
        ]

    def segment(self) -> Column:
        """Return a product's 1-based segment ID."""
        point = array(*self.point())

        def squared_distance(centre: Column) -> Column:
            squared_diffs = zip_with(point, centre, lambda x, y: F.pow(x - y, 2))
            return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

        centres = lit([list(centre) for centre in self.centres]).cast(
            "array<array<double>>"
        )
        distances = transform(centres, squared_distance)
        return array_position(distances, array_min(distances)).cast("int")


def fit_segments(
    products: DataFrame, num_segments: int = 4, restarts: int = 4
) -> SegmentationModel:
    """Cluster materialized `select_valid_products` output into `num_segments`, capped by the distinct point count."""
    stats = products.agg(
        array(*map(avg, _values())), array(*map(stddev_pop, _values()))
    ).first()
    means, stddevs = stats
    if None in means:
        return SegmentationModel(offsets=[0.0] * 3, scales=[0.0] * 3)
    scaler = SegmentationModel(
        offsets=means, scales=[1 / stddev if stddev else 0.0 for stddev in stddevs]
    )
    return _refine_centres(
        products,
        replace(
            scaler,
            centres=_fit_initial_centres(products, scaler, num_segments, restarts),
        ),
    )


def _values() -> list[Column]:
    return [log("price"), col("discount_percent"), log1p("sold_count")]


def _build_weighted_grid(
    products: DataFrame, scaler: SegmentationModel, min_cells: int, staging: str
) -> DataFrame:
    """Return each non-empty cell's mean `features` and `weight`. One refinement splits a cell into at most 125."""
    point, cell_size = scaler.point(), _CELL_SIZE
    aggregations = (
        array_to_vector(array(*map(avg, point))).alias("features"),
        count("*").alias("weight"),
        greatest(
            *(F.max(coordinate) - F.min(coordinate) for coordinate in point)
        ).alias("width"),
    )
    while True:
        grid = products.groupBy(*(rint(coordinate / cell_size) for coordinate in point))
        cells = materialize(
            grid.agg(*aggregations).select("features", "weight", "width"), staging
        )
        num_cells, max_width = cells.agg(count("*"), F.max("width")).first()
        if num_cells >= min_cells or not max_width:
            return cells
        cell_size = max_width * _CELL_SIZE


def _fit_initial_centres(
    products: DataFrame, scaler: SegmentationModel, num_segments: int, restarts: int
) -> list[Point]:
    def fit_kmeans(seed: int) -> tuple[float, list[Point]]:
        model = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="weight",
            initSteps=num_segments,
            maxIter=100,
            tol=0.01,
        ).fit(cells)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    spark = products.sparkSession
    with staging_folder(spark) as staging:
        cells = _build_weighted_grid(
            products, scaler, num_segments * _MIN_CELLS_PER_SEGMENT, staging
        )
        if len(first_cells := cells.take(num_segments + 1)) <= num_segments:
            return sorted(cell.features.tolist() for cell in first_cells)
        results = run_concurrently(
            spark,
            {f"seed {seed}": partial(fit_kmeans, seed) for seed in range(restarts)},
        )
    _, centres = min(results.values())
    return sorted(centres)


def _refine_centres(products: DataFrame, model: SegmentationModel) -> SegmentationModel:
    """Run Lloyd's algorithm on all points. It terminates because every step that reassigns a point lowers the cost."""
    model, _ = _compute_segment_stats(products, model, model)
    while True:
        next_model, num_reassigned = _compute_segment_stats(
            products, replace(model, centres=model.means), model
        )
        if num_reassigned <= _MAX_REASSIGNED_FRACTION * sum(model.sizes):
            return model
        model = next_model


def _compute_segment_stats(
    products: DataFrame, model: SegmentationModel, previous_model: SegmentationModel
) -> tuple[SegmentationModel, int]:
    """Return the model with updated means and sizes, and the number of products reassigned since `previous_model`."""
    assigned = products.withColumns(
        {"segment": model.segment(), "earlier": previous_model.segment()}
    )
    segment_stats = assigned.groupBy("segment").agg(
        array(*map(avg, model.point())).alias("mean"),
        count("*").alias("size"),
        count_if(col("segment") != col("earlier")).alias("moved"),
    )
    segment_ids, means, sizes, reassigned_counts = zip(*sorted(segment_stats.collect()))
    centres = [model.centres[segment_id - 1] for segment_id in segment_ids]
    return replace(model, centres=centres, means=means, sizes=sizes), sum(
        reassigned_counts
    )
