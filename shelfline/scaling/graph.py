"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in the longest path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.workspace import materialize, staging_folder


def connected_components(edges: DataFrame, staging: str | None = None) -> DataFrame:
    """Label each node in the numeric (node, other) edges with its component's minimum node id, as `component`.

    The minimum nodes themselves are omitted. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(
        oriented_edges.filter(col("node") != col("other")).distinct(), staging
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), staging)), staging
        )
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("lowest"), count("*").alias("degree")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    not_converged = (col("lowest") < col("node")) & (col("degree") > 1)
    return (
        _find_min_neighbours(_symmetrize_edges(edges)).filter(not_converged).isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).select(
        col("node").alias("other"), "lowest"
    )
    return skew_safe_join(edges, min_neighbours, ["other"]).select(
        "node", coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(
        edges, _find_min_neighbours(edges).drop("degree"), ["node"], "inner"
    )
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("other")
    ).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count for every pair of distinct nodes connected by directed (start, end) edges.

    Once all distances up to `max_hops` are known, any path up to twice as long is a path of exactly `max_hops` edges
    followed by a known path, so each iteration doubles `max_hops`.
    """
    one_hop_paths = edges.filter(col("start") != col("end")).select(
        "start", "end", lit(1).alias("distance")
    )
    with staging_folder(edges.sparkSession) as staging:
        paths, max_hops = materialize(one_hop_paths.distinct(), staging), 1
        while not paths.filter(col("distance") == max_hops).isEmpty():
            paths, max_hops = (
                materialize(_extend_paths(paths, max_hops), staging),
                max_hops * 2,
            )
        return materialize(paths)


def _extend_paths(paths: DataFrame, max_hops: int) -> DataFrame:
    frontier = paths.filter(col("distance") == max_hops).select(
        "start", col("end").alias("via")
    )
    joined_df = skew_safe_join(
        frontier, paths.withColumnRenamed("start", "via"), ["via"], "inner"
    )
    extended_paths = joined_df.filter(col("start") != col("end")).select(
        "start", "end", col("distance") + max_hops
    )
    return (
        paths.union(extended_paths)
        .groupBy("start", "end")
        .agg(F.min("distance").alias("distance"))
    )
