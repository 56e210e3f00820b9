"""Connected components of a document graph, with most of the work done locally within tasks."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.scaling.executors import ship_library
from shelfline.scaling.graph import connected_components
from shelfline.scaling.workspace import estimate_size_bytes

_STORED_BYTES_PER_TASK = 8 * 1024 * 1024
_EDGES_PER_BATCH = 1_000_000


def find_connected_components(edges: DataFrame, staging: str) -> DataFrame:
    """Given materialized edges (node, other), return each node and its `component`, omitting each component's minimum.

    Each task first contracts bounded batches of edges into star graphs, which reduces the number of join iterations.
    """
    ship_library(edges.sparkSession)
    coalesced = edges.coalesce(
        max(math.ceil(estimate_size_bytes(edges) / _STORED_BYTES_PER_TASK), 1)
    )
    return connected_components(
        coalesced.mapInArrow(_contract_edges, "node long, other long"), staging
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node to the minimum of its component, using vectorized union-find with path compression."""
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "other": nodes[roots]})
