"""Connected components of a graph whose nodes are 64-bit integers.

Each task contracts a bounded partition of the edges to stars. The partitions are then merged by the alternating
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of steps is logarithmic in the component size, and no step collects a node's adjacency list.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, when

from quartermill.functions.columns import named_struct
from quartermill.operators.skew import skew_join
from quartermill.sources.scratch import stage

EDGE_SCHEMA = "node long, root long"

_MAX_BUFFERED_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves get no row.

    ``edges`` must have two non-null columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    edges = stage(edges.toDF("node", "root"), "links")
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = stage(
            edges.repartition(num_partitions)
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
            .distinct(),
            "stars",
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def build_star_edges(edge_chunks: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Return a minimal edge set with the same components as the input chunks, each an array of shape (2, n)."""
    buffer = [np.empty((2, 0), np.int64)]
    pending_count = 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        pending_count += chunk.shape[1]
        if pending_count > _MAX_BUFFERED_EDGES:
            buffer = [_contract_to_stars(np.hstack(buffer))]
            pending_count = 0
    return pa.record_batch(
        list(_contract_to_stars(np.hstack(buffer))), names=["node", "root"]
    )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[root[is_leaf]]])


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield build_star_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return edges.select(
        inline(
            array(
                named_struct(hub=node, other=root), named_struct(hub=root, other=node)
            )
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return (
        node_stats.where((col("least") < col("hub")) & (col("degree") > 1)).count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(least("hub", F.min("other")))
        .toDF("root", "least")
    )
    joined = skew_join(edges, stage(min_neighbours, "least"), ["root"], "inner")
    return stage(joined.select("node", col("least").alias("root")).distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = skew_join(edges, stage(min_neighbours, "least"), ["node"], "inner")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return stage(joined.select(node.alias("node"), col("least").alias("root")), "links")
