"""Deterministic k-means: the result is independent of row order and partitioning.

Spark ML's k-means seeds itself per partition and may leave clusters empty, so reports built on it change
from run to run. Here the initial centers are sampled from all points by hash, and the distributed
sums use fixed-point arithmetic, so they do not depend on summation order.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    desc,
    from_json,
    lit,
    log,
    try_divide,
    xxhash64,
    zip_with,
)

from quartermill.sources.scratch import stage

_FIXED_POINT_SCALE = 2.0**40


def cluster(
    points_df: DataFrame, key: str, k: int, tolerance: float = 0.005
) -> DataFrame:
    """Cluster rows by their standardised ``vector`` column.

    Returns ``key``, ``cluster`` and the ``distance`` to the cluster mean. There are ``k`` non-empty clusters,
    or one per distinct vector if that is fewer. Each iteration is one pass over the points. The algorithm
    converges when the fraction of points that would change cluster is at most ``tolerance``.
    """
    points_df = stage(points_df.select(key, "vector"), "points")
    centers = _starting_centers(points_df, k)
    if not len(centers):
        return points_df.select(
            key, lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    prev_centers = None
    while True:
        sizes, means, num_reassigned = _run_iteration(
            points_df, centers, centers if prev_centers is None else prev_centers
        )
        if prev_centers is not None and num_reassigned <= tolerance * sizes.sum():
            return _assign_clusters(points_df, prev_centers, centers).drop("vector")
        if sizes.all():
            prev_centers, centers = centers, means
        else:
            farthest = (
                _assign_clusters(points_df, centers, centers)
                .orderBy(desc("distance"), "vector")
                .first()
            )
            centers[sizes.argmin()] = farthest.vector
            prev_centers = None


def _starting_centers(points_df: DataFrame, k: int) -> np.ndarray:
    """Sample one initial center per pass, weighted by squared distance to the nearest chosen center (k-means++)."""
    centers = []
    while len(centers) < k:
        weight = (
            array_min(array(*map(_squared_distance, centers))) if centers else lit(1.0)
        )
        # Weighted sampling: the smallest Exp(1) / weight selects a point with probability proportional to its weight.
        exp_variate = -log(xxhash64(lit(len(centers)), "vector") / 2.0**64 + 0.5)
        candidates_df = points_df.select(
            "vector", try_divide(exp_variate, weight).alias("time")
        ).dropna()
        sampled_point = candidates_df.orderBy("time", "vector").first()
        if sampled_point is None:
            break
        centers.append(sampled_point.vector)
    return np.array(centers)


def _squared_distance(center: list[float]) -> Column:
    center_col = from_json(lit(json.dumps(center)), "array<double>")
    return aggregate(
        zip_with("vector", center_col, lambda a, b: (a - b) * (a - b)),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _run_iteration(
    points_df: DataFrame, centers: np.ndarray, prev_centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one iteration and return the cluster sizes, the cluster means and the number of reassigned points."""
    partial_sums_df = points_df.select("vector").mapInArrow(
        partial(_partial_sums, centers, prev_centers),
        "cluster long, axis long, total long, size long, moved long",
    )
    totals_df = partial_sums_df.groupBy("cluster", "axis").agg(
        F.sum(col("total").cast("decimal(38, 0)")), F.sum("size"), F.sum("moved")
    )
    sizes = np.zeros(len(centers), int)
    reassignments = np.zeros(len(centers), int)
    means = centers.copy()
    for label, axis, total, size, num_reassigned in totals_df.collect():
        sizes[label], reassignments[label], means[label, axis] = (
            size,
            num_reassigned,
            int(total) / size / _FIXED_POINT_SCALE,
        )
    return sizes, means, reassignments.sum()


def _partial_sums(
    centers: np.ndarray, prev_centers: np.ndarray, batches: Iterator[pa.RecordBatch]
):
    axes = np.arange(centers.shape[1])
    for batch in batches:
        vectors = _to_matrix(batch["vector"])
        labels = _find_nearest_centers(vectors, centers)
        is_reassigned = labels != _find_nearest_centers(vectors, prev_centers)
        for label in np.unique(labels):
            in_cluster = labels == label
            total = (
                np.rint(vectors[in_cluster] * _FIXED_POINT_SCALE)
                .astype(np.int64)
                .sum(axis=0)
            )
            columns = np.broadcast_arrays(
                label, axes, total, in_cluster.sum(), is_reassigned[in_cluster].sum()
            )
            yield pa.record_batch(
                [np.array(c) for c in columns],
                ["cluster", "axis", "total", "size", "moved"],
            )


def _assign_clusters(
    points_df: DataFrame, centers: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"])
            labels = _find_nearest_centers(vectors, centers).astype(np.int32)
            distances = np.linalg.norm(vectors - means[labels], axis=1)
            yield batch.append_column("cluster", pa.array(labels)).append_column(
                "distance", pa.array(distances)
            )

    return points_df.mapInArrow(
        assign_partition, f"{points_df.schema.toDDL()}, cluster int, distance double"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    differences = vectors[:, None, :] - centers[None, :, :]
    return np.einsum("pca,pca->pc", differences, differences)


def _find_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return _squared_distances(vectors, centers).argmin(axis=1)
