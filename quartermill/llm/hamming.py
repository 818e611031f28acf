"""Link 64-bit fingerprints within a Hamming radius using exact, tiled comparison.

Fingerprints are ordered by popcount and split into tiles of bounded size. The popcount difference is a lower
bound on the Hamming distance, so only tiles whose popcounts are within the radius are paired. Each tile pair
is compared exhaustively in one task, using NumPy's XOR and popcount.

The number of comparisons is quadratic in the input size. When it would exceed a budget, banding is applied:
the bits are split into ``radius + k`` blocks, at least ``k`` of which must match for any pair within the
radius. Tiles are then built within each bucket (the ``lane`` column) of fingerprints that share those blocks.
Banding does not change which fingerprints are connected.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    floor,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType

from quartermill.llm.columns import array_constant
from quartermill.llm.components import EDGE_SCHEMA, build_star_edges
from quartermill.operators.skew import skew_join_with_size_check, get_shuffle_partitions
from quartermill.sources.scratch import stage

_BITS = 64
_MAX_SHARED_BLOCKS = 4
# Number of distances computed per chunk, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 2**16


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = 8192,
    comparisons: int = 500_000,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` is scanned several times and must be unique on ``fingerprint``. Each tile pair emits at
    most one edge per fingerprint, regardless of how many pairs match. Banding is used when a fingerprint would
    be compared with more than ``comparisons`` others; the default budget takes about as long as fingerprinting
    one document.
    """
    if not 0 <= radius <= _BITS or tile_size < 1:
        raise ValueError(
            f"the radius must be from 0 to {_BITS}, and a tile must hold a fingerprint"
        )
    masks = array_constant(
        map(str, _build_band_masks(fingerprints.count(), radius, comparisons)),
        LongType(),
    )
    bucket = explode(
        transform(
            masks, lambda mask: xxhash64(mask, mask.bitwiseAND(col("fingerprint")))
        )
    )
    entries = fingerprints.select(
        "fingerprint", bucket.alias("lane"), bit_count("fingerprint").alias("ones")
    )
    pairs = build_tile_pairs(entries, radius, tile_size)
    # Tile pairs are small but CPU-heavy, so set the partition count explicitly to prevent AQE coalescing.
    repartitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "lane", "tile", "partner"
    )
    return repartitioned.select("left", "right").mapInArrow(
        partial(_compare_pairs, radius), EDGE_SCHEMA
    )


def build_tile_pairs(entries: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Pair each tile (``left``) with itself and every later tile in its ``lane`` within ``radius`` by popcount."""

    def get_tile_index(position: Column) -> Column:
        return floor(position / tile_size)

    def get_cumulative_count(popcount_offset: int) -> Column:
        popcount_window = Window.partitionBy("lane").orderBy("ones")
        return F.sum("count").over(
            popcount_window.rangeBetween(Window.unboundedPreceding, popcount_offset)
        )

    # Derive each entry's position from the popcount histogram to avoid sorting the entries.
    histogram = entries.groupBy("lane", "ones").count()
    bounds = {
        "first": get_cumulative_count(0) - col("count"),
        "reach": get_tile_index(get_cumulative_count(radius) - 1),
    }
    with_bounds = skew_join_with_size_check(
        entries, stage(histogram.withColumns(bounds), "counts"), ["lane", "ones"]
    )
    tile = get_tile_index(col("first") + pmod(xxhash64("fingerprint"), "count"))
    tiles = with_bounds.groupBy("lane", tile.alias("tile"))
    tiles = stage(
        tiles.agg(
            collect_list("fingerprint").alias("left"), F.max("reach").alias("reach")
        ),
        "tiles",
    )

    right_tiles = tiles.select(
        "lane", col("tile").alias("partner"), col("left").alias("right")
    )
    return tiles.withColumn("partner", explode(sequence("tile", "reach"))).join(
        right_tiles, ["lane", "partner"]
    )


def _build_band_masks(
    num_fingerprints: int, radius: int, comparisons: int
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under at least one."""

    def estimate_comparisons(num_shared: int) -> float:
        return (
            math.comb(radius + num_shared, num_shared)
            * num_fingerprints
            / 2 ** (_BITS * num_shared / max(1, radius + num_shared))
        )

    num_shared = min(
        range(_MAX_SHARED_BLOCKS + 1),
        key=lambda k: max(estimate_comparisons(k), comparisons),
    )
    blocks = [
        sum(1 << bit for bit in range(start, _BITS, radius + num_shared))
        for start in range(radius + num_shared)
    ]
    return (
        np.array([sum(band) for band in combinations(blocks, num_shared)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _compare_pairs(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["left"], batch["right"])
        yield build_star_edges(
            edges
            for left, right in pairs
            for edges in _compare_tiles(left.values, right.values, radius)
        )


def _compare_tiles(
    left_tile: pa.Array, right_tile: pa.Array, radius: int
) -> Iterator[np.ndarray]:
    left = left_tile.to_numpy().view(np.uint64)
    right = right_tile.to_numpy().view(np.uint64)
    chunk_rows = max(1, _CELLS_PER_CHUNK // len(right))
    for start in range(0, len(left), chunk_rows):
        distances = np.bitwise_count(left[start : start + chunk_rows, None] ^ right)
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            yield np.stack([left[start + rows], right[columns]]).view(np.int64)
