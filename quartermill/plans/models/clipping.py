"""Statistics of a series without its outliers, such as slipped decimal points.

Each pass removes all values too far from the mean of those still kept, until one removes nothing.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    sort_array,
    stddev_samp,
    when,
)

from quartermill.operators.skew import skew_join
from quartermill.sources.scratch import stage

# Keeps floating-point noise from being taken for an outlier in a constant series.
_TOLERANCE = 1e-9

_RESULT_SCHEMA = """
    series_id string, kept_count long, removed_count long, round_count int, mean_value double, stddev_value double
"""


def compute_clipped_stats(
    values: DataFrame, deviations: float = 3.0, years_per_block: int = 100_000
) -> DataFrame:
    """Mean and deviation of each series' current quarters after sigma clipping.

    Implausible years count here, so the calendar does not bound a series. Values are therefore gathered
    in blocks of years. A series within one block, as any real one is, makes all its passes in one task;
    any other makes them as joins and aggregates.
    """
    blocks = values.groupBy(
        "series_id", floor(col("year") / years_per_block).alias("block")
    )
    blocks = stage(
        blocks.agg(sort_array(collect_list("value")).alias("values")), "blocks"
    )
    scattered = blocks.groupBy("series_id").count().where(col("count") > 1)
    if scattered.isEmpty():
        return _clip_within_partitions(blocks, deviations)
    long_series = blocks.join(scattered, "series_id", "left_semi")
    short_series = blocks.join(scattered, "series_id", "left_anti")
    return _clip_within_partitions(short_series, deviations).unionByName(
        _clip_distributed(long_series, deviations)
    )


def _clip_distributed(blocks: DataFrame, deviations: float) -> DataFrame:
    """The same passes as jobs. A value is marked with the number of the pass that removes it."""
    kept = when(col("removed_in") == 0, col("value"))
    is_outlier = (
        F.abs(kept - col("mean_value")) > deviations * col("stddev_value") + _TOLERANCE
    )
    values = blocks.select(
        "series_id", explode("values").alias("value"), lit(0).alias("removed_in")
    )
    pass_no = 0
    while True:
        stats = values.groupBy("series_id").agg(
            count(kept).alias("kept_count"),
            count_if(kept.isNull()).alias("removed_count"),
            F.max("removed_in").alias("round_count"),
            avg(kept).alias("mean_value"),
            stddev_samp(kept).alias("stddev_value"),
        )
        stats = stage(stats, "clipping")
        if stats.where(col("round_count") == pass_no).isEmpty():
            return stats
        pass_no += 1
        removed_in = (
            when(is_outlier, pass_no).otherwise(col("removed_in")).alias("removed_in")
        )
        values = stage(
            skew_join(values, stats, ["series_id"]).select(
                "series_id", "value", removed_in
            ),
            "clipping",
        )


def _clip_within_partitions(series: DataFrame, deviations: float) -> DataFrame:
    return series.mapInArrow(partial(_clip_batches, deviations), _RESULT_SCHEMA)


def _clip_batches(
    deviations: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["values"].value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        values = batch["values"].flatten().to_numpy()
        passes = np.zeros(len(sizes), np.int32)
        while True:
            kept = np.bincount(rows, minlength=len(sizes))
            means = np.bincount(rows, values, len(sizes)) / kept
            offsets = values - means[rows]
            spreads = np.sqrt(
                np.bincount(rows, offsets**2, len(sizes)) / np.maximum(kept - 1, 1)
            )
            outlying = np.abs(offsets) > deviations * spreads[rows] + _TOLERANCE
            if not outlying.any():
                break
            passes[np.unique(rows[outlying])] += 1
            rows, values = rows[~outlying], values[~outlying]
        yield pa.record_batch(
            {
                "series_id": batch["series_id"],
                "kept_count": kept,
                "removed_count": sizes - kept,
                "round_count": passes,
                "mean_value": means,
                "stddev_value": pa.array(spreads, mask=kept < 2),
            }
        )
