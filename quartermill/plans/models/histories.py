"""Collect each series into a single row, for models that process many series at once as a matrix."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct


def collect_histories(quarterly_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Collect time-ordered ``quarters`` and ``values`` arrays per series; the valid year range bounds their length."""
    points = sort_array(collect_list(struct("quarter", "value")))
    series_df = quarterly_df.groupBy("series_id", *keep).agg(points.alias("points"))
    array_cols = col("points.quarter").alias("quarters"), col("points.value").alias(
        "values"
    )
    return series_df.select("series_id", *keep, *array_cols)


def flatten_histories(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, quarter and value of every observation in a batch from ``collect_histories``."""
    series_idx = np.repeat(
        np.arange(batch.num_rows), batch["quarters"].value_lengths().to_numpy()
    )
    return (
        series_idx,
        batch["quarters"].flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )
