"""Cluster series by shape, independent of level and scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    lit,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
)

from quartermill.functions.columns import evaluate_once
from quartermill.functions.quarters import QUARTERS
from quartermill.operators import kmeans
from quartermill.plans.layers.gold import in_year_range

# Round to multiples of this step so that a series and a rescaled copy of it have identical shape vectors.
_QUANTIZATION_STEP = 2.0**-36


def build_shape_vectors(
    quarterly_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build a ``vector`` of z-scores for each non-constant series that has every quarter in the year range."""
    series_df = (
        quarterly_df.where(in_year_range(first_year, last_year))
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(struct("quarter", "value")))["value"].alias(
                "values"
            ),
            count("*").alias("n"),
        )
    )
    num_quarters = (last_year - first_year + 1) * len(QUARTERS)
    values = col("values")

    def sum_array(array_col: Column) -> Column:
        return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)

    def to_z_score(deviation: Column) -> Column:
        return rint(deviation / col("spread") / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

    return (
        series_df.where(
            (col("n") == num_quarters) & (array_min(values) < array_max(values))
        )
        .select("*", evaluate_once(mean=sum_array(values) / num_quarters))
        .select(
            "*",
            evaluate_once(offsets=transform(values, lambda value: value - col("mean"))),
        )
        .select(
            "*",
            evaluate_once(
                spread=sqrt(
                    sum_array(transform("offsets", lambda x: x * x))
                    / (num_quarters - 1)
                )
            ),
        )
        .select("series_id", transform("offsets", to_z_score).alias("vector"))
    )


def cluster_shapes(
    quarterly_df: DataFrame, first_year: int, last_year: int, num_clusters: int = 6
) -> DataFrame:
    """Run k-means on the shape vectors; return each series' ``cluster`` and ``distance`` from its centroid."""
    return kmeans.cluster(
        build_shape_vectors(quarterly_df, first_year, last_year),
        "series_id",
        num_clusters,
    )
