"""Distribution monitoring: value drift, percentiles and series cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    when,
    xxhash64,
)

from quartermill.operators.ordered import OrderedGroups
from quartermill.operators.skew import skew_join
from quartermill.plans.layers.gold import in_periods, in_year_range

_GROUP_COLUMNS = ("duration_code", "year")


def compute_yearly_drift(values_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive years' current quarterly values.

    Series are compared within their ``duration_code``, since percent changes and indexes differ in scale.
    """
    duration_codes = catalog.select("series_id", "duration_code").dropna()
    year = col("year").cast("bigint")
    value_counts = (
        values_df.join(duration_codes, "series_id")
        .groupBy(*_GROUP_COLUMNS, "value")
        .count()
    )

    # Emit each count twice: once for its own year and once as the baseline for the next year.
    count = col("count")
    zero = lit(0).cast("bigint")
    stacked_cols = stack(lit(2), year, count, zero, year + 1, zero, count).alias(
        "year", "now", "past"
    )
    frequencies = (
        value_counts.select("duration_code", "value", stacked_cols)
        .groupBy(*_GROUP_COLUMNS, "value")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    )
    frequencies = OrderedGroups.of_large(frequencies, _GROUP_COLUMNS, ["value"])

    sample_sizes = (
        frequencies.rows()
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("now").alias("value_count"), F.sum("past").alias("previous_count"))
    )
    cumulative_counts = frequencies.with_running_sums(
        now_so_far=col("now"), past_so_far=col("past")
    ).rows()
    return (
        cumulative_counts.join(
            sample_sizes.where("value_count > 0 AND previous_count > 0"),
            list(_GROUP_COLUMNS),
        )
        .groupBy(*_GROUP_COLUMNS, "value_count", "previous_count")
        .agg(
            expr(
                "max(abs(now_so_far / value_count - past_so_far / previous_count))"
            ).alias("distance")
        )
        .withColumn("year", year.cast("int"))
    )


def estimate_percentiles(
    valid_df: DataFrame, catalog: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per series type and year, with rank error within ``1 / accuracy``."""
    quarterly_df = valid_df.where(in_periods()).select("series_id", "year", "value")
    grouped = skew_join(
        quarterly_df, catalog.select("series_id", "duration_code"), ["series_id"]
    ).groupBy(*_GROUP_COLUMNS)
    quantiles = percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    percentile_cols = (
        quantiles[i].alias(name) for i, name in enumerate(("p01", "p50", "p99"))
    )
    return grouped.agg(F.count("*").alias("value_count"), *percentile_cols)


def estimate_series_counts(
    silver_df: DataFrame, first_year: int, last_year: int, precision: int = 14
) -> DataFrame:
    """Count rows and estimate distinct series per year, for the year range, and overall (``all``).

    Each row is added only to its year's HyperLogLog sketch; wider spans merge the yearly sketches.
    The default precision has a standard error of 0.8%.
    """
    # Hash the ids because the sketch ignores the empty string, which is a valid series id.
    yearly_sketches = silver_df.groupBy("year").agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("series_id"), precision).alias("sketch"),
    )
    range_label = when(
        in_year_range(first_year, last_year), f"{first_year}-{last_year}"
    )
    span_labels = array_compact(
        array(col("year").cast("string"), range_label, lit("all"))
    )
    return (
        yearly_sketches.withColumn("span", explode(span_labels))
        .groupBy("span")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("series_estimate"),
        )
    )
