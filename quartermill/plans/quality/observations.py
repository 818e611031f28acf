"""Referential integrity, duplicate key and consistency checks for observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    lit,
    row_number,
    split,
    transform,
    trim,
    when,
)

from quartermill.functions.numbers import round_float_noise
from quartermill.functions.quarters import PERIODS
from quartermill.operators.relational import union_all
from quartermill.operators.skew import split_by_hot_keys
from quartermill.plans.revisions.current import KEY, pivot_current_values


def find_orphan_codes(
    raw_df: DataFrame,
    catalog_df: DataFrame,
    population_df: DataFrame,
    code_lists_df: DataFrame,
) -> DataFrame:
    """Return the series, period, footnote and area codes that have no match, with a row count for each.

    Codes are aggregated before the join so that frequent codes do not skew it.
    """

    def count_by_code(df: DataFrame, code: Column) -> DataFrame:
        codes_df = df.select(code.alias("code")).where(col("code").isNotNull())
        return codes_df.groupBy("code").agg(count("*").alias("row_count"))

    def get_reference_codes(kind: str) -> DataFrame:
        return code_lists_df.where(col("kind") == kind).select("code")

    footnotes = array_remove(
        array_distinct(transform(split("footnote_codes", ","), lambda c: trim(c))), ""
    )
    checks = {
        "unknown_period": (
            count_by_code(raw_df, trim("period")),
            get_reference_codes("period"),
        ),
        "unknown_footnote": (
            count_by_code(raw_df.dropna(subset="footnote_codes"), explode(footnotes)),
            get_reference_codes("footnote"),
        ),
        "unknown_area": (
            count_by_code(catalog_df, col("area_code")),
            count_by_code(population_df, col("area_code")),
        ),
    }
    unknown_codes_df = union_all(
        counts_df.join(reference_df, "code", "left_anti").select(
            lit(problem).alias("problem"), "code", "row_count"
        )
        for problem, (counts_df, reference_df) in checks.items()
    )

    # A single full outer join finds the series missing from either side.
    code = col("code")
    series_id = col("series_id")
    unmatched_series_df = (
        count_by_code(raw_df, trim("series_id"))
        .join(catalog_df, code == series_id, "full")
        .where(code.isNull() | series_id.isNull())
        .select(
            when(code.isNull(), "unused_series")
            .otherwise("unknown_series")
            .alias("problem"),
            coalesce(code, series_id).alias("code"),
            coalesce("row_count", lit(1)).alias("row_count"),
        )
    )
    return unmatched_series_df.unionByName(unknown_codes_df)


def repeated_keys(usable_df: DataFrame) -> DataFrame:
    """Find duplicate observation keys. A ``value_count`` above 1 indicates conflicting values.

    A key's few rows are spread across deliveries, so partial aggregation before the shuffle only helps hot series.
    Skew is detected by series rather than by the full key, which avoids parsing the year.
    """
    regular_df, hot_df = split_by_hot_keys(usable_df, ["series_id"])
    return _repeats_in_one_shuffle(regular_df).unionByName(
        _find_repeated_keys_distributed(hot_df)
    )


def _repeats_in_one_shuffle(usable_df: DataFrame) -> DataFrame:
    """Compute ``repeated_keys`` when each key's rows fit in one task, using max dense rank as the distinct count."""
    delivery_window = Window.partitionBy(*KEY).orderBy(asc_nulls_last("delivery_id"))
    value_window = Window.partitionBy(*KEY).orderBy(asc_nulls_last("value"))
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    ranked_df = usable_df.select(
        *KEY,
        "value",
        when(col("delivery_id").isNull(), 0)
        .otherwise(dense_rank().over(delivery_window))
        .alias("delivery_no"),
        count("value")
        .over(delivery_window.rowsBetween(*unbounded_frame))
        .alias("row_count"),
    )
    counts_df = ranked_df.where(col("row_count") > 1).select(
        *KEY,
        "row_count",
        F.max("delivery_no")
        .over(value_window.rowsBetween(*unbounded_frame))
        .cast("bigint")
        .alias("delivery_count"),
        dense_rank().over(value_window).cast("bigint").alias("value_count"),
        # Adding zero normalizes -0.0 to 0.0, consistent with grouping by value.
        (F.min("value").over(value_window.rowsBetween(*unbounded_frame)) + 0.0).alias(
            "min_value"
        ),
        (col("value") + 0.0).alias("max_value"),
        row_number().over(value_window).alias("place"),
    )
    return counts_df.where(col("place") == col("row_count")).drop("place")


def _find_repeated_keys_distributed(usable_df: DataFrame) -> DataFrame:
    """Compute ``repeated_keys`` for keys of any size. A second shuffle avoids sending all of a key's rows to one task."""
    # The two grouping sets find a key's distinct deliveries and distinct values in one shuffle.
    by_delivery = [*KEY, "delivery_id"]
    by_value = [*KEY, "value"]
    distinct_df = usable_df.groupingSets(
        [by_delivery, by_value], *KEY, "delivery_id", "value"
    ).count()
    counts_df = distinct_df.groupBy(*KEY).agg(
        F.sum(when(col("value").isNotNull(), col("count"))).alias("row_count"),
        count("delivery_id").alias("delivery_count"),
        count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return counts_df.where(col("row_count") > 1)


def compare_annual_averages(usable_df: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Pivot each year's current quarterly values and compare their mean with the published annual average."""
    pivoted_df = pivot_current_values(usable_df, PERIODS).toDF(
        "series_id", "year", "q1", "q2", "q3", "q4", "annual"
    )
    gap = col("gap")
    status = (
        when(gap.isNull(), "incomplete")
        .when(F.abs(gap) > tolerance, "mismatch")
        .otherwise("ok")
    )
    return pivoted_df.withColumn(
        "gap", round_float_noise(expr("annual - (q1 + q2 + q3 + q4) / 4"))
    ).withColumn("verdict", status)
