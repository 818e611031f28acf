"""Observation revision history and point-in-time results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    nullifzero,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from quartermill.functions.numbers import is_finite, round_float_noise
from quartermill.functions.quarters import PERIODS
from quartermill.functions.times import before
from quartermill.operators.ordered import OrderedGroups
from quartermill.plans.layers import gold, silver
from quartermill.plans.revisions.current import (
    KEY,
    PUBLICATION_ORDER,
    last_published_value,
)
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table

HISTORY = Table(
    "series_history",
    "Every value an observation has had, and when it held",
    silver.CLEAN,
)


def build_version_history(usable_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one numbered row per observation version, with ``valid_from`` and ``valid_to``.

    Republishing an unchanged value does not create a version; reverting to an earlier value does.
    """
    publications_df = stage(
        usable_df.select(*KEY, "value", *PUBLICATION_ORDER), "publications"
    )
    changes = OrderedGroups.of(
        publications_df, KEY, PUBLICATION_ORDER, has_copies=True
    ).changes_of("value")
    versions_df = (
        changes.with_position("version_no")
        .with_next(valid_to=col("published_at"))
        .rows()
    )
    version_no = col("version_no").cast("int")
    return versions_df.select(
        *KEY, version_no, "value", col("published_at").alias("valid_from"), "valid_to"
    )


def get_original_and_current_values(
    usable_df: DataFrame, **extra_aggs: Callable[[Column], Column]
) -> DataFrame:
    """Return each observation's ``original_value`` and ``current_value``, plus any extra aggregates of its values.

    Supports streaming input. A year's periods are packed into one row for both the shuffle and the state store.
    A period code not in ``PERIODS`` gets its own row and uses the first array position.
    """
    period_codes = lit(list(PERIODS))
    value = col("value")
    publication = struct(*PUBLICATION_ORDER, "value")
    is_known_period = gold.in_periods(PERIODS)
    indexed_df = usable_df.select(
        "*",
        when(is_known_period, array_position(period_codes, col("period")))
        .otherwise(1)
        .alias("place"),
        when(is_known_period, None).otherwise(array("period")).alias("unlisted"),
    )

    def aggregate_by_period(
        agg_func: Callable[[Column], Column], column: Column
    ) -> Column:
        return array(
            *(
                agg_func(when(col("place") == position, column))
                for position in range(1, len(PERIODS) + 1)
            )
        )

    aggregates = {
        "first": aggregate_by_period(F.min, publication),
        "last": aggregate_by_period(F.max, publication),
    }
    aggregates |= {
        name: aggregate_by_period(agg_func, value)
        for name, agg_func in extra_aggs.items()
    }
    yearly_df = indexed_df.groupBy("series_id", "year", "unlisted").agg(
        coalesce("unlisted", period_codes).alias("period"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    exploded_df = yearly_df.select(
        "series_id", "year", inline(arrays_zip("period", *aggregates))
    )
    return exploded_df.where(col("first").isNotNull()).select(
        *KEY,
        col("first.value").alias("original_value"),
        col("last.value").alias("current_value"),
        round_float_noise(col("last.value") - col("first.value")).alias("revision"),
        col("last.published_at").alias("last_published_at"),
        *extra_aggs,
    )


def compute_best_years_as_of(
    usable_df: DataFrame, as_of_dates: Sequence[str]
) -> DataFrame:
    """Compute each series' best year as of each ISO date, using only rows published before that date.

    Each date stays a separate column until the yearly totals are computed, so all dates share the same shuffle.
    """
    column_by_date = {
        as_of_date: f"as_of_{position}"
        for position, as_of_date in enumerate(as_of_dates)
    }
    values_df = (
        usable_df.where(gold.in_periods())
        .groupBy(*KEY)
        .agg(
            *(
                last_published_value(before("published_at", as_of_date)).alias(name)
                for as_of_date, name in column_by_date.items()
            )
        )
    )
    totals_df = values_df.groupBy("series_id", "year").agg(
        *(
            round_float_noise(F.sum(name)).alias(name)
            for name in column_by_date.values()
        )
    )
    as_of_totals = [
        struct(
            lit(as_of_date).cast("date").alias("as_of"), col(name).alias("total_value")
        )
        for as_of_date, name in column_by_date.items()
    ]
    unpivoted_df = totals_df.select(
        "series_id", "year", inline(array(*as_of_totals))
    ).where(col("total_value").isNotNull())
    return gold.leading_years(unpivoted_df, ["as_of", "series_id"])


def revision_bias(usable_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute the frequency and size of revisions to initial estimates, per measure and duration.

    A ``mean_revision`` that is large relative to its ``standard_error`` indicates biased initial estimates.
    """
    group_columns = ["measure_code", "duration_code"]
    nonzero_revision = nullifzero("revision")
    observations_df = get_original_and_current_values(usable_df).join(
        catalog_df.select("series_id", *group_columns), "series_id", "left"
    )
    return observations_df.groupBy(*group_columns).agg(
        count("*").alias("observation_count"),
        count(nonzero_revision).alias("revised_count"),
        avg(nonzero_revision).alias("mean_revision"),
        avg(F.abs(nonzero_revision)).alias("mean_absolute_revision"),
        try_divide(stddev_samp(nonzero_revision), sqrt(count(nonzero_revision))).alias(
            "standard_error"
        ),
    )


def years_won_by_repeats(clean_df: DataFrame) -> DataFrame:
    """Find the series whose best year changes when observations are deduplicated to their current values.

    The gold table sums all clean rows, so its ``delivered_year`` can rank first just because it was republished
    often. Series with a NaN or infinite quarterly value are excluded, since that value determines their ranking.
    """
    observations_df = (
        clean_df.where(gold.in_periods())
        .groupBy(*KEY)
        .agg(F.sum("value").alias("delivered"), last_published_value().alias("current"))
    )
    metrics = ("delivered", "current")
    totals_df = observations_df.groupBy("series_id", "year").agg(
        *(round_float_noise(F.sum(metric)).alias(metric) for metric in metrics)
    )
    best_year_aggs = []
    for metric in metrics:
        sort_key = struct(metric, -col("year").cast("bigint"))
        best_year_aggs += [
            max_by("year", sort_key).alias(f"{metric}_year"),
            F.max(metric).alias(f"{metric}_total"),
        ]
    best_years_df = totals_df.groupBy("series_id").agg(
        *best_year_aggs, bool_and(is_finite(col("delivered"))).alias("finite")
    )
    return best_years_df.where(
        col("finite") & (col("delivered_year") != col("current_year"))
    ).drop("finite")
