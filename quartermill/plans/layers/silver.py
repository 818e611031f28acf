"""Silver layer: trim and cast raw rows. Rows with missing or malformed fields are dropped; duplicates are kept."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, trim
from pyspark.sql.types import IntegralType

from quartermill.functions.columns import evaluate_once
from quartermill.functions.numbers import to_double, to_int, to_long
from quartermill.functions.quarters import VALID_YEAR_RANGE
from quartermill.operators.rules import (
    Rules,
    any_rule_violated,
    broken_rules,
    expect_or_drop,
)
from quartermill.plans.layers.bronze import SERIES_COLUMNS
from quartermill.plans.layers.publishing import publish_or_fail, publish_passing
from quartermill.session import run_concurrently
from quartermill.sources.inputs import LINE_KEY
from quartermill.sources.warehouse import Table, Warehouse

CLEAN = {"quality": "silver"}

SERIES = Table("silver_series", "Series observations, trimmed and typed", CLEAN)
POPULATION = Table("silver_population", "Population by area and year, typed", CLEAN)
QUARANTINE = Table(
    "quarantined_series",
    "Raw series rows that broke a rule, with their origin and the rules",
)

# Required fields, which must be non-null after casting.
SERIES_RULES = {
    "valid_series_id": "series_id IS NOT NULL",
    "valid_year": "year IS NOT NULL",
    "valid_period": "period IS NOT NULL",
    "valid_value": "value IS NOT NULL",
}
POPULATION_RULES = {
    "valid_year": "year IS NOT NULL",
    "valid_population": "population IS NOT NULL",
}

QUARANTINE_RULES = {
    **SERIES_RULES,
    "plausible_year": "year BETWEEN {} AND {}".format(*VALID_YEAR_RANGE),
}


def typed_series(raw: DataFrame) -> DataFrame:
    """Trim string columns and cast numeric ones, nulling unparseable values. Keep all rows and other columns."""
    other_cols = [name for name in raw.columns if name not in SERIES_COLUMNS]
    trimmed_cols = [
        trim(name).alias(name) for name in ("series_id", "period", "footnote_codes")
    ]
    numeric_cols = evaluate_once(
        year=to_int(col("year")), value=to_double(col("value"))
    )
    return raw.select(*other_cols, *trimmed_cols, numeric_cols).select(
        *SERIES_COLUMNS, *other_cols
    )


def clean_series(raw: DataFrame) -> DataFrame:
    """Return the typed rows that pass ``SERIES_RULES``."""
    return expect_or_drop(typed_series(raw), SERIES_RULES)


def typed_population(raw: DataFrame) -> DataFrame:
    """Parse ``date`` as ``year`` and ``value`` as ``population``. Keep all rows and other columns."""
    value = col("value")
    is_integer = isinstance(raw.schema["value"].dataType, IntegralType)
    population = value.cast("bigint") if is_integer else to_long(value.cast("string"))
    other_cols = [
        name
        for name in raw.columns
        if name not in ("date", "value", "year", "population")
    ]
    return raw.select(
        *other_cols,
        evaluate_once(year=to_int(col("date"))),
        population.alias("population")
    )


def clean_population(raw: DataFrame) -> DataFrame:
    """Return the typed records that pass ``POPULATION_RULES``."""
    return expect_or_drop(typed_population(raw), POPULATION_RULES)


def store_series(
    warehouse: Warehouse, raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Rebuild ``SERIES``. With ``strict``, an invalid row aborts the update instead of being dropped."""
    publish = publish_or_fail if strict else publish_passing
    return publish(
        warehouse, SERIES, typed_series(raw).select(*SERIES_COLUMNS), SERIES_RULES
    )


def store_population(
    warehouse: Warehouse, raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Rebuild ``POPULATION``. With ``strict``, an invalid record aborts the update instead of being dropped."""
    publish = publish_or_fail if strict else publish_passing
    typed_df = typed_population(raw).select("area_code", "year", "population")
    return publish(warehouse, POPULATION, typed_df, POPULATION_RULES)


def get_rejected_rows(raw: DataFrame, rules: Rules = QUARANTINE_RULES) -> DataFrame:
    """Return rows that violate a rule after casting, with their raw values, lineage columns and ``broken_rules``."""
    typed_df = typed_series(
        raw.withColumn("original", struct("file_name", *LINE_KEY, *SERIES_COLUMNS))
    )
    return typed_df.where(any_rule_violated(rules)).select(
        "original.*", broken_rules(rules).alias("broken_rules")
    )


def store_with_quarantine(
    warehouse: Warehouse, raw: DataFrame, rules: Rules = QUARANTINE_RULES
) -> DataFrame:
    """Write valid rows to ``SERIES`` and invalid rows to ``QUARANTINE``; return the quarantined rows."""
    _, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            SERIES, expect_or_drop(typed_series(raw), rules).select(*SERIES_COLUMNS)
        ),
        lambda: warehouse.replace(QUARANTINE, get_rejected_rows(raw, rules)),
    )
    return quarantined_df
