"""Count violations of the bronze and silver data quality rules without updating any table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from quartermill.operators.rules import Rules, rule_metrics
from quartermill.plans.layers import bronze, silver
from quartermill.sources.warehouse import Table


def compute_series_metrics(raw: DataFrame) -> DataFrame:
    """Return ``table_name``, ``rule``, ``action``, rows ``checked`` and ``violations`` for each series rule."""
    return _compute_layer_metrics(
        raw,
        bronze.SERIES,
        bronze.SERIES_RULES,
        silver.typed_series,
        silver.SERIES,
        silver.SERIES_RULES,
    )


def compute_population_metrics(raw: DataFrame) -> DataFrame:
    """Return metrics for each population rule, with the same schema as ``compute_series_metrics``."""
    fail_rules = bronze.POPULATION_RULES
    drop_rules = silver.POPULATION_RULES
    return _compute_layer_metrics(
        raw,
        bronze.POPULATION,
        fail_rules,
        silver.typed_population,
        silver.POPULATION,
        drop_rules,
    )


def _compute_layer_metrics(
    raw: DataFrame,
    bronze_table: Table,
    fail_rules: Rules,
    cast_columns: Callable[[DataFrame], DataFrame],
    silver_table: Table,
    drop_rules: Rules,
) -> DataFrame:
    # Evaluate fail rules on the raw fields and keep the results as columns, so one pass covers both layers.
    typed = cast_columns(
        raw.withColumns(
            {name: expr(predicate) for name, predicate in fail_rules.items()}
        )
    )
    is_fail_rule = col("rule").isin(*fail_rules)
    return rule_metrics(
        typed, {**{name: name for name in fail_rules}, **drop_rules}
    ).select(
        when(is_fail_rule, bronze_table.name)
        .otherwise(silver_table.name)
        .alias("table_name"),
        "rule",
        when(is_fail_rule, "fail").otherwise("drop").alias("action"),
        "checked",
        "violations",
    )
