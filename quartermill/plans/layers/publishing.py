"""Write tables while enforcing data quality rules."""

import logging

from pyspark.sql import DataFrame, Observation

from quartermill.operators import rules
from quartermill.operators.rules import Rules
from quartermill.sources.scratch import create_small_dataframe
from quartermill.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

RULE_METRICS = Table(
    "rule_metrics",
    "Violations of each drop rule in the last update of each table",
    partition_by="table_name",
)


def publish_or_fail(
    warehouse: Warehouse, table: Table, rows: DataFrame, fail_rules: Rules
) -> DataFrame:
    """Overwrite the table, or raise ``RuleViolation`` and leave it unchanged if any row violates a rule."""
    with rules.naming_violations():
        return warehouse.replace(table, rules.expect_or_fail(rows, fail_rules))


def publish_passing(
    warehouse: Warehouse, table: Table, rows: DataFrame, drop_rules: Rules
) -> DataFrame:
    """Overwrite the table with the rows that pass all rules, and record violations in ``RULE_METRICS``.

    Violations are counted during the write, so the input is scanned only once.
    """
    observation = Observation()
    observed = rows.observe(observation, *rules.violation_counts(drop_rules))
    stored = warehouse.replace(table, rules.expect_or_drop(observed, drop_rules))

    checked_count = observation.get.get("checked", 0)
    violations = observation.get.get("violations") or dict.fromkeys(drop_rules, 0)
    log.info(
        "%s: %d rows checked, violations %s", table.name, checked_count, violations
    )
    metrics = [
        (rule, checked_count, count, table.name) for rule, count in violations.items()
    ]
    schema = "rule string, checked bigint, violations bigint, table_name string"
    warehouse.replace_partitions(
        RULE_METRICS, create_small_dataframe(warehouse.spark, metrics, schema)
    )
    return stored
