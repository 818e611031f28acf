"""Named data-quality rules.

Rules are defined as ``{name: SQL predicate}``. A row passes a rule only if the predicate is true, so a
predicate that evaluates to null counts as a violation.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

Rules = Mapping[str, str]

_VIOLATION_MESSAGE = "data-quality rule <<{}>> is broken"


class RuleViolation(Exception):
    """Raised when an update is aborted because a row or file violates ``rule``."""

    def __init__(self, rule: str, subject: str = "a row"):
        super().__init__(f"{subject} breaks the data-quality rule {rule}")
        self.rule = rule


def is_violated(predicate: str) -> Column:
    return ~coalesce(expr(predicate), lit(False))


def all_rules_pass(rules: Rules) -> Column:
    """Return a condition that is true if the row passes every rule, and false or null otherwise."""
    return reduce(and_, map(expr, rules.values()), lit(True))


def any_rule_violated(rules: Rules) -> Column:
    return ~coalesce(all_rules_pass(rules), lit(False))


def broken_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules that the row violates, in definition order."""
    return concat_ws(
        ",", *(when(is_violated(predicate), name) for name, predicate in rules.items())
    )


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop the rows that violate any rule."""
    return df.where(all_rules_pass(rules))


def expect_or_fail(df: DataFrame, rules: Rules) -> DataFrame:
    """Add lazy assertions that fail the job on the first row that violates a rule.

    Write the result before filtering or limiting it, or the invalid row may never be evaluated.
    """
    for name, predicate in rules.items():
        # Assert in a filter, because the optimizer would prune an unused column.
        df = df.where(
            assert_true(
                ~is_violated(predicate), _VIOLATION_MESSAGE.format(name)
            ).isNull()
        )
    return df


@contextmanager
def naming_violations() -> Iterator[None]:
    """Re-raise a Spark error caused by ``expect_or_fail`` as a ``RuleViolation``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            r"\[USER_RAISED_EXCEPTION\] " + _VIOLATION_MESSAGE.format("(.*?)"),
            str(error),
        )
        if match is None:
            raise
        raise RuleViolation(match.group(1)) from error


def violation_counts(rules: Rules) -> list[Column]:
    """Build aggregates for ``agg`` or ``observe``: the ``checked`` row count and a map of ``violations`` per rule."""
    counts = [count_if(is_violated(predicate)) for predicate in rules.values()]
    counts_by_rule = map_from_arrays(array(*map(lit, rules)), array(*counts))
    return [count("*").alias("checked"), counts_by_rule.alias("violations")]


def rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per ``rule`` with its ``checked`` and ``violations`` counts, computed in a single pass."""
    counts_df = df.agg(*violation_counts(rules))
    return counts_df.select(
        explode("violations").alias("rule", "violations"), "checked"
    )
