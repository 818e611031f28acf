"""Sufficient statistics for fitting and scoring linear models in a single pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, avg, count, covar_pop


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for ``n``, ``means`` and the ``covariances`` matrix. Columns must be null in the same rows."""
    covariance = {(a, b): covar_pop(a, b) for a in columns for b in columns if a <= b}
    matrix = array(
        *(array(*(covariance[min(a, b), max(a, b)] for b in columns)) for a in columns)
    )
    return [
        count(columns[0]).alias("n"),
        array(*map(avg, columns)).alias("means"),
        matrix.alias("covariances"),
    ]
