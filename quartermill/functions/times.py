"""Predicates on ``timestamp_ntz`` columns, all independent of the session time zone."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit


def before(column: str, cutoff_date: str) -> Column:
    """Check whether the timestamp is before the start of the given ISO date."""
    return col(column) < lit(cutoff_date).cast("timestamp_ntz")


def spans(column: str, cutoff_dates: Sequence[str]) -> list[Column]:
    """Build predicates for contiguous time ranges split at the given ascending dates, unbounded at both ends."""
    bounds = [
        lit(False),
        *(before(column, cutoff_date) for cutoff_date in cutoff_dates),
        lit(True),
    ]
    return [~before_start & before_end for before_start, before_end in pairwise(bounds)]


def whole_hours(duration: Column) -> Column:
    """Convert the interval between two timestamps to hours, rounded down."""
    return floor(duration.cast("decimal(24, 6)") / 3600).cast("bigint")
