"""Strict parsing of numeric strings.

Spark's casts are lenient: they accept ``1.5d`` and ``0x1p3`` and skip tabs and control characters.
In a statistics feed those are malformed values, so the input is validated against a regex first.
Surrounding spaces are allowed. Any other input returns null, regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER = r"\A *+(?:[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?|Infinity)|NaN) *+\z"

DECIMALS = 6


def to_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, ``NaN`` or ``Infinity`` as a double."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error so that sums compare equal regardless of summation order."""
    return F.round(value, DECIMALS)
