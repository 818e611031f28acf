"""Quarterly calendar helpers. Quarter numbers count from year 0, so consecutive quarters differ by one."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, pmod, substring

# Source period codes: four quarters and their annual mean.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_MEAN = "Q05"
PERIODS = (*QUARTERS, ANNUAL_MEAN)

# Years outside this range are treated as typos. The range also limits a series to 804 quarters.
VALID_YEAR_RANGE = (1900, 2100)


def quarter_number(year: Column, period: Column) -> Column:
    """Convert a year and a period code from ``QUARTERS`` to a quarter number."""
    return year * 4 + substring(period, 3, 1).try_cast("int") - 1


def year_of(quarter: Column) -> Column:
    """Return the year of a quarter number."""
    return floor(quarter / 4).cast("int")


def period_of(quarter: Column) -> Column:
    """Return the period code of a quarter number."""
    return concat(lit("Q0"), (pmod(quarter, lit(4)) + 1).cast("string"))


def year_and_period(quarter: Column) -> tuple[Column, Column]:
    """Split a quarter number into ``year`` and ``period`` columns."""
    return year_of(quarter).alias("year"), period_of(quarter).alias("period")
