"""Recovery of quarantined rows that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, rtrim, translate, when

from quartermill.functions.text import strip
from quartermill.operators.rules import Rules, expect_or_drop
from quartermill.plans.layers import silver


def repair_year(text: Column) -> Column:
    """Replace the look-alike letters O and o with 0, and I and l with 1."""
    return translate(strip(text), "OoIl", "0011")


def repair_value(text: Column) -> Column:
    """Remove trailing footnote asterisks, and thousands separators if the value has a decimal point."""
    stripped = rtrim(strip(text), lit("*"))
    # Require a decimal point, since the comma in 1,204 could be a decimal separator.
    has_separators = stripped.rlike(r"\A[+-]?[0-9]{1,3}(,[0-9]{3})++\.[0-9]+\z")
    return when(has_separators, replace(stripped, lit(","))).otherwise(stripped)


def recover_quarantined_rows(
    quarantined_df: DataFrame, rules: Rules = silver.QUARANTINE_RULES
) -> DataFrame:
    """Repair and cast quarantined rows, returning those that pass the rules along with their raw year and value."""
    original_columns = {"written_year": col("year"), "written_value": col("value")}
    repaired_columns = {
        "year": repair_year(col("year")),
        "value": repair_value(col("value")),
    }
    typed_df = silver.typed_series(
        quarantined_df.withColumns(original_columns).withColumns(repaired_columns)
    )
    return expect_or_drop(typed_df, rules)
