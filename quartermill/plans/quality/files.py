"""Data quality checks for series files, passed as DataFrames with ``name`` and ``content`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat_ws,
    lit,
    max_by,
    when,
)

from quartermill.functions.files import DATA_FILE_GLOB, matches
from quartermill.operators.relational import union_all
from quartermill.plans.ingest.mirror import compare_contents, with_digests
from quartermill.plans.layers import bronze
from quartermill.plans.revisions.current import KEY, usable_rows
from quartermill.sources import delimited
from quartermill.sources.scratch import stage


def data_files(files_df: DataFrame) -> DataFrame:
    """Filter to the series files, whose names match ``DATA_FILE_GLOB``."""
    return files_df.where(matches(col("name"), DATA_FILE_GLOB))


def header_drift(
    files_df: DataFrame, expected_columns: Sequence[str] = bronze.SERIES_COLUMNS
) -> DataFrame:
    """Compare each file's header with the expected column names and order."""
    headers_df = files_df.select(
        col("name").alias("file_name"),
        delimited.parse_header(col("content")).alias("header"),
    )
    header = col("header")
    expected_header = lit(list(expected_columns))
    return headers_df.select(
        "file_name",
        array_join(array_except(expected_header, header), ",").alias("missing"),
        concat_ws(
            ",", F.filter(header, lambda name: ~name.isin(*expected_columns))
        ).alias("unexpected"),
        delimited.has_duplicate_columns(header).alias("collides"),
        (header != expected_header).alias("drifted"),
    )


def diff_file_versions(remote_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the observations that a download would add, remove or revise in each landed file.

    Only files whose bytes differ are parsed. A file is excluded if either version fails bronze validation.
    """
    comparison_df = compare_contents(with_digests(remote_df), with_digests(landed_df))
    changed_df = stage(
        comparison_df.where(col("change").isin("edited", "resized")).select("name"),
        "changed",
    )
    versions_df = union_all(
        files_df.join(changed_df, "name", "left_semi").select(
            "name", "content", lit(version).alias("copy")
        )
        for version, files_df in {"old": landed_df, "new": remote_df}.items()
    )
    lines_df = delimited.parse_lines_in_chunks(versions_df, keep=["copy"])

    def last_value(version: str) -> Column:
        return max_by("value", when(col("copy") == version, col("line_no"))).alias(
            f"{version}_value"
        )

    grouped = usable_rows(bronze.with_series_columns(lines_df)).groupBy(
        "file_name", *KEY
    )
    old_value = col("old_value")
    new_value = col("new_value")
    change_type = (
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("revised")
    )
    diff_df = grouped.agg(last_value("old"), last_value("new")).where(
        ~old_value.eqNullSafe(new_value)
    )
    valid_df = bronze.exclude_rejected_files(
        diff_df, bronze.validate_series_files(lines_df, keep=["copy"])
    )
    return valid_df.select(
        "file_name", *KEY, change_type.alias("change"), old_value, new_value
    )
