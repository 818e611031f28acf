"""Data quality checks for population API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    from_json,
    json_array_length,
    lit,
    struct,
    transform,
    when,
)

from quartermill.functions.columns import evaluate_once
from quartermill.functions.numbers import to_long
from quartermill.operators.ordered import OrderedGroups
from quartermill.sources import documents
from quartermill.sources.documents import CALL_ORDER
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table

DEAD_LETTERS = Table(
    "dead_letter_responses",
    "Service responses that cannot be loaded, with their bodies",
)


def with_failure_reason(responses_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why a response cannot be loaded, or null if it is valid."""

    def is_incomplete(fields: Column) -> Column:
        return fields["date"].isNull() | fields["value"].isNull()

    reason = coalesce(
        when(col("status").isNull(), "no_answer").when(
            ~documents.is_http_success(), "http_error"
        ),
        documents.structure_error(col("document"), col("records")),
        when(
            exists(transform("records", documents.main_fields), is_incomplete),
            "missing_field",
        ),
    )
    return documents.with_records(responses_df).select(
        *responses_df.columns, reason.alias("reason")
    )


def get_dead_letters(responses_df: DataFrame) -> DataFrame:
    """Return failed responses with their ``reason`` and the next successful call for that name as ``recovered_by``."""
    is_failed = col("reason").isNotNull()
    validated_df = stage(
        with_failure_reason(responses_df).withColumn(
            "body", when(is_failed, col("body"))
        ),
        "responses",
    )
    calls_by_name = OrderedGroups.of(validated_df, ["name"], CALL_ORDER)
    return (
        calls_by_name.with_next(recovered_by=when(~is_failed, col("response_id")))
        .rows()
        .where(is_failed)
    )


def check_page_completeness(responses_df: DataFrame) -> DataFrame:
    """Compare each area's fetched page and record counts with the latest totals reported by the API."""
    metadata = from_json(
        documents.extract_metadata(col("document")), "pages string, total string"
    )
    expected_counts = (
        to_long(col("metadata")[name]).alias(name) for name in ("pages", "total")
    )
    response_summary = struct(*CALL_ORDER, "records", *expected_counts)
    pages_df = (
        documents.with_document(responses_df)
        .select(
            "*",
            evaluate_once(
                metadata=metadata,
                records=json_array_length(
                    documents.extract_record_array(col("document"))
                ),
            ),
        )
        .groupBy("area_code", "page")
        .agg(F.max(when(col("records").isNotNull(), response_summary)).alias("held"))
    )
    area_counts_df = pages_df.groupBy("area_code").agg(
        count("held").alias("pages_held"),
        F.max("held")["pages"].alias("pages_expected"),
        coalesce(F.sum("held.records"), lit(0)).alias("records_held"),
        F.max("held")["total"].alias("records_expected"),
    )
    return area_counts_df.withColumn(
        "complete",
        expr("pages_held <=> pages_expected AND records_held <=> records_expected"),
    )
