"""Sync the latest population API responses to the landing folder, skipping unchanged documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, format_string, sha2, when

from quartermill.functions.columns import evaluate_once
from quartermill.functions.jsontext import normal_form
from quartermill.functions.text import decode_utf8
from quartermill.operators import records
from quartermill.operators.relational import latest
from quartermill.operators.skew import skew_join
from quartermill.plans.ingest.files import failure, log_statuses
from quartermill.sources import documents
from quartermill.sources.documents import CALL_ORDER
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table, Warehouse

RECORDS = Table(
    "response_records", "The records of all service responses, with inferred types"
)


def sync_documents(landing: LandingFolder, responses: DataFrame) -> DataFrame:
    """Write the latest response for each name as normalized JSON, unless the landed copy is equivalent.

    Returns ``name``, ``response_id``, ``status`` (downloaded, skipped or failed) and ``record_count``.
    If the latest call failed, the landed copy is kept; there is no fallback to an earlier response.
    """
    report = land_documents(landing, plan_documents(landing, responses))
    return report.select("name", "response_id", "status", "record_count")


def plan_documents(landing: LandingFolder, responses: DataFrame) -> DataFrame:
    """Return each name and the ``content`` to write, if any. This is the read-only phase of ``sync_documents``."""
    # Deduplicate on metadata only, so superseded response bodies are never sorted or parsed.
    latest_calls = stage(
        latest(responses.select("name", *CALL_ORDER), ["name"], CALL_ORDER), "calls"
    )
    latest_responses = documents.with_document(
        responses.join(latest_calls, "response_id", "left_semi")
    )
    landed = landing.read(latest_calls, missing_ok=True).select(
        "name",
        col("content").isNotNull().alias("was_landed"),
        sha2(normal_form(decode_utf8(col("content"))), 256).alias("landed_digest"),
    )
    document = col("document")
    is_unchanged = sha2(document, 256) == col("landed_digest")
    plan = latest_responses.join(landed, "name", "left").select(
        "name",
        "response_id",
        col("status").alias("http_status"),
        "was_landed",
        documents.record_count(document).alias("record_count"),
        is_unchanged.alias("unchanged"),
        when(is_unchanged, None).otherwise(document.cast("binary")).alias("content"),
    )
    return stage(plan, "documents")


def land_documents(landing: LandingFolder, plan: DataFrame) -> DataFrame:
    """Apply the plan and return a sync report that includes ``http_status``, ``was_landed`` and any ``failure``."""
    write_results = landing.write(plan.where(col("content").isNotNull()))
    write_statuses = write_results.select(
        "name", "error", col("error").isNull().alias("written")
    )
    status = (
        when(col("unchanged"), "skipped")
        .when(col("written"), "downloaded")
        .otherwise("failed")
    )
    http_status = col("http_status")
    failure_reason = (
        when(col("error").isNotNull(), failure("write_failed", col("error")))
        .when(http_status.isNull(), failure("no_answer", "the service did not answer"))
        .when(
            http_status >= 400,
            failure(
                "http_error", format_string("the service answered %s", http_status)
            ),
        )
        .otherwise(failure("not_json", "the body is missing or is not valid JSON"))
    )
    report = plan.join(write_statuses, "name", "left").select(
        "name",
        "response_id",
        status.alias("status"),
        when(status != "failed", col("record_count")).alias("record_count"),
        "http_status",
        "was_landed",
        when(status == "failed", failure_reason).alias("failure"),
    )
    log_statuses("documents", report)
    return report


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Return each normalized body with its record count and the lowest response ID with the same content."""
    normalized = col("normalized")
    bodies = responses.select(
        "response_id", evaluate_once(normalized=normal_form(col("body")))
    )
    bodies = bodies.withColumns(
        {
            "digest": sha2(normalized, 256),
            "record_count": documents.record_count(normalized),
        }
    )
    bodies = stage(bodies, "forms")
    first_ids = bodies.groupBy("digest").agg(F.min("response_id").alias("same_as"))
    return skew_join(bodies, first_ids, ["digest"]).select(
        "response_id", "normalized", "same_as", "record_count"
    )


def store_records(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write the records of valid responses to ``RECORDS`` and return each field's inferred type and usage."""
    exploded = documents.filter_valid_responses(responses).select(
        "response_id", explode("records").alias("record")
    )
    exploded = stage(exploded.where(col("record").isNotNull()), "records")
    type_counts = stage(records.count_field_types(exploded), "kinds")
    warehouse.replace(
        RECORDS,
        records.expand_records(
            exploded, records.infer_record_schema(type_counts), ["response_id"]
        ),
    )
    return records.infer_types(type_counts, array_join("path", "."))
