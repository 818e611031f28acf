"""Parsing for population API documents: JSON of the form ``[metadata, [record, ...]]``.

The column functions expect documents normalized by ``jsontext.normal_form``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    get,
    get_json_object,
    json_array_length,
    posexplode_outer,
    when,
    zeroifnull,
)

from quartermill.functions import jsontext
from quartermill.functions.columns import let, evaluate_once
from quartermill.functions.text import decode_utf8

# Sorts API calls chronologically. The ID alone only reflects the order in which they were logged.
CALL_ORDER = ("fetched_at", "response_id")


def extract_record_array(document: Column) -> Column:
    """Return the record array as a JSON string, or null if the document has none."""
    return get(jsontext.extract_items_of_type(document, jsontext.ARRAY), 1)


def extract_records(document: Column) -> Column:
    """Return the records as JSON strings (null for non-object items), or null if there is no record array."""
    return jsontext.extract_items_of_type(
        extract_record_array(document), jsontext.OBJECT
    )


def record_count(document: Column) -> Column:
    """Return the length of the record array: 0 if the array is missing, null if the document is null."""
    return when(
        document.isNotNull(),
        zeroifnull(json_array_length(extract_record_array(document))),
    )


def extract_metadata(document: Column) -> Column:
    """Return the metadata object as a JSON string. The API sometimes wraps it in an array."""
    wrapped = get_json_object(document, "$[0][0]")
    unwrapped = get_json_object(document, "$[0]")
    return when(document.startswith("[[{"), wrapped).when(
        document.startswith("[{"), unwrapped
    )


def main_fields(record: Column) -> Column:
    """Parse the fields required by the silver layer into a struct, keeping the values as strings."""
    return from_json(
        record,
        "area_code string, date string, value string, country struct<id: string>",
    )


def structure_error(document: Column, records: Column) -> Column:
    """Return an error code if records cannot be extracted from the document, otherwise null."""
    return when(document.isNull(), "not_json").when(records.isNull(), "no_records")


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``: the normalized response body, or null if the call failed or returned invalid JSON."""
    return responses.select(
        "*",
        evaluate_once(
            document=when(is_http_success(), jsontext.normal_form(col("body")))
        ),
    )


def with_records(responses: DataFrame) -> DataFrame:
    """Add the ``document`` and ``records`` columns to API responses."""
    return with_document(responses).select(
        "*", evaluate_once(records=extract_records(col("document")))
    )


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return successful responses that contain a record array, with ``document`` and ``records`` added."""
    return with_records(responses.where(is_http_success())).where(
        col("records").isNotNull()
    )


def is_http_success() -> Column:
    """Return whether a response has a non-error HTTP status."""
    return col("status") < 400


def read_records(files: DataFrame) -> DataFrame:
    """Parse files (``name``, ``content``) into one row per record.

    Returns ``file_name``, ``record_no`` (1-based), ``record`` (a JSON string) and the raw ``area_code``,
    ``date``, ``value`` and ``country_id``. A file without records yields one row with a null
    ``record_no``, and with ``problem`` set unless its record array is simply empty.
    """
    text = col("text")
    document = col("document")
    records = col("records")

    def extract_raw_records(quoted_text: Column) -> Column:
        return when(quoted_text == text, records).otherwise(
            extract_records(jsontext.normal_form(quoted_text))
        )

    documents = (
        files.select(
            col("name").alias("file_name"),
            evaluate_once(text=decode_utf8(col("content"))),
        )
        .select("*", evaluate_once(document=jsontext.normal_form(text)))
        .select("*", evaluate_once(records=extract_records(document)))
        .select(
            "file_name",
            "records",
            structure_error(document, records).alias("problem"),
            when(
                records.isNotNull(),
                let(jsontext.quote_fractions(text), extract_raw_records),
            ).alias("written"),
        )
    )
    items = posexplode_outer(arrays_zip("records", "written")).alias("position", "item")
    return (
        documents.select("file_name", "problem", items)
        .select("*", evaluate_once(main=main_fields(col("item.written"))))
        .select(
            "file_name",
            "problem",
            (col("position") + 1).alias("record_no"),
            col("item.records").alias("record"),
            "main.area_code",
            "main.date",
            "main.value",
            col("main.country.id").alias("country_id"),
        )
    )
