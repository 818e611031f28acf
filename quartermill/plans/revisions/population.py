"""Resolve the current population for each area and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from quartermill.functions.columns import evaluate_once
from quartermill.plans.layers import silver
from quartermill.sources import documents
from quartermill.sources.batches import MergedTable
from quartermill.sources.documents import CALL_ORDER
from quartermill.sources.warehouse import Table, View, Warehouse

KEY = ("area_code", "year")

FIGURES = MergedTable.of(
    Table(
        "population_figures",
        "Every population given for an area and year, with its last response",
        silver.CLEAN,
    ),
    keys=[*KEY, "population"],
    order=CALL_ORDER,
)
CURRENT = View(
    "current_population",
    "The last population that the service gave for each area and year, and how many values it has had",
    query="""
        SELECT area_code, year, last.population, last.response_id, value_count
        FROM (
            SELECT area_code, year, max((fetched_at, response_id, population)) AS last, count(*) AS value_count
            FROM {figures} GROUP BY area_code, year
        )
    """,
    tables={"figures": FIGURES},
)


def get_latest_population(clean_df: DataFrame) -> DataFrame:
    """Return the latest fetched ``population`` per ``area_code`` and ``year``, breaking ties by the largest value.

    Supports streaming input.
    """
    latest_population = F.max(struct("fetched_at", "population"))["population"]
    return (
        clean_df.where(col("area_code").isNotNull())
        .groupBy(*KEY)
        .agg(latest_population.alias("population"))
    )


def extract_population_records(responses_df: DataFrame) -> DataFrame:
    """Extract population records from valid responses. A malformed record is dropped without affecting the others."""
    records_df = documents.filter_valid_responses(responses_df).select(
        "area_code", *CALL_ORDER, explode("records").alias("record")
    )
    parsed_df = records_df.select(
        "*", evaluate_once(main=documents.main_fields(col("record")))
    )
    return silver.clean_population(
        parsed_df.select("area_code", *CALL_ORDER, "main.date", "main.value")
    )


def merge_responses(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Upsert a batch of responses into ``FIGURES``. Batches may be out of order or replayed.

    Each value is stored as a row rather than an array element, so there is no limit on the number of revisions.
    """
    FIGURES.merge(warehouse, extract_population_records(responses_df))
    return warehouse.read(CURRENT)
