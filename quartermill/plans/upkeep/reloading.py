"""Raw and clean series tables that support incremental reloads of individual files.

Rows from changed files are appended as a new batch. The index, which maps each file to its current batch, is
then updated, switching both views in a single step. Rows that the index does not reference are never visible.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from quartermill.functions.numbers import is_finite, round_float_noise
from quartermill.plans.ingest.mirror import with_digests
from quartermill.plans.layers import bronze, silver
from quartermill.session import run_concurrently
from quartermill.sources import delimited
from quartermill.sources.batches import (
    BATCH_COLUMN,
    GENERATION_COLUMN,
    BatchedTable,
    MergedTable,
)
from quartermill.sources.scratch import create_small_dataframe, stage
from quartermill.sources.warehouse import Table, View, Warehouse

log = logging.getLogger(__name__)

_INDEX_SCHEMA = "name string, sha256 string, problem string, loaded_in int"
_CURRENT_ROWS_SQL = f"""
    SELECT * EXCEPT ({BATCH_COLUMN}, {GENERATION_COLUMN}) FROM {{rows}} r
    LEFT SEMI JOIN {{index}} i ON i.name = r.file_name AND i.loaded_in = r.{BATCH_COLUMN}
"""

INDEX = MergedTable.of(
    Table(
        "series_file_index",
        "Each file's last offered copy, why it was refused, and the batch of its rows",
    ),
    ["name"],
)
RAW_BATCHES = BatchedTable(
    "bronze_series_batches",
    "The lines of every loaded copy of a file",
    bronze.TABLE_PROPERTIES,
)
CLEAN_BATCHES = BatchedTable(
    "silver_series_batches",
    "The clean rows of every loaded copy of a file",
    silver.CLEAN,
)
RAW = View(
    "bronze_series_by_file",
    "The lines of each file's last sound copy",
    bronze.TABLE_PROPERTIES,
    query=_CURRENT_ROWS_SQL,
    tables={"rows": RAW_BATCHES, "index": INDEX},
)
CLEAN = View(
    "silver_series_by_file",
    "The clean rows of each file's last sound copy",
    silver.CLEAN,
    query=_CURRENT_ROWS_SQL,
    tables={"rows": CLEAN_BATCHES, "index": INDEX},
)


def load_changed_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load the files (``name``, ``content``) that are new or whose checksum changed since they were last received.

    Returns their ``file_name``, ``action`` (added, replaced or refused) and ``problem``. A rejected file keeps
    its previously loaded rows. Files with null content are ignored.
    """
    index = (
        warehouse.read(INDEX)
        if warehouse.exists(INDEX)
        else create_small_dataframe(warehouse.spark, [], _INDEX_SCHEMA)
    )
    existing = index.select("name", col("sha256").alias("known_sha256"), "loaded_in")
    incoming = (
        with_digests(files).select("name", "sha256").join(existing, "name", "left")
    )
    changed = stage(
        incoming.where(~col("sha256").eqNullSafe(col("known_sha256"))), "changed"
    )
    load = bronze.prepare_series_load(
        delimited.parse_lines_in_chunks(files.join(changed, "name", "left_semi"))
    )

    # Any rows that an interrupted run left under this batch ID are overwritten.
    batch_id = max(INDEX.changes.generations(warehouse), default=-1) + 1
    clean = silver.clean_series(load.rows.select("file_name", *bronze.SERIES_COLUMNS))
    run_concurrently(
        warehouse.spark,
        partial(RAW_BATCHES.add, warehouse, load.rows, batch_id),
        partial(CLEAN_BATCHES.add, warehouse, clean, batch_id),
    )
    results = changed.join(load.report, col("name") == col("file_name"))
    is_rejected = col("problem").isNotNull()
    loaded_in = when(is_rejected, col("loaded_in")).otherwise(batch_id)
    INDEX.merge(
        warehouse,
        results.select("name", "sha256", "problem", loaded_in.alias("loaded_in")),
        batch_id,
    )
    for view in (RAW, CLEAN):
        warehouse.define(view)

    if rejected_count := load.report.where(is_rejected).count():
        log.warning(
            "%d files were refused; %s names them",
            rejected_count,
            warehouse.name_of(INDEX),
        )
    action = (
        when(is_rejected, "refused")
        .when(col("known_sha256").isNull(), "added")
        .otherwise("replaced")
    )
    return results.select("file_name", action.alias("action"), "problem")


def compute_file_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``raw_rows``, ``clean_rows`` and ``value_sum`` (finite values only) for every file in the index."""
    raw = warehouse.read(RAW).groupBy("file_name").agg(count("*").alias("raw_rows"))
    finite_value = when(is_finite(col("value")), col("value"))
    clean = warehouse.read(CLEAN).groupBy("file_name")
    clean = clean.agg(
        count("*").alias("clean_rows"),
        round_float_noise(F.sum(finite_value)).alias("value_sum"),
    )
    file_names = warehouse.read(INDEX).select(col("name").alias("file_name"))
    return (
        file_names.join(raw, "file_name", "left")
        .join(clean, "file_name", "left")
        .fillna(0)
    )
