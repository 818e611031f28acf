"""Helpers for streaming queries whose micro-batches update warehouse tables."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quartermill.session import supplied_settings
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table, Warehouse

# State grows with the number of keys, so store it on disk in RocksDB instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


def start(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, with a checkpoint for ``table`` under the warehouse root.

    Spark may replay the last batch after a restart, so ``process_batch`` must be idempotent.
    If ``every`` sets a trigger interval, such as ``"5 minutes"``, the query keeps running. ``settings``
    apply to this query only and do not override values already set on the session.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{table.name}")
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so the settings are only needed until then.
    with _settings_lock, supplied_settings(
        stream_df.sparkSession, {**_STATE_SETTINGS, **(settings or {})}
    ):
        return writer.start()


def materialize_batch(batch_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch so that reading it several times does not repeat its state updates.

    Caching is not enough: Spark misses the cache when a batch appears twice in one plan.
    """
    return stage(batch_df, "batch")
