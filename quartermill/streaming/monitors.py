"""Streaming jobs that monitor the feeds for value revisions, daily data quality and document changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, sha2
from pyspark.sql.streaming import StreamingQuery

from quartermill.operators.ordered import OrderedGroups
from quartermill.operators.skew import skew_join
from quartermill.plans.quality.deliveries import with_rule_outcomes
from quartermill.plans.revisions.current import KEY, usable_rows
from quartermill.plans.revisions.history import get_original_and_current_values
from quartermill.sources import documents
from quartermill.sources.batches import BatchedTable, MergedTable
from quartermill.sources.documents import CALL_ORDER
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table, Warehouse
from quartermill.streaming.runner import start

ALERTS = MergedTable.of(
    Table(
        "revision_alerts",
        "Observations whose value has moved since it was first published",
    ),
    keys=KEY,
    shown="original_value != current_value",
)
DAILY_QUALITY = Table(
    "daily_quality", "Rows, rule violations and late arrivals per day of publication"
)
DIGESTS = BatchedTable("response_digests", "A digest of every valid service response")
CHANGE_LOG = MergedTable.of(
    Table("document_changes", "The service responses that changed their document"),
    keys=["name", "version_no"],
)


def start_revision_alerts(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ALERTS`` for revised observations. An alert is cleared when the value reverts to the original."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ALERTS.merge(
            warehouse,
            batch_df.where("lowest != highest").drop("lowest", "highest"),
            batch_id,
        )

    observations_df = get_original_and_current_values(
        usable_rows(raw), lowest=F.min, highest=F.max
    )
    return start(warehouse, ALERTS, observations_df, process_batch, "update", every)


def start_daily_quality(
    warehouse: Warehouse,
    raw: DataFrame,
    late_threshold_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_QUALITY``. It has only one row per calendar day, so each micro-batch overwrites it in full."""
    is_late = col("arrived_at") - col("published_at") > make_dt_interval(
        hours=lit(late_threshold_hours)
    )
    daily_metrics_df = (
        with_rule_outcomes(raw)
        .groupBy(col("published_at").cast("date").alias("published_day"))
        .agg(
            count("*").alias("row_count"),
            count_if("lacks_key").alias("key_violations"),
            count_if(col("year").isNull()).alias("bad_years"),
            count_if(col("value").isNull()).alias("bad_values"),
            count_if(is_late).alias("late_rows"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(DAILY_QUALITY, batch_df)

    return start(
        warehouse, DAILY_QUALITY, daily_metrics_df, process_batch, "complete", every
    )


def start_change_log(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the version history of each document in ``CHANGE_LOG``.

    An out-of-order response can introduce or invalidate a change, so the digests of all responses are
    retained and each document's log is rebuilt from its earliest ``fetched_at`` in the micro-batch.
    Additional responses never reduce the version count, so no log rows need to be deleted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        names_df = (
            DIGESTS.add(warehouse, batch_df, batch_id)
            .groupBy("name")
            .agg(F.min("fetched_at").alias("since"))
        )
        history_df = skew_join(
            DIGESTS.read(warehouse), stage(names_df, "names"), ["name"], "inner"
        )
        changes = OrderedGroups.of(
            history_df, ["name"], CALL_ORDER, has_copies=True
        ).changes_of("digest")
        versions_df = (
            changes.with_position("version_no")
            .rows()
            .where(col("fetched_at") >= col("since"))
        )
        updates_df = versions_df.select(
            "name", col("version_no").cast("int"), "response_id", "fetched_at"
        )
        CHANGE_LOG.merge(warehouse, updates_df, batch_id)

    valid_df = documents.with_document(responses).dropna(subset="document")
    digests_df = valid_df.select(
        "name", *CALL_ORDER, sha2("document", 256).alias("digest")
    )
    return start(warehouse, CHANGE_LOG, digests_df, process_batch, every=every)
