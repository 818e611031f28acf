"""Entry points for end-to-end ingestion."""

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from quartermill.functions.files import source_label
from quartermill.operators.relational import union_all
from quartermill.plans.ingest.files import (
    failure,
    fetch_listed_files,
    land_files,
    plan_files,
)
from quartermill.plans.ingest.inventory import summarize_manifest
from quartermill.plans.ingest.responses import land_documents, plan_documents
from quartermill.session import run_concurrently
from quartermill.sources.landing import LandingFolder
from quartermill.sources.warehouse import Table, Warehouse
from quartermill.sources.web import HttpClient

log = logging.getLogger(__name__)

FAILURE_LOG = Table(
    "ingest_failures", "Why each page, file and document failed, by ingestion run"
)

_SERVER = "file server"
_SERVICE = "population service"


class IncompleteIngestionError(Exception):
    """Raised when an entire source fails to sync. ``outcomes`` describes the landing folder after the run."""

    def __init__(self, failures: dict[str, Exception], outcomes: DataFrame):
        super().__init__(f"could not mirror the {' and the '.join(failures)}")
        self.failures = failures
        self.outcomes = outcomes


def ingest(
    spark: SparkSession,
    landing_path: str,
    pages: DataFrame,
    remote: DataFrame,
    responses: DataFrame,
    log_to: Warehouse | None = None,
) -> DataFrame:
    """Sync both sources to one landing folder, then list it to verify its contents.

    Returns each file's ``name``, ``source`` and ``outcome``: added, replaced, skipped, failed (the old
    copy was kept) or untouched. A failure in one source does not stop the other; ``IncompleteIngestionError``
    is raised at the end. Syncing is idempotent, so an interrupted run can safely be retried.
    If ``log_to`` is set, failures are appended to its ``FAILURE_LOG`` table with the run timestamp.
    """
    landing = LandingFolder.create(spark, landing_path)
    failures = {}

    def try_step(
        source: str, step: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame | None:
        try:
            return None if source in failures else step(landing, *inputs)
        except Exception as error:
            log.exception("could not mirror the %s", source)
            failures[source] = error
            return None

    file_plan, document_plan = run_concurrently(
        spark,
        partial(try_step, _SERVER, plan_files, pages, remote),
        partial(try_step, _SERVICE, plan_documents, responses),
    )
    # Write sequentially so that the API document takes precedence if both sources use the same name.
    reports = {
        "file": try_step(_SERVER, land_files, file_plan, remote),
        "document": try_step(_SERVICE, land_documents, document_plan),
    }
    reports = {kind: report for kind, report in reports.items() if report is not None}
    if log_to and reports:
        log_to.append(
            FAILURE_LOG,
            _build_failure_log(pages, reports),
            datetime.now(timezone.utc).isoformat(),
        )

    manifest = landing.manifest()
    summary = summarize_manifest(manifest).first()
    log.info(
        "%s holds %d files, %.2f MB", landing.path, summary.file_count, summary.total_mb
    )
    outcomes = _get_file_outcomes(manifest, reports)
    if failures:
        raise IncompleteIngestionError(failures, outcomes)
    return outcomes


def ingest_from_web(
    spark: SparkSession,
    landing_path: str,
    client: HttpClient,
    directories: DataFrame,
    api_requests: DataFrame,
    log_to: Warehouse | None = None,
) -> DataFrame:
    """Run ``ingest`` over HTTP. ``directories`` needs a ``url`` column; ``api_requests`` needs ``name`` and ``url``."""
    pages = client.pages(directories)
    remote = fetch_listed_files(
        client, pages, LandingFolder.create(spark, landing_path).manifest()
    )
    return ingest(
        spark, landing_path, pages, remote, client.responses(api_requests), log_to
    )


def _build_failure_log(pages: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    if "file" in reports:
        page_error = when(
            col("html").isNull(),
            failure("no_listing", "the directory page could not be fetched"),
        )
        pages = pages.select(
            col("url").alias("name"),
            lit(False).alias("was_landed"),
            page_error.alias("failure"),
        )
        reports = {"page": pages, **reports}
    return union_all(
        report.where(col("failure").isNotNull()).select(
            lit(kind).alias("kind"),
            "name",
            "failure.reason",
            (
                col("http_status")
                if kind == "document"
                else lit(None).cast("int").alias("http_status")
            ),
            col("was_landed").alias("old_copy_kept"),
            "failure.detail",
        )
        for kind, report in reports.items()
    )


def _get_file_outcomes(manifest: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    listing = manifest.withColumns({"status": lit("after"), "was_landed": lit(False)})
    events = union_all(
        df.select("name", "status", "was_landed") for df in [listing, *reports.values()]
    )

    def has_status(status: str) -> Column:
        return bool_or(col("status") == status)

    outcome = (
        when(
            has_status("downloaded"),
            when(bool_or("was_landed"), "replaced").otherwise("added"),
        )
        .when(has_status("skipped"), "skipped")
        .when(has_status("failed"), "failed")
        .otherwise("untouched")
    )
    files = (
        events.groupBy("name")
        .agg(outcome.alias("outcome"), has_status("after").alias("present"))
        .where("present")
    )
    return files.select("name", source_label(col("name")).alias("source"), "outcome")
