"""Incremental file sync: discover the server's listed files, plan downloads and write them to the landing folder.

Change detection uses only file names and sizes. Content is read only for the files that are downloaded.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    posexplode,
    transform,
    when,
)

from quartermill.functions.columns import named_struct, evaluate_once
from quartermill.functions.files import DATA_FILE_GLOB, LISTED_PREFIX, basename, matches
from quartermill.functions.links import decode_entities, hrefs
from quartermill.functions.text import decode_latin1
from quartermill.operators.skew import skew_join
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import stage
from quartermill.sources.web import HttpClient

log = logging.getLogger(__name__)

STATUSES = ("downloaded", "skipped", "failed")


def extract_file_links(pages: DataFrame, prefix: str = LISTED_PREFIX) -> DataFrame:
    """Return ``url``, ``link_no``, ``name`` and ``file_url`` for links whose file name starts with ``prefix``.

    Links are numbered from 1 in page order, and duplicates are kept. Does not trigger a shuffle.
    """

    def may_match(href: Column) -> Column:
        return href.contains("&") | basename(href).startswith(prefix)

    file_names = F.filter(
        transform("targets", basename), lambda name: name.startswith(prefix)
    )
    links_df = (
        pages.where(col("html").isNotNull())
        .select("url", evaluate_once(hrefs=F.filter(hrefs(col("html")), may_match)))
        .select("url", evaluate_once(targets=decode_entities(col("hrefs"))))
        .select("url", posexplode(file_names).alias("position", "name"))
    )
    link_no = (col("position") + 1).alias("link_no")
    return links_df.select(
        "url", link_no, "name", concat("url", "name").alias("file_url")
    )


def build_manifest(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a manifest of ``name`` and ``size``, computing each size from the file's ``content``."""
    return files_df.select(
        "name", octet_length("content").cast("bigint").alias("size"), *extra_columns
    )


def plan_downloads(remote_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the remote files to download, each with a ``reason``. Changes that preserve the size are not detected."""
    downloads_df = _compare_sizes(remote_df, manifest_df).where(
        col("reason").isNotNull()
    )
    return downloads_df.select("name", "reason", "remote_size", "landed_size")


def fetch_listed_files(
    client: HttpClient, pages: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return ``name``, ``size`` and ``content`` of the listed files, fetching content only for planned downloads."""
    links_df = stage(
        extract_file_links(pages).groupBy("name").agg(F.min("file_url").alias("url")),
        "links",
    )
    remote_sizes_df = client.sizes(links_df)
    downloads_df = links_df.join(
        plan_downloads(remote_sizes_df, manifest_df), "name", "left_semi"
    )
    return remote_sizes_df.join(client.contents(downloads_df), "name", "left")


def sync_files(
    landing: LandingFolder, pages: DataFrame, remote_df: DataFrame
) -> DataFrame:
    """Copy listed files that are new or have changed size to the landing folder, byte for byte.

    Returns each listed ``name`` with its ``status`` (downloaded, skipped or failed) and ``bytes_after``.
    If a file fails to sync, its existing copy is preserved. Files are never deleted.
    """
    return land_files(landing, plan_files(landing, pages, remote_df), remote_df).select(
        "name", "status", "bytes_after"
    )


def plan_files(
    landing: LandingFolder, pages: DataFrame, remote_df: DataFrame
) -> DataFrame:
    """Return each listed file with its download ``reason``. This is the read-only planning phase of ``sync_files``."""
    available_df = remote_df.select(
        "name", col("size").alias("remote_size"), lit(True).alias("is_served")
    )
    listed_df = (
        extract_file_links(pages)
        .select("name")
        .distinct()
        .join(available_df, "name", "left")
    )
    return stage(
        landing.with_sizes(listed_df).withColumn("reason", _download_reason()),
        "downloads",
    )


def land_files(
    landing: LandingFolder, plan_df: DataFrame, remote_df: DataFrame
) -> DataFrame:
    """Run the write phase of ``sync_files``. The report also has ``was_landed`` and, for failed files, ``failure``."""
    downloads_df = plan_df.where(col("reason").isNotNull())
    write_results_df = landing.write(
        remote_df.where(col("content").isNotNull()).join(
            downloads_df, "name", "left_semi"
        )
    )
    write_results_df = write_results_df.withColumn(
        "fetched_size", when(col("error").isNull(), col("size"))
    )
    failure_cause = (
        when(col("error").isNotNull(), failure("write_failed", col("error")))
        .when(
            col("is_served"), failure("download_failed", "the server sent no content")
        )
        .otherwise(
            failure(
                "dead_link", "a page lists the file, but the server does not have it"
            )
        )
    )
    report_df = plan_df.join(write_results_df, "name", "left").select(
        "name",
        _sync_status().alias("status"),
        coalesce("fetched_size", "landed_size").alias("bytes_after"),
        col("landed_size").isNotNull().alias("was_landed"),
        when(_sync_status() == "failed", failure_cause).alias("failure"),
    )
    log_statuses("files", report_df)
    return report_df


def failure(reason: str, detail: Column | str) -> Column:
    """Build a sync failure struct with a machine-readable ``reason`` and a human-readable ``detail``."""
    return named_struct(reason=lit(reason), detail=lit(detail))


def summarize_by_directory(
    pages: DataFrame, remote_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Count the files that a sync would download, skip or fail on for each listing page."""
    remote_sizes_df = remote_df.select(
        "name", "size", octet_length("content").alias("fetched_size")
    )
    statuses_df = _compare_sizes(remote_sizes_df, manifest_df).select(
        "name", _sync_status().alias("status"), "fetched_size"
    )
    listed_df = extract_file_links(pages).select("url", "name").distinct()
    listed_statuses_df = skew_join(
        listed_df, stage(statuses_df, "outcomes"), ["name"]
    ).fillna({"status": "failed"})

    status = col("status")
    counts_df = listed_statuses_df.groupBy("url").agg(
        *(count_if(status == name).alias(name) for name in STATUSES),
        F.sum(when(status == "downloaded", col("fetched_size"))).alias(
            "bytes_downloaded"
        ),
    )
    return pages.select("url").join(counts_df, "url", "left").fillna(0)


def withdrawn_files(
    pages: DataFrame, remote_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return landed data files missing from all fetched listings. They are retained, so every refresh still reads them.

    ``confirmed`` is true only if every page was fetched, because a failed page could list any of these files.
    ``still_served`` indicates whether the file is still available from the server.
    """
    listed_df = extract_file_links(pages).select("name").distinct()
    unlisted_df = manifest_df.where(matches(col("name"), DATA_FILE_GLOB)).join(
        listed_df, "name", "left_anti"
    )
    unlisted_df = unlisted_df.withColumn(
        "confirmed", lit(pages.where(col("html").isNull()).isEmpty())
    )
    available_df = remote_df.select("name", lit(True).alias("still_served"))
    return unlisted_df.join(available_df, "name", "left").fillna(
        {"still_served": False}
    )


def count_by_status(report_df: DataFrame) -> dict[str, int]:
    """Count the downloaded, skipped and failed entries in a sync report."""
    return (
        report_df.agg(
            *(count_if(col("status") == name).alias(name) for name in STATUSES)
        )
        .first()
        .asDict()
    )


def log_statuses(label: str, report_df: DataFrame) -> None:
    """Log the status counts of a sync report, and each failure reason with a sample message."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %s",
            label,
            ", ".join(
                f"{count} {name}" for name, count in count_by_status(report_df).items()
            ),
        )
        failures_df = (
            report_df.select("failure.*")
            .dropna()
            .groupBy("reason")
            .agg(F.count("*"), F.max("detail"))
        )
        for reason, count, detail in failures_df.collect():
            log.info("%s: %d failed with %s (%s)", label, count, reason, detail)


def decode_files(remote_df: DataFrame) -> DataFrame:
    """Decode downloaded Latin-1 files and report their sizes in Latin-1 and UTF-8.

    If stored as UTF-8, a file whose size changes would never match its source and would be downloaded
    on every run. The landing folder therefore stores raw bytes, which are decoded on read.
    """
    decoded_df = remote_df.where(col("content").isNotNull()).withColumn(
        "text", decode_latin1(col("content"))
    )
    sizes_df = decoded_df.select(
        "name",
        "text",
        octet_length("content").cast("bigint").alias("source_bytes"),
        octet_length("text").cast("bigint").alias("utf8_bytes"),
    )
    return sizes_df.withColumn("size_changes", col("source_bytes") != col("utf8_bytes"))


def _compare_sizes(remote_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    landed_df = manifest_df.select("name", col("size").alias("landed_size"))
    joined_df = remote_df.withColumnRenamed("size", "remote_size").join(
        landed_df, "name", "left"
    )
    return joined_df.withColumn("reason", _download_reason())


def _download_reason() -> Column:
    remote_size = col("remote_size")
    landed_size = col("landed_size")
    return (
        when(landed_size.isNull(), "new")
        .when(remote_size.isNull(), "size_unknown")
        .when(remote_size != landed_size, "size_differs")
    )


def _sync_status() -> Column:
    is_skipped = col("reason").isNull()
    is_downloaded = col("fetched_size").isNotNull()
    return (
        when(is_skipped, "skipped")
        .when(is_downloaded, "downloaded")
        .otherwise("failed")
    )
